"""Remove passages or lines that repeat within a corpus, keeping the first of each.

Both are compared by digests after folding case, white space and punctuation.
The earliest occurrence, by doc_id and then by place, stays everywhere in the
corpus; every later one goes.

* ``drop_repeated_passages`` compares every ``PASSAGE`` words in a row, wherever
  they start.  Shorter repetitions, such as a common sentence, stay, so texts
  without a repeated passage are left as they are.
* ``drop_repeated_lines`` compares whole lines, however short.  Lines of blanks
  and ASCII punctuation alone only lay out a text and stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import text as T
from tickline.llm.storage import stored
from tickline.llm.substrings import representatives
from tickline.session import materialize

PASSAGE = 51
GRAM = 20

#: First two bytes of characters that are written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = np.zeros(1 << 16, bool)
for _low, _high in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0BF)):
    _UNSPACED[_low : _high + 1] = True

#: What goes with a passage: the punctuation after it and the blanks up to the next word, with the line's end if it began a line.
_TAIL, _LINE_TAIL = (re.compile(rb"[!-/:-@\[-`{-~]*[ \t\v\f\r]*" + end) for end in (b"", b"\n?"))


def line_digests(docs: DataFrame) -> DataFrame:
    """Each line that holds a word: doc_id, text_key, start and end (bytes), high and low (its digest)."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in T.pieces(batches):
            found, lines = T.words(piece, T.WORD_CHARS), T.runs(piece.data != 0x0A, piece.offsets)
            first = np.append(np.searchsorted(found.starts, lines.starts), len(found.starts))
            last = np.searchsorted(found.starts, lines.ends)
            told = last > first[:-1]
            columns = []
            for seed in (0, 1):
                words = T.Hasher(piece.data, fold_case=True, seed=seed).spans(found.starts, found.ends)
                order = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64) if len(lines.starts) else words[:0]
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(T.mix(words + order * np.uint64(0x9E3779B97F4A7C15)))])
                columns.append(T.mix(total[last] - total[first[:-1]])[told].view(np.int64))
            owner = (np.searchsorted(piece.offsets, lines.starts[told], side="right") - 1).astype(np.int64)
            base = piece.offsets[owner]
            ids, keys = (piece.rows.column(k).take(pa.array(owner)) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([ids, keys, pa.array(lines.starts[told] - base), pa.array(lines.ends[told] - base), *map(pa.array, columns)], names)

    names = ["doc_id", "text_key", "start", "end", "high", "low"]
    return T.map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"), digest, ", ".join(f"`{n}` long" for n in names))


def _cut(piece: T.Texts) -> list:
    """Texts without their repeated lines, and the byte ranges of what stays."""
    repeated = piece.rows.column(piece.rows.schema.get_field_index("repeated")).to_pylist()
    texts, kept = [], []
    for k, spans in enumerate(repeated):
        data = piece.data[piece.offsets[k] : piece.offsets[k + 1]].tobytes()
        at, stay = 0, []
        for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
            if start > at:
                stay.append((at, start))
            at = min(end + 1, len(data))  # with the line's end
        if at < len(data):
            stay.append((at, len(data)))
        texts.append(b"".join(data[a:b] for a, b in stay).decode())
        kept.append([{"start": a, "end": b} for a, b in stay])
    return [texts, [len(s or ()) for s in repeated], kept]


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Cut later copies of lines out of ``docs``.

    Returns every row of ``docs`` with its remaining text, n_removed (lines
    cut) and kept_spans (byte ranges of the original text that remain); those
    two replace columns of the same names.  A null or empty text becomes or
    stays empty.  Rows that repeat doc_id and text count as one document and
    get equal results.
    """
    lines = materialize(line_digests(docs))
    place = F.struct("doc_id", "text_key", "start")
    # stored, as Spark splits a very common line only in a join whose sides both come straight from a shuffle
    firsts = stored(lines.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last"))
    later = lines.join(firsts, ["high", "low"]).where(place != F.col("first")).select("doc_id", "text_key", "start", "end").distinct()
    spans = later.groupBy(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key")).agg(F.collect_list(F.struct("start", "end")).alias("repeated"))
    same = docs["doc_id"].eqNullSafe(spans["cut_id"]) & (F.xxhash64(docs["text"]) == spans["cut_key"])
    joined = docs.join(spans, same, "left").select(*[docs[c] for c in docs.columns if c != "repeated"], "repeated")
    out = T.with_columns(joined, _cut, "text string, n_removed long, kept_spans array<struct<start:long,end:long>>", keep=[c for c in joined.columns if c != "repeated"], needs=["repeated"])
    return out.select(*[c for c in joined.columns if c not in ("repeated", "n_removed", "kept_spans")], "n_removed", "kept_spans")


def _words(piece: T.Texts) -> T.Words:
    """Words of each text; a character of a script without spaces is a word by itself."""
    follows = np.append(piece.data[1:], np.uint8(0))
    single = np.flatnonzero(_UNSPACED[piece.data.astype(np.uint16) << 8 | follows])
    borders = np.concatenate([piece.offsets, single, single + 3 + (piece.data[single] >= 0xF0)])
    found = T.runs(T.WORD_CHARS[piece.data], borders)
    return T.Words(found.starts, found.ends, np.searchsorted(found.starts, piece.offsets))


def _row_digests(hashes: np.ndarray, length: int) -> np.ndarray:
    """A digest of every ``length`` words in a row, each in constant time."""
    up, down = T.Powers.upto(len(hashes))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    count = max(len(hashes) - length + 1, 0)
    return T.mix((total[length:] - total[:count]) * down[:count])


def _anchors(piece: T.Texts) -> tuple[np.ndarray, T.Words, tuple[np.ndarray, ...], np.ndarray]:
    """Hashes of words, the words, the representatives of all passages and the digests of ``GRAM`` words that tell them."""
    found = _words(piece)
    hashes = T.Hasher(piece.data, fold_case=True).spans(found.starts, found.ends)
    grams = np.zeros(len(hashes) + 1, np.uint64)
    told = _row_digests(hashes, GRAM)
    grams[: len(told)] = told
    return hashes, found, representatives(grams, found.first, PASSAGE, GRAM), grams


def _emit(docs: DataFrame, function, ids: list[str]) -> DataFrame:
    """Rows of digest and place (a word's number within its text) that ``function`` makes of texts, with their ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in T.pieces(batches):
            digest, rows, place = function(piece)
            told = [piece.rows.column(piece.rows.schema.get_field_index(c)).take(pa.array(rows)) for c in ids]
            yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64)), *told, pa.array(place)], ["digest", *ids, "place"])

    return T.map_texts(docs, run, ", ".join(f"`{c}` long" for c in ["digest", *ids, "place"]))


def _anchor_rows(piece: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, found, (at, rows, _, _), grams = _anchors(piece)
    return grams[at], rows, at - found.first[rows]


def _passage_rows(piece: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every passage whose representative is among the row's places."""
    hashes, found, (at, _, low, high), _ = _anchors(piece)
    wanted = piece.rows.column(piece.rows.schema.get_field_index("places"))
    asked = np.repeat(found.first[:-1], np.asarray(wanted.value_lengths())) + np.asarray(wanted.flatten())
    keep = np.isin(at, asked)
    start = np.flatnonzero(T.covered(low[keep], high[keep] + 1, len(hashes)))
    rows = np.searchsorted(found.first, start, side="right") - 1
    return _row_digests(hashes, PASSAGE)[start], rows, start - found.first[rows]


def _cut_passages(piece: T.Texts) -> list:
    """Texts without their repeated passages, the words cut, and the byte ranges of what stays."""
    found = _words(piece)
    repeated = piece.rows.column(piece.rows.schema.get_field_index("repeated"))
    starts = np.repeat(found.first[:-1], np.asarray(repeated.value_lengths().fill_null(0))) + np.asarray(repeated.flatten())
    gone = T.covered(starts, starts + PASSAGE, len(found.starts))
    cut = T.runs(gone, found.first)
    texts, kept = [], []
    for k, (begin, end) in enumerate(zip(piece.offsets[:-1], piece.offsets[1:], strict=True)):
        data = piece.data[begin:end].tobytes()
        at, stay = 0, []
        for c in range(cut.first[k], cut.first[k + 1]):
            start, stop = int(found.starts[cut.starts[c]] - begin), int(found.ends[cut.ends[c] - 1] - begin)
            if start > at:
                stay.append((at, start))
            at = (_LINE_TAIL if start == 0 or data[start - 1] == 0x0A else _TAIL).match(data, stop).end()
        if at < len(data):
            stay.append((at, len(data)))
        texts.append(b"".join(data[a:b] for a, b in stay).decode())
        kept.append([{"start": a, "end": b} for a, b in stay])
    return [texts, T.sums(gone, found.first), kept]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut later copies of ``PASSAGE`` words in a row out of ``docs``, wherever they start.

    Returns every row of ``docs`` with its remaining text, n_removed (words
    cut) and kept_spans (byte ranges of the original text that remain); those
    two replace columns of the same names.  Overlapping copies go as one.  A
    null or empty text becomes or stays empty.  Rows that repeat doc_id and
    text count as one document and get equal results.

    Equal passages share their representative, the ``GRAM`` words with the
    least digest in them.  Only passages whose representative occurs more than
    once are compared themselves.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("text_key"), "text")
    anchors = stored(_emit(keyed.select("text_key", "text"), _anchor_rows, ["text_key"]))
    place = F.xxhash64("text_key", "place")
    common = stored(anchors.groupBy("digest").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high").select("digest"))
    places = anchors.join(common, "digest").groupBy("text_key").agg(F.collect_set("place").alias("places"))

    passages = stored(_emit(keyed.join(places, "text_key"), _passage_rows, ["doc_id", "text_key"]))
    place = F.struct("doc_id", "text_key", "place")
    # stored, as Spark splits a very common passage only in a join whose sides both come straight from a shuffle
    firsts = stored(passages.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last"))
    later = passages.join(firsts, "digest").where(place != F.col("first"))
    spans = stored(later.groupBy(F.col("text_key").alias("cut_key")).agg(F.collect_set("place").alias("repeated")))
    joined = docs.join(spans, key == spans["cut_key"], "left").select(*[docs[c] for c in docs.columns if c != "repeated"], "repeated")
    out = T.with_columns(joined, _cut_passages, "text string, n_removed long, kept_spans array<struct<start:long,end:long>>", keep=[c for c in joined.columns if c != "repeated"], needs=["repeated"])
    return out.select(*[c for c in joined.columns if c not in ("repeated", "n_removed", "kept_spans")], "n_removed", "kept_spans")


def unit_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier place in the corpus already holds."""
    return drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
