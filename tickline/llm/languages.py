"""Tell which language each part of a text is in.

Every word gets a score for each language from its letter triples.  The
word's script rules out languages that aren't written in it.  Viterbi decoding
then labels the words: changing the language costs a penalty, so a stray
foreign-looking word stays with its neighbours while a quoted passage gets a
span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import text as T
from tickline.llm.sequences import viterbi

TRAINING_DOCUMENTS = 20_000
SWITCH_PENALTY = 12.0
RULED_OUT = -40.0
UNDETERMINED = "und"

_BINS = 1 << 16
_LETTER = T.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_FOLD = np.where(_LETTER, np.arange(256), 0x20).astype(np.uint32)
_FOLD[0x41:0x5B] = _FOLD[0x61:0x7B]

#: Scripts by the first byte of a character in UTF-8, up to and with the given byte.
_SCRIPTS = [(0xCA, "Latin"), (0xCC, "marks"), (0xCF, "Greek"), (0xD3, "Cyrillic"), (0xD5, "Armenian"), (0xD7, "Hebrew"), (0xDD, "Arabic"),
            (0xDF, "Thaana"), (0xE0, "Indic"), (0xE2, "other"), (0xE9, "Han and Kana"), (0xED, "Hangul"), (0xFF, "rare")]
_SCRIPT = np.searchsorted([last for last, _ in _SCRIPTS], np.arange(256)).astype(np.int64)


class Languages(NamedTuple):
    """Log likelihoods of letter triples for each language, and the scripts that each is written in."""

    names: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def _triples(data: np.ndarray) -> np.ndarray:
    """A bin for each byte together with its neighbours; all but letters count as a blank."""
    folded = _FOLD[data]
    around = np.full(len(data) + 2, 0x20, np.uint32)
    around[1:-1] = folded
    code = around[:-2] | folded << np.uint32(8) | around[2:] << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def learn_languages(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> Languages:
    """Count letter triples in about ``most`` documents (text, lang) at most, chosen by a hash of the text.

    Rows without lang or text are ignored.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    share = min(1.0, most / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for piece in T.pieces(batches):
            bins, letter = _triples(piece.data), _LETTER[piece.data]
            found = T.words(piece, _LETTER)
            scripts = _SCRIPT[piece.data[found.starts]]
            for k, name in enumerate(piece.rows.column(1).to_pylist()):
                span, own = slice(piece.offsets[k], piece.offsets[k + 1]), slice(found.first[k], found.first[k + 1])
                mine = totals.setdefault(name, np.zeros(_BINS + len(_SCRIPTS), np.int64))
                mine[:_BINS] += np.bincount(bins[span][letter[span]], minlength=_BINS)
                mine[_BINS:] += np.bincount(scripts[own], minlength=len(_SCRIPTS))
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bin", "n"])

    rows = T.map_texts(sample, count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((len(names), _BINS + len(_SCRIPTS)))
    counts[np.searchsorted(names, rows["lang"].to_pylist()) if names else [], rows["bin"].to_numpy()] = rows["n"].to_numpy()
    triples = counts[:, :_BINS] + 0.5
    scripts = counts[:, _BINS:]
    return Languages(names, np.log(triples / triples.sum(1, keepdims=True)).astype(np.float32), scripts >= 0.01 * scripts.sum(1, keepdims=True).clip(1))


def _word_scores(model: Languages, piece: T.Texts, found: T.Words) -> np.ndarray:
    """Log likelihood of each word in each language."""
    bins = _triples(piece.data)
    scores = np.empty((len(found.starts), len(model.names)))
    for k in range(len(model.names)):
        total = np.zeros(len(bins) + 1)
        np.cumsum(model.triples[k][bins], out=total[1:], dtype=np.float64)
        scores[:, k] = total[found.ends] - total[found.starts]
    allowed = model.scripts[:, _SCRIPT[piece.data[found.starts]]].T
    foreign = ~allowed.any(1)
    scores[~allowed] += RULED_OUT
    scores[foreign] = 0
    return scores


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, with ``penalty`` for each change within a text.

    Most texts have one language.  If no run of words gains more than the
    penalty by any choice of other languages, no change can pay, and the
    whole text gets its best language at once; only the others are decoded.
    """
    n_rows, n_words = len(first) - 1, np.diff(first)
    totals = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores, axis=0, out=totals[1:])
    best = (totals[first[1:]] - totals[first[:-1]]).argmax(1)
    owner = np.repeat(np.arange(n_rows), n_words)
    labels = best[owner]
    if not len(scores) or scores.shape[1] < 2:
        return labels
    others = scores.copy()  # the best of the other languages, free to change from word to word
    others[np.arange(len(scores)), labels] = -np.inf
    edge = others.max(1) - scores[np.arange(len(scores)), labels]
    running = np.concatenate([[0], np.cumsum(edge)])
    # lowest running sum so far within each text: texts are moved far apart downwards, so that earlier ones never win
    apart = (np.abs(running).max() * 2 + 1) * np.arange(n_rows)
    lowest = np.minimum.accumulate(running[:-1] - apart[owner]) + apart[owner]
    mixed = np.zeros(n_rows, bool)
    mixed[owner[running[1:] - lowest > penalty]] = True
    if mixed.any():
        chosen = mixed[owner]
        part = np.concatenate([[0], np.cumsum(n_words[mixed])])
        change = -penalty * (1 - np.eye(scores.shape[1]))
        labels[chosen] = viterbi(scores[chosen], part, change)
    return labels


def identify(docs: DataFrame, model: Languages, *, penalty: float = SWITCH_PENALTY, keep: list[str] | None = None) -> DataFrame:
    """Append lang_pred, score and lang_spans to each row of ``docs``.

    lang_pred is the language of most of the text's letters, score their
    share, and lang_spans the byte ranges of each language in the UTF-8 text.
    A null text, one without letters, or a model without languages gives
    ``und`` with score 0.  Equal shares go to the language first by name.
    """
    def label(piece: T.Texts) -> list:
        n_rows, found = piece.rows.num_rows, T.words(piece, _LETTER)
        if not model.names or not len(found.starts):
            return [[UNDETERMINED] * n_rows, np.zeros(n_rows), [[]] * n_rows]
        labels = label_words(_word_scores(model, piece, found), found.first, penalty)
        owners, n_names = found.owners(), len(model.names)
        weight = np.bincount(owners * n_names + labels, found.ends - found.starts, n_rows * n_names).reshape(n_rows, n_names)
        total, winner = weight.sum(1), weight.argmax(1)
        names = [model.names[k] for k in winner]
        ascii_letters = T.sums((_LETTER & (np.arange(256) < 128))[piece.data], piece.offsets)
        for k in np.flatnonzero(ascii_letters == 0):
            if not any(c.isalpha() for c in piece.data[piece.offsets[k] : piece.offsets[k + 1]].tobytes().decode()):
                names[k], total[k], weight[k] = UNDETERMINED, 0, 0
        new = np.ones(len(labels), bool)
        new[1:] = (labels[1:] != labels[:-1]) | (owners[1:] != owners[:-1])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(labels)) - 1
        base = piece.offsets[owners[starts]]
        named = pa.DictionaryArray.from_arrays(pa.array(labels[starts], pa.int32()), pa.array(model.names, pa.string())).cast(pa.string())
        spans = T.nested(np.searchsorted(starts, found.first), {"start": found.starts[starts] - base, "end": found.ends[ends] - base, "lang": named})
        return [names, weight.max(1) / np.maximum(total, 1), spans]

    return T.with_columns(docs, label, "lang_pred string, score double, lang_spans array<struct<start:long,end:long,lang:string>>", keep=keep)


def keep_identified(docs: DataFrame, model: Languages) -> DataFrame:
    """The rows of ``docs`` with text in any language, or in several, with their columns as they were.

    A model without languages can't judge, so every text with letters stays.
    """
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select(F.struct(*docs.columns).alias("whole"), "text")
    kept = identify(whole, model, keep=["whole"]).where(F.col("lang_pred") != UNDETERMINED)
    return kept.select("whole.*")


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans")
