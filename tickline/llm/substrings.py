"""Remove passages of at least 400 bytes that occur anywhere else in a corpus.

Suffixes are put into ever finer buckets, as when building a suffix array by
bucket refinement.  A first bucket holds the suffixes that begin with the same
``GRAM`` bytes.  A finer one is told by the identifiers of the coarser buckets
at later offsets of the suffix, so a long string never has to be compared or
hashed itself.  A suffix alone in its bucket repeats nothing and is dropped.

* Round 1 sorts one suffix for every hundred or so bytes: in each stretch of
  400 bytes the one with the least identifier, which equal stretches agree on.
* Round 2 refines, around those left, blocks of ``BLOCK`` neighbouring
  suffixes at once: by what all their stretches share, and by what they cover
  together.  If the latter repeats, so does each stretch.
* Round 3 refines single suffixes, where a block repeats only in part.

Identifiers are 64-bit hashes.  They need no ranking over the corpus, and each
round reuses those of the round before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import text as T
from tickline.llm.storage import stored

LENGTH = 400
GRAM = 150
BLOCK = 32


def _identifiers(data: np.ndarray) -> np.ndarray:
    """The first bucket of the suffix at each byte; those too short for one get none of their own."""
    out = np.zeros(len(data) + 1, np.uint64)
    starts = np.arange(len(data) - GRAM + 1)
    if len(starts):
        out[: len(starts)] = T.Hasher(data).spans(starts, starts + GRAM)
    return out


def _refined(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Buckets by the first ``length`` bytes, told by coarser buckets at later offsets that cover them."""
    out = np.full(len(starts), length, np.uint64)
    for offset in [*range(0, length - GRAM, GRAM), length - GRAM]:
        out = T.mix(out + ids[starts + offset])
    return out.view(np.int64)


def representatives(ids: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffix with the least identifier in each stretch of ``length``: position, row, first and last stretch that has it.

    An identifier tells the next ``gram`` bytes (or words); equal stretches have their representative at the same offset.
    """
    size = len(ids) - 1
    none = np.zeros(0, np.int64)
    first, last = offsets[:-1], offsets[1:] - length
    long = last >= first
    if not long.any():
        return none, none, none, none
    bits = np.uint64(int(size).bit_length())
    least = ids[:size] >> bits << bits | np.arange(size, dtype=np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    count = (last - first + 1)[long]
    border = np.concatenate([[0], np.cumsum(count)])
    stretch = np.arange(border[-1]) + np.repeat(first[long] - border[:-1], count)
    rows = np.repeat(np.flatnonzero(long), count)
    chosen = (np.minimum(least[stretch], least[stretch + width - span]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(chosen), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(chosen)) - 1
    return chosen[starts], rows[starts], stretch[starts], stretch[ends]


def _describe(piece: T.Texts) -> list:
    """Size, digest and identity of each text."""
    texts = [piece.data[a:b].tobytes() for a, b in zip(piece.offsets[:-1], piece.offsets[1:], strict=True)]
    digests = [hashlib.sha256(t) for t in texts]
    return [np.diff(piece.offsets), [d.hexdigest() for d in digests], [int.from_bytes(d.digest()[:8], "little", signed=True) for d in digests]]


def _first_round(piece: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = _identifiers(piece.data)
    at, rows, _, _ = representatives(ids, piece.offsets)
    return ids[at].view(np.int64), rows, at


def _second_round(piece: T.Texts) -> tuple[np.ndarray, ...]:
    """For every block around a representative that isn't alone: cover and core buckets."""
    ids = _identifiers(piece.data)
    at, rows, low, high = representatives(ids, piece.offsets)
    wanted = piece.rows.column(piece.rows.schema.get_field_index("places"))
    asked = np.repeat(np.arange(piece.rows.num_rows), np.asarray(wanted.value_lengths()))
    keep = np.isin(at, np.asarray(wanted.flatten()) + piece.offsets[asked])
    at, rows, low, high = at[keep], rows[keep], low[keep], high[keep]
    first, last = (low - at) // BLOCK, (high - at) // BLOCK
    count = last - first + 1
    border = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
    start = np.repeat(at + first * BLOCK, count) + (np.arange(border[-1]) - np.repeat(border[:-1], count)) * BLOCK
    rows = np.repeat(rows, count)
    whole = (start >= piece.offsets[rows]) & (start + BLOCK - 1 + LENGTH <= piece.offsets[rows + 1])
    cover = T.mix(np.arange(len(start), dtype=np.uint64) + np.uint64(len(ids))).view(np.int64)  # a block that leaves its text has no cover to share
    cover[whole] = _refined(ids, start[whole], LENGTH + BLOCK - 1)
    return cover, _refined(ids, start + BLOCK - 1, LENGTH - BLOCK + 1), whole, rows, start


def _third_round(piece: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the single stretches in blocks that repeat in part."""
    ids = _identifiers(piece.data)
    blocks = piece.rows.column(piece.rows.schema.get_field_index("open_blocks"))
    rows = np.repeat(np.arange(piece.rows.num_rows), np.asarray(blocks.value_lengths()))
    start = np.asarray(blocks.flatten()) + piece.offsets[rows]
    low, high = np.maximum(start, piece.offsets[rows]), np.minimum(start + BLOCK, piece.offsets[rows + 1] - LENGTH + 1)
    some = high > low
    each = np.flatnonzero(T.covered(low[some], high[some], len(piece.data)))  # once each, though blocks overlap in periodic texts
    return _refined(ids, each, LENGTH), np.searchsorted(piece.offsets, each, side="right") - 1, each


def _rounds(texts: DataFrame, function, names: list[str], types: str) -> DataFrame:
    """Rows that ``function`` makes of texts: its columns, then text_id and place (in bytes within the text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in T.pieces(batches):
            *columns, rows, at = function(piece)
            owner = piece.rows.column(piece.rows.schema.get_field_index("text_id")).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), owner, pa.array(at - piece.offsets[rows])], [*names, "text_id", "place"])

    return T.map_texts(texts, run, f"{types}, text_id long, place long")


def _repeated(rows: DataFrame, bucket: str, *more: Column) -> DataFrame:
    """Buckets that hold more than one place; a number stands for each place, as Spark aggregates numbers fastest.

    They are stored, since Spark splits a very common bucket only in a join
    whose sides both come straight from a shuffle, not from an aggregate.
    """
    place = F.xxhash64("text_id", "place")
    return stored(rows.groupBy(bucket).agg(F.min(place).alias("low"), F.max(place).alias("high"), *more).where("low != high").drop("low", "high"))


def _remove(piece: T.Texts) -> list:
    """Bytes that repeated blocks and stretches cover, as runs, and the digest of the rest."""
    def spans(name: str, length: int) -> tuple[np.ndarray, np.ndarray]:
        column = piece.rows.column(piece.rows.schema.get_field_index(name))
        starts = np.asarray(column.flatten()) + np.repeat(piece.offsets[:-1], np.asarray(column.value_lengths()))
        return starts, starts + length

    parts = spans("covers", LENGTH + BLOCK - 1), spans("stretches", LENGTH)
    starts, ends = (np.concatenate([p[k] for p in parts]).astype(np.int64) for k in (0, 1))
    gone = T.covered(starts, ends, len(piece.data))
    cut = T.runs(gone, piece.offsets)
    kept = [hashlib.sha256(piece.data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in zip(piece.offsets[:-1], piece.offsets[1:], strict=True)]
    base = np.repeat(piece.offsets[:-1], np.diff(cut.first))
    return [T.sums(gone, piece.offsets), kept, T.nested(cut.first, {"start": cut.starts - base, "end": cut.ends - base})]


def repeated_substrings(docs: DataFrame) -> DataFrame:
    """Which bytes of each text belong to a passage of ``LENGTH`` bytes that also starts elsewhere.

    ``docs`` has doc_id and text.  Returns one row per row of ``docs``:
    doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining bytes
    end to end) and removed_spans (byte ranges of the UTF-8 text).

    All occurrences count, also overlapping ones and those within one text; a
    repeated row repeats its whole text.  A null text counts as empty; texts
    under ``LENGTH`` bytes lose nothing.
    """
    narrow = stored(T.with_columns(docs, _describe, "n_bytes long, sha256 string, text_id long", keep=["doc_id"]))
    with_ids = docs.select("doc_id", "text")

    def identify(piece: T.Texts) -> list:
        return _describe(piece)[2:]

    texts = T.with_columns(with_ids, identify, "text_id long", keep=["text"])
    firsts = stored(_rounds(texts, _first_round, ["bucket"], "bucket long"))
    alike = firsts.join(_repeated(firsts, "bucket"), "bucket").groupBy("text_id").agg(F.collect_set("place").alias("places"))
    one_each = narrow.groupBy("text_id").agg(F.min("doc_id").alias("holder"), F.min("sha256").alias("held_sha256"), F.count(F.lit(1)).alias("copies"))
    wanted = alike.join(one_each, "text_id")
    told = with_ids.withColumn("own_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))  # doc_id may be null or shared by different texts
    held = stored(wanted.join(told, F.col("holder").eqNullSafe(F.col("doc_id")) & (F.col("held_sha256") == F.col("own_sha256"))).select("text_id", "copies", "places", "text"))

    blocks = stored(_rounds(held.select("text_id", "places", "text"), _second_round, ["cover", "core", "whole"], "cover long, core long, whole boolean"))
    covers = _repeated(blocks.where("whole"), "cover").withColumn("settled", F.lit(True))
    judged = stored(blocks.join(covers, "cover", "left").select("core", "text_id", "place", F.coalesce("settled", F.lit(False)).alias("settled")))
    partly = _repeated(judged, "core", F.bool_and("settled").alias("all_settled")).where("not all_settled")
    opened = judged.join(partly, "core", "left_semi")
    to_open = opened.groupBy("text_id").agg(F.collect_set("place").alias("open_blocks"))
    single = stored(_rounds(held.select("text_id", "text").join(to_open, "text_id"), _third_round, ["bucket"], "bucket long"))
    stretches = single.join(_repeated(single, "bucket"), "bucket").groupBy("text_id").agg(F.collect_set("place").alias("stretches"))
    settled = judged.where("settled").groupBy("text_id").agg(F.collect_set("place").alias("covers"))

    none = F.array().cast("array<bigint>")
    marked = settled.join(stretches, "text_id", "full").select("text_id", F.coalesce("covers", none).alias("covers"), F.coalesce("stretches", none).alias("stretches"))
    cut = T.with_columns(
        held.where("copies = 1").select("text_id", "text").join(marked, "text_id"), _remove,
        "n_removed long, kept_sha256 string, removed_spans array<struct<start:long,end:long>>", keep=["text_id"], needs=["covers", "stretches"],
    )
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    spans = F.when(whole, everything).otherwise(F.coalesce("removed_spans", F.array().cast("array<struct<start:bigint,end:bigint>>")))
    return narrow.join(one_each.where("copies > 1").select("text_id", "copies"), "text_id", "left").join(cut, "text_id", "left").select(
        "doc_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"), F.size(spans).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"), spans.alias("removed_spans"),
    )


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that the corpus repeats."""
    return repeated_substrings(spark.read.parquet(f"{root}/documents.parquet"))
