"""Find and cut benchmark passages in training documents.

Every run of ``window`` consecutive words of a benchmark item is looked for
in every document.  The hashes of those runs are broadcast as sorted arrays,
about ``block_windows`` of them at a time: a larger benchmark is searched in
several passes over the documents, each adding its hits.  A hash match counts
only after the words themselves have been compared.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import text as T
from tickline.session import materialize

WINDOW = 13
BLOCK_WINDOWS = 250_000
HITS = "n_words long, n_hit long, items array<string>, hit_spans array<struct<start:long,end:long>>"


def _folded_words(piece: T.Texts) -> tuple[T.Words, np.ndarray]:
    found = T.words(piece, T.WORD_CHARS)
    return found, T.Hasher(piece.data, fold_case=True).spans(found.starts, found.ends)


def _phrase(data: bytes, found: T.Words, start: int, length: int) -> bytes:
    span = slice(start, start + length)
    return b" ".join(data[a:b] for a, b in zip(found.starts[span], found.ends[span], strict=True)).lower()


class Needles:
    """Benchmark windows of one length: their sorted hashes, and the phrases and items behind each hash."""

    def __init__(self, length: int, phrases: dict[int, dict[bytes, set[str]]]):
        self.length = length
        self.hashes = np.array(sorted(phrases), np.uint64)
        self.phrases = [phrases[int(h)] for h in self.hashes]
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self.hashes >> np.uint64(42)] = True


def needles(items: list[tuple[str, str | None]], window: int) -> list[Needles]:
    """The windows of benchmark items; an item of fewer words, but not none, is one window."""
    by_length: dict[int, dict[int, dict[bytes, set[str]]]] = {}
    at = 0
    for piece in T.pieces(iter([pa.RecordBatch.from_pydict({"text": pa.array([text for _, text in items], pa.string())})])):
        found, hashes = _folded_words(piece)
        data = piece.data.tobytes()
        for (name, _), first, last in zip(items[at:], found.first[:-1], found.first[1:], strict=False):
            length = min(window, int(last - first))
            for k, h in enumerate(T.windows(hashes[first:last], length) if length else ()):
                by_length.setdefault(length, {}).setdefault(int(h), {}).setdefault(_phrase(data, found, first + k, length), set()).add(name)
        at += piece.rows.num_rows
    return [Needles(length, phrases) for length, phrases in sorted(by_length.items())]


def _search(shared, again: bool):
    def search(piece: T.Texts) -> list:
        found, hashes = _folded_words(piece)
        owners, data = found.owners(), b""
        hit = np.zeros(len(hashes), bool)
        items: dict[int, set[str]] = {}
        if again:
            earlier = piece.rows.column(piece.rows.schema.get_field_index("hit_spans"))
            base = np.repeat(piece.offsets[:-1], np.asarray(earlier.value_lengths()))
            spans = earlier.flatten()
            low, high = (np.asarray(spans.field(k)) + base for k in (0, 1))
            hit |= T.covered(np.searchsorted(found.starts, low), np.searchsorted(found.starts, high), len(hit))
            items = {k: set(names) for k, names in enumerate(piece.rows.column(piece.rows.schema.get_field_index("items")).to_pylist()) if names}
        for needle in shared.value:
            here = T.windows(hashes, needle.length)
            likely = np.flatnonzero(needle.likely[here >> np.uint64(42)])
            place = np.minimum(np.searchsorted(needle.hashes, here[likely]), len(needle.hashes) - 1)
            same = (needle.hashes[place] == here[likely]) & (owners[likely] == owners[likely + needle.length - 1])
            for start, k in zip(likely[same].tolist(), place[same].tolist(), strict=True):
                data = data or piece.data.tobytes()
                names = needle.phrases[k].get(_phrase(data, found, start, needle.length))
                if names:
                    hit[start : start + needle.length] = True
                    items.setdefault(int(owners[start]), set()).update(names)
        cut = T.runs(hit, found.first)
        base = np.repeat(piece.offsets[:-1], np.diff(cut.first))
        spans = T.nested(cut.first, {"start": found.starts[cut.starts] - base, "end": found.ends[cut.ends - 1] - base})
        return [np.diff(found.first), T.sums(hit, found.first), [sorted(items.get(k, ())) for k in range(piece.rows.num_rows)], spans]

    return search


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS, keep: list[str] | None = None
) -> DataFrame:
    """Where passages of ``benchmark`` (item_id, text) occur in ``docs`` (text and any other columns).

    Returns every row of ``docs`` with n_words, n_hit (words inside any
    occurrence of a window), items (sorted ids of the items found) and
    hit_spans (byte ranges of the hit runs in the UTF-8 text).  These replace
    columns of the same names; ``keep`` chooses which others to return.

    Null texts and texts without words have no hits, and benchmark items
    without words or id match nothing.  Repeated rows get equal results.  An
    empty benchmark leaves all documents without hits.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    n_windows = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = max(1, -(-int(n_windows) // block_windows))
    kept = [c for c in (keep or docs.columns) if c not in ("n_words", "n_hit", "items", "hit_spans")]
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(needles([tuple(r) for r in chosen], window))
        last = block == blocks - 1
        docs = T.with_columns(
            docs, _search(shared, block > 0), HITS, keep=kept if last else list(dict.fromkeys([*kept, "text"])), needs=["items", "hit_spans"] if block else None
        )
        docs = docs if last else materialize(docs)
    return docs


def contaminated(share: int = 20) -> Column:
    """Whether benchmark passages make up at least one part in ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def _without_hits() -> Column:
    """The text without the byte ranges in hit_spans, which begin and end with whole characters."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("hit_spans.end"))
    ends = F.concat(F.col("hit_spans.start"), F.array(F.octet_length("text").cast("long")))
    part = lambda start, end: F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), (end - start).cast("int")).cast("string")
    return F.when(F.size("hit_spans") > 0, F.array_join(F.zip_with(starts, ends, part), "")).otherwise(F.col("text"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated documents and cut the shorter benchmark passages out of the others.

    Returns the columns of ``docs``; documents without hits stay as they are.
    """
    return benchmark_hits(docs, benchmark).where(~contaminated()).withColumn("text", _without_hits()).select(*docs.columns)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stems from the benchmark, and which items it holds."""
    docs, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_hits(docs.select("doc_id", "text"), benchmark, keep=["doc_id"]).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"), "hit_spans",
    )
