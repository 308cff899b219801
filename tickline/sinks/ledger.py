"""Append-only ledgers keyed by an id.

Parquet has no MERGE, so a ledger is a folder of appended files.  A batch
is checked as a whole before anything is written: keys repeated inside the
batch are refused, and keys already stored are refused or skipped.  The
check is a ``left_semi`` join against the stored keys, so it scales with
the ledger.  Ledgers assume a single writer per folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.session import checkpoint_root, path_exists


class LedgerConflict(ValueError):
    """A key of the batch is repeated or already stored."""


def read_ledger(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame | None:
    """Stored rows, or ``None`` (or an empty frame shaped ``like``) when the
    ledger does not exist yet."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    if like is not None:
        return like.limit(0)
    return None


def keyed_append(
    batch: DataFrame,
    path: str,
    keys: list[str],
    on_conflict: str = "refuse",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Append ``batch`` to the ledger at ``path`` once per key.

    ``on_conflict``: ``"refuse"`` raises :class:`LedgerConflict` when a key
    is already stored; ``"skip"`` writes only new keys.  Keys repeated inside
    the batch always refuse.  Returns the rows written.
    """
    if on_conflict not in ("refuse", "skip"):
        raise ValueError("on_conflict must be 'refuse' or 'skip'")
    spark = batch.sparkSession
    repeated = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise LedgerConflict(f"keys repeated in the batch: {[tuple(r[k] for k in keys) for r in repeated]}")
    stored = read_ledger(spark, path)
    new = batch
    if stored is not None:
        clash = batch.join(stored.select(*keys), keys, "left_semi")
        if on_conflict == "refuse":
            sample = clash.select(*keys).limit(5).collect()
            if sample:
                raise LedgerConflict(f"keys already stored: {[tuple(r) for r in sample]}")
        else:
            new = batch.join(stored.select(*keys), keys, "left_anti")
    # materialise once: the anti-join must not re-read files this write adds
    checkpoint_root(spark)
    new = new.checkpoint(eager=True)
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return new


def lookup(ledger: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows for a frame of wanted keys, with ``match_count``.

    Every wanted key gets a row: ``match_count`` 0 (nothing stored, other
    columns NULL), 1 (found), or more (the ledger repeats the key; each
    copy is returned so the caller can refuse).  One join, whatever the
    number of keys asked for.
    """
    counts = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("match_count"))
    found = wanted.select(*keys).distinct().join(counts, keys, "left").join(ledger, keys, "left")
    return found.withColumn("match_count", F.coalesce("match_count", F.lit(0)).cast("long"))
