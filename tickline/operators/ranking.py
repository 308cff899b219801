"""Dense 1..n ranks within groups without putting a group in one task.

A plain ``row_number()`` over ``partitionBy(group)`` sorts each group in a
single task, so one date (or one ranking run) holding most symbols would
be one task.  Here every row first gets a *value bucket*: a fixed,
data-independent band of the ranking value (for returns, bands of
``bucket_width``), monotone in the ranking order.  Rows are numbered within
(group, bucket) — many small window partitions — and each bucket's offset
is the number of group rows in earlier buckets, from a small grouped count.
Equal values share a bucket, so ties are still broken by the tiebreak
columns exactly as a single sort would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.session import materialize


def value_bucket(value: Column, width: float, descending: bool) -> Column:
    """Band index of ``value``; lower index = earlier in the ranking."""
    band = F.floor(value.cast("double") / F.lit(width)).cast("long")
    return -band if descending else band


def rank_within(
    df: DataFrame,
    group: list[str],
    value: str,
    tiebreak: list[Column],
    descending: bool = True,
    bucket_width: float = 0.001,
    rank_col: str = "rank",
    count_col: str | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Add ``rank_col`` = 1..n within each group ordered by ``value``
    (descending by default) then ``tiebreak``; optionally the group size.

    ``value`` must be non-NULL.  The input feeds two branches (counts and
    numbering), so it is materialized once unless ``materialized`` says it
    already is.
    """
    if not materialized:
        df = materialize(df)
    b = df.withColumn("_bucket", value_bucket(F.col(value), bucket_width, descending))
    sizes = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    if count_col:
        offsets = offsets.withColumn(count_col, F.sum("_size").over(Window.partitionBy(*group)).cast("long"))
    v = F.col(value).desc() if descending else F.col(value).asc()
    local = Window.partitionBy(*group, "_bucket").orderBy(v, *tiebreak)
    numbered = b.withColumn("_local", F.row_number().over(local))
    keep = ["_offset"] + ([count_col] if count_col else [])
    out = numbered.join(offsets.select(*group, "_bucket", *keep), [*group, "_bucket"], "inner")
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_offset"
    )


def _standings(df: DataFrame, group: list[str], value: str, bucket_width: float) -> DataFrame:
    """Each group's distinct non-NULL ``value``s, with how many rows are lower (``_lower``), equal (``_n``) and in the group (``_all``).

    Equal values are counted together before anything is ordered, and the
    counts are added up band by band, so neither a large group nor a value
    that many rows share meets in one task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_band", value_bucket(F.col(value), bucket_width, False))
    before = Window.partitionBy(*group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy(*group, "_band").agg(F.sum("_n").alias("_size")).select(
        *group, "_band",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_earlier"),
        F.sum("_size").over(Window.partitionBy(*group)).alias("_all"),
    )
    within = Window.partitionBy(*group, "_band").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("_earlier") + F.coalesce("_inside", F.lit(0))
    return counts.withColumn("_inside", F.sum("_n").over(within)).join(bands, [*group, "_band"]).select(
        *group, value, lower.alias("_lower"), "_n", "_all"
    )


def share_below(df: DataFrame, group: list[str], value: str, share_col: str, bucket_width: float = 0.001) -> DataFrame:
    """Add the share of a group's non-NULL ``value``s that are strictly lower; NULL where ``value`` is."""
    df = materialize(df)
    shares = _standings(df, group, value, bucket_width).select(*group, value, (F.col("_lower") / F.col("_all")).alias(share_col))
    return df.join(shares, [*group, value], "left").select(*df.columns, share_col)


def centred_rank(df: DataFrame, group: list[str], value: str, rank_col: str, bucket_width: float = 0.001) -> DataFrame:
    """Add twice the distance of a row's rank from its group's mean rank; equal values share their average rank.

    These are whole numbers that add up to 0 in each group, so sums of their
    products are exact.  NULL where ``value`` is.
    """
    df = materialize(df)
    ranks = _standings(df, group, value, bucket_width).select(*group, value, (2 * F.col("_lower") + F.col("_n") - F.col("_all")).alias(rank_col))
    return df.join(ranks, [*group, value], "left").select(*df.columns, rank_col)
