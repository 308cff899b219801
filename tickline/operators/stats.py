"""Exact summary statistics over decimal returns.

Means are exact decimal sums, cast to double and divided once (a decimal
quotient would be cut to the operands' scale by Spark's precision rules).  Medians
are exact: the middle value, or the mean of the two middle values.  Values
are numbered within their group (in value buckets, so no group is sorted
in one task, and nothing is collected into a list), and the middle rows
are then picked by conditional aggregates, so a median sits in the same ``groupBy`` as the
other measures and no second pass or self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(c: Column) -> Column:
    """Mean of a decimal column: exact sum over count, as double."""
    return F.sum(c.cast("decimal(38,8)")).cast("double") / F.count(c)


def with_median_rank(df: DataFrame, keys: list[str], value: str, tag: str = "m") -> DataFrame:
    """Number ``value`` within each group of ``keys`` (NULLs are not
    numbered or counted) so :func:`median_of` can pick the middle rows.

    Numbering uses :func:`tickline.operators.ranking.rank_within`, so a
    large group is spread over many value buckets instead of one task.
    """
    from tickline.operators.ranking import rank_within
    from tickline.session import materialize

    df = materialize(df)
    present = df.where(F.col(value).isNotNull())
    numbered = rank_within(
        present, keys, value, [], descending=False, rank_col=f"_{tag}_rn", count_col=f"_{tag}_n",
        materialized=True,
    )
    missing = df.where(F.col(value).isNull()).withColumn(f"_{tag}_rn", F.lit(None).cast("long")).withColumn(
        f"_{tag}_n", F.lit(None).cast("long")
    )
    return numbered.unionByName(missing)


def is_middle(tag: str = "m") -> Column:
    rn, n = F.col(f"_{tag}_rn"), F.col(f"_{tag}_n")
    return (rn == F.floor((n + 1) / 2)) | (rn == F.floor(n / 2) + 1)


def median_of(value: str, tag: str = "m", where: Column | None = None, decimal: bool = True) -> Column:
    """Aggregate expression: exact median of ``value`` over rows annotated
    by :func:`with_median_rank` (optionally restricted by ``where``)."""
    cond = is_middle(tag) if where is None else (is_middle(tag) & where)
    v = F.col(value).cast("decimal(38,8)") if decimal else F.col(value).cast("double")
    return F.sum(F.when(cond, v)).cast("double") / F.count(F.when(cond, F.lit(1)))


def hit(action: Column, ret: Column) -> Column:
    """BUY with a positive return or SELL with a negative one; zero misses."""
    return ((action == "BUY") & (ret > 0)) | ((action == "SELL") & (ret < 0))
