"""Bring long series of facts about symbols, such as prices or returns, to the accounts that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_HOLDINGS = 400_000
LEAST_HOLDINGS = 20_000


def with_symbol_facts(holdings: DataFrame, facts: DataFrame) -> DataFrame:
    """Add each symbol's ``facts`` (symbol, facts) to its ``holdings`` (account_id, symbol and others); null if it has none.

    A join by symbol would scatter an account's holdings, and a value for
    each of them and each fact would have to move before they could be added
    up.  Here accounts are dealt into parts, every part gets the facts once,
    and one sort brings them to its holdings.  The result has the column
    ``part``: grouping by part, account_id and anything else moves nothing.

    Both inputs are read more than once, so they should be stored.  ``facts``
    has at most one row for each symbol.
    """
    rows, cores = holdings.count(), holdings.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-rows // PART_HOLDINGS), min(cores, rows // LEAST_HOLDINGS))
    part = F.pmod(F.xxhash64("account_id"), F.lit(parts).cast("long"))
    offered = facts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    held = holdings.withColumn("part", part).withColumn("_held", F.lit(True))
    dealt = held.unionByName(offered.withColumn("_held", F.lit(False)), allowMissingColumns=True).repartitionByRange(parts, "part")
    facts_first = Window.partitionBy("part", "symbol").orderBy("_held").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dealt.withColumn("facts", F.first("facts").over(facts_first)).where("_held").drop("_held")
