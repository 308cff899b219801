"""Symbol universes: normalised watchlists and their stable identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.text import blank, norm_symbol


def symbols_hash(symbols: Column) -> Column:
    """Lower-case hex SHA-256 of distinct symbols sorted by code point and
    joined with newlines (no trailing newline); NULL for an empty set.

    Spark sorts strings by their UTF-8 bytes, which is code-point order.
    """
    s = F.array_sort(F.array_distinct(symbols))
    return F.when(F.size(s) > 0, F.sha2(F.array_join(s, "\n"), 256))


def universe_hash(watchlists: DataFrame) -> DataFrame:
    """Per list: number of distinct usable symbols and their hash."""
    sym = norm_symbol(F.col("symbol"))
    out = watchlists.groupBy("list_name").agg(F.collect_set(sym).alias("_s"))
    return out.select(
        "list_name",
        F.size("_s").cast("long").alias("symbol_count"),
        symbols_hash(F.col("_s")).alias("universe_hash"),
    )


def parse_watchlists(watchlists: DataFrame) -> DataFrame:
    """Normalised (list, symbol) rows with a per-list usable flag.

    A list is unusable when an entry is blank, two entries collide after
    normalising, or nothing is left.  A list with no usable entry gives one
    row with a NULL symbol.
    """
    sym = norm_symbol(F.col("symbol"))
    per_list = watchlists.groupBy("list_name").agg(
        F.count_if(blank(F.col("symbol"))).alias("_blank"),
        F.count(sym).alias("_entries"),
        F.count_distinct(sym).alias("_distinct"),
    )
    usable = (F.col("_blank") == 0) & (F.col("_entries") == F.col("_distinct")) & (F.col("_distinct") > 0)
    flags = per_list.select("list_name", usable.alias("usable"), "_distinct")
    rows = watchlists.select("list_name", sym.alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
    listed = rows.join(flags.drop("_distinct"), "list_name", "inner")
    empty = flags.where(F.col("_distinct") == 0).select(
        "list_name", F.lit(None).cast("string").alias("symbol"), F.lit(False).alias("usable")
    )
    return listed.select("list_name", "symbol", "usable").unionByName(empty)
