"""Closing prices adjusted for splits and dividends, as known on a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def adjusted_history(staged: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Adjusted closes of staged history rows up to ``as_of``, one row per symbol and date.

    Of repeated rows the one of the smallest source_file, then line, counts.
    Files differ in whether prices before a split are already divided by it:
    ``split_in_prices`` is false where the fall from the previous close is
    nearer to the split than to none, and only then do earlier closes get
    divided.  ``split_adjusted_close`` takes all later splits into account, and
    ``total_return_close`` later dividends as well.
    """
    row = F.struct("source_file", "line_number", "close_price", "dividends", "stock_splits")
    chosen = staged.where(F.col("trade_date") <= F.lit(str(as_of)).cast("date")).groupBy("symbol", "trade_date").agg(F.min(row).alias("row"))
    rows = chosen.select("symbol", "trade_date", "row.close_price", *[F.col(f"row.{c}").cast("double").alias(c) for c in ("dividends", "stock_splits")])

    # latest first: a row's later rows are then those before it, and one sort serves every step
    latest_first = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    close, previous, split = F.col("close_price").cast("double"), F.col("previous"), F.col("stock_splits")
    rows = rows.withColumn("previous", F.lead(close).over(latest_first))
    fall = previous / close
    missing = F.when(split > 1, fall * fall > split).otherwise(fall * fall < split)
    rows = rows.withColumn("split_in_prices", F.when(split.isNotNull() & ~split.isin(0.0, 1.0) & previous.isNotNull(), ~missing))
    rows = rows.withColumn("split_factor", F.when(~F.col("split_in_prices"), 1 / split).otherwise(1.0))
    paid = 1 - F.col("dividends") / (previous * F.col("split_factor"))
    rows = rows.withColumn("dividend_factor", F.when(paid > 0, paid).otherwise(1.0))
    splits, dividends = (F.coalesce(F.product(c).over(later), F.lit(1.0)) for c in ("split_factor", "dividend_factor"))
    return rows.select(
        "symbol", "trade_date", "close_price", "split_in_prices", (close * splits).alias("split_adjusted_close"), (close * splits * dividends).alias("total_return_close")
    )
