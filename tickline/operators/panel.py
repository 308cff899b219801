"""Canonical close panels and per-symbol observation series.

A *panel* holds, per ``(dataset_version, symbol, trade_date)``, the one
stored row that survives: latest ``ingested_at``, then greatest
``source_file``, then greatest ``close_price``; only rows with a positive
close take part.  An *observation series* numbers a symbol's panel rows in
date order; lookbacks and horizons count observations, not days.

Scale notes: the survivor is chosen with a grouped ``max`` of a struct,
which Spark combines map-side before the shuffle, so a key repeated many
times never lands whole in one task.  Series windows are partitioned by
``(dataset_version, symbol)``; after de-duplication a series holds at most
one row per trading day, so a window partition is bounded by the calendar,
not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.decimals import change_ratio, momentum_action, momentum_score

SERIES_KEY = ("dataset_version", "symbol")
LOOKBACK = 20
HORIZON = 20


def survivor_order() -> list[str]:
    """Fields ordering rows of one key, best last under ``max``."""
    return ["ingested_at", "source_file", "close_price"]


def close_panel(eod_prices: DataFrame, version: str | None = None) -> DataFrame:
    """One close per (dataset_version, symbol, trade_date).

    Columns: dataset_version, symbol, trade_date, close_price.
    """
    rows = eod_prices.where(F.col("close_price") > 0)
    if version is not None:
        rows = rows.where(F.col("dataset_version") == F.lit(version))
    best = F.max(F.struct(*survivor_order())).alias("best")
    return rows.groupBy("dataset_version", "symbol", "trade_date").agg(best).select(
        "dataset_version", "symbol", "trade_date", F.col("best.close_price").alias("close_price")
    )


def series_window(*order: Column | str) -> Window:
    return Window.partitionBy(*SERIES_KEY).orderBy(*(order or ("trade_date",)))


def observations(
    panel: DataFrame,
    lookback: int = LOOKBACK,
    horizon: int | None = HORIZON,
) -> DataFrame:
    """Number each series and attach the closes ``lookback`` back and
    ``horizon`` ahead (in observations).

    Adds: obs (1 = oldest), prev_close, momentum_return, and when a horizon
    is given future_date, future_close_price and forward_return.
    """
    w = series_window("trade_date")
    out = panel.withColumn("obs", F.row_number().over(w).cast("long")).withColumn(
        "prev_close", F.lag("close_price", lookback).over(w)
    )
    out = out.withColumn("momentum_return", change_ratio(F.col("close_price"), F.col("prev_close")))
    if horizon is not None:
        out = (
            out.withColumn("future_date", F.lead("trade_date", horizon).over(w))
            .withColumn("future_close_price", F.lead("close_price", horizon).over(w))
            .withColumn("forward_return", change_ratio(F.col("future_close_price"), F.col("close_price")))
        )
    return out


def with_signal(df: DataFrame, momentum: str = "momentum_return") -> DataFrame:
    """Add score and action derived from the rounded momentum."""
    m = F.col(momentum)
    return df.withColumn("score", momentum_score(m)).withColumn("action", momentum_action(m))


def normalized_universe(watchlists: DataFrame, list_name: str | None) -> DataFrame | None:
    """Symbols of one list, trimmed, upper-cased, blanks dropped, distinct.

    ``None`` means every symbol (no universe filter).
    """
    if list_name is None:
        return None
    from tickline.functions.text import norm_symbol

    return (
        watchlists.where(F.col("list_name") == F.lit(list_name))
        .select(norm_symbol(F.col("symbol")).alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )
