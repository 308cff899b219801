"""Point-in-time research features of every observation, and how well factors order later returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.decimals import change_ratio
from tickline.operators.panel import HORIZON, LOOKBACK, close_panel, observations, series_window
from tickline.operators.ranking import centred_rank, share_below

#: Momentum over about one, three and twelve months of trading days.
MOMENTUM_LOOKBACKS = (20, 60, 240)


def _with_volatility(rows: DataFrame, lookback: int) -> DataFrame:
    """Add daily_return and volatility, the sample deviation of the latest ``lookback`` daily returns."""
    by_date = series_window("trade_date")
    close = F.col("close_price").cast("double")
    rows = rows.withColumn("daily_return", close / F.lag(close).over(by_date) - 1)
    latest = by_date.rowsBetween(1 - lookback, 0)
    spread = F.when(F.count("daily_return").over(latest) == lookback, F.stddev_samp("daily_return").over(latest))
    return rows.withColumn("volatility", spread)


def feature_table(eod_prices: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Daily return, volatility, momentum and its standing that day, one row per observation.

    ``volatility`` is the sample deviation of the latest ``lookback`` daily
    returns, ``momentum`` the return over as many observations, and
    ``momentum_percentile`` the share of symbols of the same version and
    date whose momentum is strictly lower.  Each is NULL while the series is
    too short.  Nothing looks ahead: later dates change no row.
    """
    rows = _with_volatility(observations(close_panel(eod_prices), lookback, None), lookback)
    rows = rows.select("dataset_version", "symbol", "trade_date", "daily_return", "volatility", F.col("momentum_return").alias("momentum"))
    return share_below(rows, ["dataset_version", "trade_date"], "momentum", "momentum_percentile")


def factor_values(eod_prices: DataFrame, lookbacks: tuple[int, ...] = MOMENTUM_LOOKBACKS, horizon: int = HORIZON) -> DataFrame:
    """Every factor of every observation whose return over the next ``horizon`` observations is known.

    Columns: dataset_version, symbol, trade_date, factor, value and forward_return.
    """
    rows = _with_volatility(observations(close_panel(eod_prices), LOOKBACK, horizon), LOOKBACK)
    by_date = series_window("trade_date")

    def named(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("factor"), value.cast("double").alias("value"))

    momentum = [named(f"momentum_{n}", change_ratio(F.col("close_price"), F.lag("close_price", n).over(by_date))) for n in lookbacks]
    rows = rows.withColumn("factors", F.array(*momentum, named("volatility", F.col("volatility"))))
    known = rows.where("forward_return is not null").select("dataset_version", "symbol", "trade_date", "forward_return", F.inline("factors"))
    return known.where("value is not null")


def compare_factors(values: DataFrame) -> DataFrame:
    """How well each factor orders the symbols of a day by their later return.

    A day's score is the correlation between the ranks by factor and by later
    return (1: same order, -1: reverse).  Days on which all factor values or
    all returns are equal have none.  Per version and factor: the days with a
    score, their mean score and the share with one above 0.
    """
    day = ["dataset_version", "factor", "trade_date"]
    ranked = centred_rank(centred_rank(values, day, "value", "_x"), day, "forward_return", "_y")
    x, y = F.col("_x").cast("decimal(19,0)"), F.col("_y").cast("decimal(19,0)")
    sums = ranked.groupBy(*day).agg(F.sum(x * y).alias("_xy"), F.sum(x * x).alias("_xx"), F.sum(y * y).alias("_yy"))
    score = F.col("_xy").cast("double") / F.sqrt(F.col("_xx").cast("double") * F.col("_yy").cast("double"))
    scored = sums.where("_xx > 0 and _yy > 0").withColumn("score", score)
    return scored.groupBy("dataset_version", "factor").agg(
        F.count(F.lit(1)).alias("date_count"), F.avg("score").alias("mean_score"),
        (F.count_if(F.col("score") > 0) / F.count(F.lit(1))).alias("positive_share"),
    )
