"""Market regimes: groups of trading days alike in return and volatility."""

from __future__ import annotations

from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.panel import LOOKBACK, close_panel, series_window
from tickline.session import materialize

REGIMES = 3
SCHEMA = "trade_date date, market_return double, market_volatility double, regime int, probability double"


def market_days(eod_prices: DataFrame, version: str, lookback: int = LOOKBACK) -> DataFrame:
    """The market's return over the latest ``lookback`` days and the deviation of its daily returns, per trading day.

    The market is all symbols with equal weight.  Days with a shorter history
    are left out.
    """
    close = F.col("close_price").cast("double")
    moves = close_panel(eod_prices, version).withColumn("move", close / F.lag(close).over(series_window("trade_date")) - 1)
    daily = moves.where("move is not null").groupBy("trade_date").agg(F.avg("move").alias("move"))
    latest = Window.orderBy("trade_date").rowsBetween(1 - lookback, 0)  # one row a day, so a single task is enough
    days = daily.select(
        "trade_date", F.count("move").over(latest).alias("n"), (F.exp(F.sum(F.log1p("move")).over(latest)) - 1).alias("market_return"),
        F.stddev_samp("move").over(latest).alias("market_volatility"),
    )
    return days.where(F.col("n") == lookback).drop("n")


def market_regimes(days: DataFrame, regimes: int = REGIMES, seed: int = 7) -> DataFrame:
    """Assign every day to one of ``regimes`` normal distributions fitted to all days.

    Regimes are numbered from 1 by rising volatility; ``probability`` is how
    surely the day belongs to its own.  The fit uses the whole history, so
    later days can change how earlier ones are judged.  With fewer than two
    days for each regime nothing is fitted and there is no row.
    """
    days = materialize(days)
    if days.count() < 2 * regimes:
        return days.sparkSession.createDataFrame([], SCHEMA)
    together = VectorAssembler(inputCols=["market_return", "market_volatility"], outputCol="raw").transform(days)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(together).transform(together)
    model = GaussianMixture(k=regimes, seed=seed, maxIter=60).fit(scaled)
    calmest_first = sorted(range(regimes), key=lambda k: model.gaussians[k].mean[1])
    number = F.element_at(F.array(*[F.lit(calmest_first.index(k) + 1) for k in range(regimes)]), F.col("prediction") + 1)
    return model.transform(scaled).select(
        "trade_date", "market_return", "market_volatility", number.alias("regime"), F.array_max(vector_to_array("probability")).alias("probability")
    )
