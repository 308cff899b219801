"""Momentum portfolios with trading costs: their value on every day, and how they compare.

Between two rebalancing days a portfolio only follows prices, and a cost is a
share of its value then.  So every period's growth and cost follow from closes
alone, all periods of all settings are worked out at once, and a running
product over a setting's days joins them into its value.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.asof import asof_lookup
from tickline.operators.panel import SERIES_KEY, close_panel
from tickline.operators.signals import ranking_history
from tickline.session import materialize

TOP_N = (2, 10)
STEPS = (5, 20)
COST_RATES = ("0", "0.001")
SETTING = ["top_n", "step", "cost_rate"]
PERIOD = ["top_n", "step", "period"]


def _periods(days: DataFrame, ranks: DataFrame, top_n: tuple[int, ...], steps: tuple[int, ...]) -> tuple[DataFrame, DataFrame]:
    """Days with the period they fall in, and what each period holds: an equal share of each of its best ranked symbols."""
    choice = F.explode(F.array(*[F.struct(F.lit(n).cast("long").alias("top_n"), F.lit(s).cast("long").alias("step")) for n, s in product(top_n, steps)]))
    dated = days.withColumn("_s", choice).select("trade_date", "day", "_s.*").withColumn("period", F.floor(F.col("day") / F.col("step")))
    starts = dated.where(F.col("day") % F.col("step") == 0).select("trade_date", *PERIOD)
    chosen = ranks.where(F.col("rank") <= max(top_n)).join(starts, "trade_date").where(F.col("rank") <= F.col("top_n"))
    held = chosen.select(*PERIOD, "symbol", (1 / F.least("top_n", "ranked_count")).alias("share"))
    return dated, held


def strategy_values(
    eod_prices: DataFrame, version: str, *, top_n: tuple[int, ...] = TOP_N, steps: tuple[int, ...] = STEPS, cost_rates: tuple[str, ...] = COST_RATES
) -> DataFrame:
    """Value of 1 invested in each setting on every trading day from the first ranked one on.

    Every ``step`` days the value is spread equally over the ``top_n`` symbols
    with the greatest momentum (all if fewer, cash if none), which costs
    ``cost_rate`` of the value whose symbol changes.  Columns: top_n, step,
    cost_rate, trade_date, value.
    """
    panel = materialize(close_panel(eod_prices, version))
    ranks = materialize(ranking_history(eod_prices, version).select("trade_date", "rank", "symbol", "ranked_count"))
    first = ranks.agg(F.min("trade_date")).first()[0]
    dates = panel.where(F.col("trade_date") >= F.lit(first)).select("trade_date").distinct()
    days = dates.withColumn("day", (F.row_number().over(Window.orderBy("trade_date")) - 1).cast("long"))  # a calendar, so few rows
    dated, held = _periods(days, ranks, top_n, steps)
    dated, held = materialize(dated), materialize(held)

    # each holding on every day of its period and on the day that ends it
    ends = dated.where((F.col("day") % F.col("step") == 0) & (F.col("period") > 0)).withColumn("period", F.col("period") - 1)
    priced = held.join(dated.withColumn("ending", F.lit(False)).unionByName(ends.withColumn("ending", F.lit(True))), PERIOD)
    priced = priced.withColumn("dataset_version", F.lit(version))
    closes = asof_lookup(priced.select(*SERIES_KEY, "trade_date"), panel, ["close_price"], probe_date="trade_date")
    priced = priced.join(closes, [*SERIES_KEY, "trade_date"]).withColumn("close", F.col("close_price").cast("double"))
    bought = F.first("close").over(Window.partitionBy(*PERIOD, "symbol").orderBy("day"))
    worth = materialize(priced.withColumn("worth", F.col("share") * F.col("close") / bought).select(*PERIOD, "symbol", "trade_date", "day", "ending", "worth"))

    growth = worth.groupBy(*PERIOD, "trade_date", "ending").agg(F.sum("worth").alias("growth"))
    ended = growth.where("ending").select(*PERIOD, F.col("growth").alias("whole"))
    before = worth.where("ending").join(ended, PERIOD).select("top_n", "step", (F.col("period") + 1).alias("period"), "symbol", (-F.col("worth") / F.col("whole")).alias("share"))
    moved = held.unionByName(before).groupBy(*PERIOD, "symbol").agg(F.abs(F.sum("share")).alias("moved")).groupBy(*PERIOD).agg(F.sum("moved").alias("moved"))

    # what each period starts with: all earlier growth, less all costs so far
    costs = F.explode(F.array(*[F.lit(c).cast("decimal(10,8)") for c in cost_rates])).alias("cost_rate")
    periods = dated.select(*PERIOD).distinct().join(moved, PERIOD, "left").join(ended, PERIOD, "left").select("*", costs)
    so_far = Window.partitionBy(*SETTING).orderBy("period")
    kept = F.product(1 - F.col("cost_rate").cast("double") * F.coalesce("moved", F.lit(0.0))).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    grown = F.product(F.coalesce("whole", F.lit(1.0))).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    periods = periods.select(*PERIOD, "cost_rate", (kept * F.coalesce(grown, F.lit(1.0))).alias("start_value"))
    daily = dated.join(growth.where("not ending").select(*PERIOD, "trade_date", "growth"), [*PERIOD, "trade_date"], "left")
    return daily.join(periods, PERIOD).select(*SETTING, "trade_date", (F.col("start_value") * F.coalesce("growth", F.lit(1.0))).alias("value"))


def compare_strategies(values: DataFrame) -> DataFrame:
    """Total return, volatility, Sharpe ratio and greatest fall of each setting's value, which starts from 1; nothing is annualised."""
    by_day = Window.partitionBy(*SETTING).orderBy("trade_date")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    rows = values.withColumn("change", F.col("value") / F.lag("value", 1, 1.0).over(by_day) - 1)
    rows = rows.withColumn("fall", 1 - F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(upto)))
    spread = F.stddev_samp("change")
    return rows.groupBy(*SETTING).agg(
        (F.max_by("value", "trade_date") - 1).alias("total_return"), spread.alias("volatility"),
        F.when(spread != 0, F.avg("change") / spread).alias("sharpe"), F.max("fall").alias("max_drawdown"),
    )
