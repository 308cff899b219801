"""What each account could lose in a day, by replaying past price moves on its present holdings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.decimals import from_product_units, product_units
from tickline.llm.storage import stored
from tickline.operators.panel import close_panel, series_window
from tickline.operators.symbol_facts import with_symbol_facts

SCENARIO_DAYS = 250
TAIL_PERCENT = 5
MAX_PRICE_AGE_DAYS = 7


def account_risk(
    holdings: DataFrame, eod_prices: DataFrame, as_of: dt.date | str, version: str, *,
    scenario_days: int = SCENARIO_DAYS, tail_percent: int = TAIL_PERCENT, max_price_age_days: int = MAX_PRICE_AGE_DAYS,
) -> DataFrame:
    """Market value, value at risk and expected shortfall of each account's holdings (account_id, symbol, quantity).

    Holdings without a close in the latest ``max_price_age_days`` don't count.
    On each of the latest ``scenario_days`` trading days a holding gains its
    value times that day's return, or nothing if its symbol has none.  The
    value at risk is the smallest of the worst ``tail_percent`` losses, the
    expected shortfall their mean.

    A symbol's returns are one short array.  Each group of accounts gets
    these arrays once, and gains are added up where they arise.
    """
    day = F.lit(str(as_of)).cast("date")
    panel = close_panel(eod_prices.where(F.col("trade_date") <= day), version)
    days = [r.trade_date for r in panel.select("trade_date").distinct().orderBy(F.desc("trade_date")).limit(scenario_days).collect()]
    if not days:
        return holdings.sparkSession.createDataFrame([], "account_id string, market_value decimal(38,16), value_at_risk double, expected_shortfall double")

    close = F.col("close_price").cast("double")
    moves = panel.withColumn("move", close / F.lag(close).over(series_window("trade_date")) - 1)
    scenario = (F.col("trade_date") >= F.lit(days[-1])) & F.col("move").isNotNull()
    symbols = moves.groupBy("symbol").agg(
        F.max(F.struct("trade_date", "close_price")).alias("latest"),
        F.map_from_entries(F.collect_list(F.when(scenario, F.struct("trade_date", "move")))).alias("moves"),
    )
    symbols = stored(symbols.where(F.datediff(day, "latest.trade_date") <= max_price_age_days).select(
        "symbol", F.col("latest.close_price").alias("close_price"),
        F.transform(F.array(*map(F.lit, days)), lambda d: F.coalesce(F.try_element_at("moves", d), F.lit(0.0))).alias("facts"),
    ))
    units = product_units(F.col("quantity"), F.col("close_price"))
    value = F.col("quantity").cast("double") * F.col("close_price").cast("double")
    held = stored(holdings.join(symbols.select("symbol", "close_price"), "symbol").select("account_id", "symbol", units.alias("units"), value.alias("value")))
    gains = with_symbol_facts(held, symbols.select("symbol", "facts")).select("part", "account_id", "units", "value", F.posexplode("facts").alias("day", "move"))
    losses = gains.groupBy("part", "account_id", "day").agg(F.sum("units").alias("units"), (-F.sum(F.col("value") * F.col("move"))).alias("loss"))
    tail = -(-len(days) * tail_percent // 100)
    worst = losses.groupBy("part", "account_id").agg(F.first("units").alias("units"), F.slice(F.sort_array(F.collect_list("loss"), asc=False), 1, tail).alias("worst"))
    return worst.select(
        "account_id", from_product_units(F.col("units").cast("decimal(38,0)")).alias("market_value"), F.get("worst", F.lit(tail - 1)).alias("value_at_risk"),
        (F.aggregate("worst", F.lit(0.0), lambda total, loss: total + loss) / tail).alias("expected_shortfall"),
    )
