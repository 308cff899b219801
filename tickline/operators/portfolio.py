"""Portfolio transactions, positions and valuation.

Holdings are running sums of signed quantities in (trade_date,
transaction_id) order per (account, symbol).  To keep a heavily traded
account or symbol from landing in one window partition, the running sum is
taken in two levels: first within each (account, symbol, day), giving the
day's net and its lowest intraday running balance; then across days, whose
number per series is bounded by the calendar.  A series is oversold when
the balance before a day plus that day's lowest intraday balance goes
below zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickline.functions.decimals import PRICE, VALUE, exact_product, from_product_units, product_units
from tickline.functions.rules import all_hold, broken_reasons
from tickline.functions.text import norm_code
from tickline.llm.storage import stored
from tickline.operators.symbol_facts import with_symbol_facts
from tickline.session import materialize

QTY = "decimal(28,8)"
SERIES = ["account_id", "symbol"]


def parse_transactions(trades: DataFrame) -> DataFrame:
    """Normalised, distinct transactions with a valid flag and reason.

    Symbol and side are trimmed and upper-cased.  Exact repeated rows count
    once; a transaction id carried by differing rows invalidates all of
    them.  One sort by transaction id finds both.
    """
    norm = trades.select(
        "transaction_id", "account_id",
        norm_code(F.col("symbol")).alias("symbol"),
        "trade_date",
        norm_code(F.col("side")).alias("side"),
        "quantity", "unit_price", "fees",
    )
    rest = norm.columns[1:]
    ordered = Window.partitionBy("transaction_id").orderBy(*rest)
    content = F.struct(*rest)
    rows = norm.select(
        "*", F.dense_rank().over(ordered).alias("_version"), F.lag(content).over(ordered).eqNullSafe(content).alias("_repeated")
    )
    copies = F.max("_version").over(Window.partitionBy("transaction_id"))
    rules = [
        (F.col("side").isin("BUY", "SELL"), "side must be BUY or SELL"),
        (F.col("quantity") > 0, "quantity must be > 0"),
        (F.col("unit_price") > 0, "unit_price must be > 0"),
        (F.col("fees") >= 0, "fees must be >= 0"),
        (F.length("symbol") > 0, "symbol is missing or blank"),
        (F.col("_copies") == 1, "transaction_id reused by differing rows"),
    ]
    out = rows.withColumn("_copies", copies).where(~F.col("_repeated"))
    return out.select(
        "transaction_id", "account_id",
        "symbol",
        "trade_date", "side", "quantity", "unit_price", "fees",
        all_hold(rules).alias("valid"),
        broken_reasons(rules).alias("reason"),
    )


def _signed(valid: DataFrame) -> DataFrame:
    q = F.col("quantity").cast(QTY)
    return valid.select(
        "account_id", "symbol", "trade_date", "transaction_id",
        F.when(F.col("side") == "SELL", -q).otherwise(q).alias("_q"),
    )


def _is_last(order: WindowSpec) -> Column:
    """Whether no row follows: there running values are those of the whole group, without a second grouping."""
    return F.lead(F.lit(True)).over(order).isNull()


def daily_flows(valid: DataFrame) -> DataFrame:
    """Per (account, symbol, day): net quantity, trade count and the lowest
    running balance within the day (relative to its start)."""
    day = Window.partitionBy(*SERIES, "trade_date").orderBy("transaction_id")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = _signed(valid).withColumn("_run", F.sum("_q").over(so_far))
    return running.select(
        *SERIES, "trade_date",
        F.col("_run").cast(QTY).alias("day_net"),
        F.min("_run").over(so_far).cast(QTY).alias("day_low"),
        F.row_number().over(day).cast("long").alias("day_trades"),
        _is_last(day).alias("_last"),
    ).where("_last").drop("_last")


def balances(days: DataFrame) -> DataFrame:
    """Adds the balance before each day and the day's lowest balance."""
    w = Window.partitionBy(*SERIES).orderBy("trade_date")
    before = F.coalesce(
        F.sum("day_net").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).cast(QTY)
    return days.withColumn("before", before).withColumn("low", (F.col("before") + F.col("day_low")).cast(QTY))


def positions(parsed: DataFrame) -> DataFrame:
    """Final holding, valid trade count and oversold flag per (account,
    symbol); flat series that were never oversold are left out."""
    series = Window.partitionBy(*SERIES).orderBy("trade_date")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = balances(daily_flows(parsed.where("valid"))).select(
        *SERIES,
        (F.col("before") + F.col("day_net")).cast(QTY).alias("quantity"),
        F.sum("day_trades").over(so_far).alias("trade_count"),
        (F.min("low").over(so_far) < 0).alias("oversold"),
        _is_last(series).alias("_last"),
    )
    return out.where(F.col("_last") & ((F.col("quantity") != 0) | F.col("oversold"))).select(
        "account_id", "symbol", F.col("quantity").cast(PRICE), "trade_count", "oversold"
    )


def first_oversells(parsed: DataFrame) -> DataFrame:
    """Per oversold (account, symbol): the first transaction that took the
    running balance below zero."""
    valid = parsed.where("valid")
    b = balances(daily_flows(valid))
    bad_days = b.where(F.col("low") < 0).select(*SERIES, "trade_date", "before")
    s = _signed(valid).join(bad_days, [*SERIES, "trade_date"], "left_semi").join(
        bad_days, [*SERIES, "trade_date"]
    )
    w = Window.partitionBy(*SERIES, "trade_date").orderBy("transaction_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    s = s.withColumn("_bal", F.col("before") + F.sum("_q").over(w).cast(QTY)).where(F.col("_bal") < 0)
    first = F.min(F.struct("trade_date", "transaction_id", "_bal"))
    return s.groupBy(*SERIES).agg(first.alias("_f")).select(
        *SERIES,
        F.col("_f.trade_date").alias("trade_date"),
        F.col("_f.transaction_id").alias("transaction_id"),
        F.col("_f._bal").cast(PRICE).alias("balance_after"),
    )


def realised_profit(parsed: DataFrame) -> DataFrame:
    """Profit of every sale against the earliest purchases still held.

    All units that an account buys of a symbol are numbered in order of
    purchase, and so are those it sells.  A sale then uses up the units from
    its first to its last number, and its cost is the difference of what was
    spent up to either.  Both ends find the purchase they fall in by one sort
    of purchases and ends, so no sale is paired with its purchases.

    A sale of more than is held, and every later one of that account and
    symbol, has no cost, profit or first_bought.  Fees don't count.
    """
    order = Window.partitionBy(*SERIES).orderBy("trade_date", "transaction_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    quantity, buys = F.col("quantity").cast(QTY), F.col("side") == "BUY"
    value = product_units(F.col("quantity"), F.col("unit_price"))
    so_far = lambda chosen, amount: F.coalesce(F.sum(F.when(chosen, amount)).over(before), F.lit(0))
    trades = parsed.where("valid").select(
        "transaction_id", *SERIES, "trade_date", "side", "quantity", "unit_price",
        so_far(buys, quantity).cast(QTY).alias("bought"),
        so_far(~buys, quantity).cast(QTY).alias("sold"),
        so_far(buys, value).cast("decimal(38,0)").alias("spent"),
    )
    short = F.max(~buys & (F.col("sold") + quantity > F.col("bought"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    trades = materialize(trades.withColumn("short", short))
    lot = F.struct("bought", "spent", "unit_price", "trade_date")
    lots = trades.where(buys).select(*SERIES, F.col("bought").alias("unit"), F.lit(0).alias("kind"), lot.alias("lot"), F.lit(None).cast("string").alias("transaction_id"))
    ends = F.explode(F.array(F.struct(F.col("sold").alias("unit"), F.lit(1).alias("kind")), F.struct((F.col("sold") + quantity).cast(QTY).alias("unit"), F.lit(2).alias("kind"))))
    sales = trades.where(~buys & ~F.col("short")).select(*SERIES, "transaction_id", ends.alias("end"))
    sweep = Window.partitionBy(*SERIES).orderBy("unit", "kind").rowsBetween(Window.unboundedPreceding, 0)
    placed = lots.unionByName(sales.select(*SERIES, "end.*", "transaction_id"), allowMissingColumns=True)
    placed = placed.withColumn("lot", F.last("lot", ignorenulls=True).over(sweep)).where("kind > 0")
    spent = F.col("lot.spent") + product_units(F.col("unit") - F.col("lot.bought"), F.col("lot.unit_price"))
    costs = placed.groupBy("transaction_id").agg(
        F.sum(F.when(F.col("kind") == 2, spent).otherwise(-spent)).cast("decimal(38,0)").alias("cost"),
        F.min(F.when(F.col("kind") == 1, F.col("lot.trade_date"))).alias("first_bought"),
    )
    return trades.where(~buys).join(costs, "transaction_id", "left").select(
        "transaction_id", *SERIES, "trade_date", "quantity",
        from_product_units(value).alias("proceeds"),
        from_product_units(F.col("cost")).alias("cost"),
        from_product_units(value - F.col("cost")).alias("profit"),
        "first_bought",
    )


def latest_prices(eod_prices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Latest positive close on or before ``as_of`` per symbol, any version
    (ties: latest ingested_at, greater source_file, greater close)."""
    rows = eod_prices.where((F.col("close_price") > 0) & (F.col("trade_date") <= F.lit(str(as_of)).cast("date")))
    best = F.max(F.struct("trade_date", "ingested_at", "source_file", "close_price"))
    return rows.groupBy("symbol").agg(best.alias("_b")).select(
        "symbol", F.col("_b.trade_date").alias("price_date"), F.col("_b.close_price").alias("close_price")
    )


def valuation(
    parsed: DataFrame, eod_prices: DataFrame, as_of: dt.date | str, max_price_age_days: int = 7
) -> DataFrame:
    """Holdings valued at ``as_of`` plus one TOTAL row over VALUED rows.

    The valued holdings are stored, so that the total doesn't work them out again.
    """
    held = positions(parsed).where((F.col("quantity") > 0) & ~F.col("oversold"))
    priced = held.join(latest_prices(eod_prices, as_of), "symbol", "left")
    age = F.datediff(F.lit(str(as_of)).cast("date"), F.col("price_date"))
    status = (
        F.when(F.col("price_date").isNull(), "NO_PRICE")
        .when(age > max_price_age_days, "STALE_PRICE")
        .otherwise("VALUED")
    )
    rows = stored(priced.withColumn("status", status).select(
        "account_id", "symbol", "quantity", "price_date", "close_price", "status",
        F.when(F.col("status") == "VALUED", exact_product(F.col("quantity"), F.col("close_price"))).alias(
            "market_value"
        ),
    ))
    total = rows.agg(F.sum("market_value").cast(VALUE).alias("market_value")).select(
        F.lit(None).cast("string").alias("account_id"),
        F.lit(None).cast("string").alias("symbol"),
        F.lit(None).cast(PRICE).alias("quantity"),
        F.lit(None).cast("date").alias("price_date"),
        F.lit(None).cast(PRICE).alias("close_price"),
        F.lit("TOTAL").alias("status"),
        F.coalesce(F.col("market_value"), F.lit(0).cast(VALUE)).alias("market_value"),
    )
    return rows.unionByName(total)


def _months(until: Column) -> Column:
    """A row for each month from ``month`` to the one before ``next_month``, or to ``until``."""
    last = F.least(F.coalesce(F.add_months("next_month", -1), until), until)
    return F.explode(F.sequence(F.col("month"), last, F.expr("INTERVAL 1 MONTH")))


def value_history(
    parsed: DataFrame, eod_prices: DataFrame, max_price_age_days: int = 7
) -> DataFrame:
    """Point-in-time value of every account at each month end.

    Holdings, oversold flags and prices at month end M use only trades and
    prices dated on or before M.  A holding is one row for each month in
    which it changed, a symbol's month-end closes are one short array.  They
    are spread over all months only where an account's holdings lie together,
    so the rows of single months never move.
    """
    # the last month is one scalar; fetching it keeps the months free of joins
    # against a one-row frame
    last_day = eod_prices.agg(F.max("trade_date")).first()[0]
    if last_day is None:
        return parsed.sparkSession.createDataFrame(
            [], "account_id string, month_end date, total_value decimal(38,16), "
            "valued_count bigint, unpriced_count bigint, oversold_count bigint"
        )
    last = F.trunc(F.lit(str(last_day)).cast("date"), "MM")
    series = Window.partitionBy(*SERIES).orderBy("trade_date")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = balances(daily_flows(parsed.where("valid"))).where("trade_date is not null").withColumn("month", F.trunc("trade_date", "MM"))
    changed = days.select(
        *SERIES, "month",
        F.lead("month").over(series).alias("next_month"),
        F.sum("day_net").over(so_far).cast(QTY).alias("qty"),
        (F.min("low").over(so_far) < 0).alias("oversold"),
    )
    held = stored(changed.where((F.col("month") <= last) & ~F.col("month").eqNullSafe(F.col("next_month"))))

    best = F.max(F.struct("trade_date", "ingested_at", "source_file", "close_price")).alias("best")
    monthly = eod_prices.where("close_price > 0").groupBy("symbol", F.trunc("trade_date", "MM").alias("month")).agg(best)
    monthly = monthly.select(
        "symbol", "month", F.col("best.trade_date").alias("price_date"), F.col("best.close_price").alias("close"),
        F.lead("month").over(Window.partitionBy("symbol").orderBy("month")).alias("next_month"),
    )
    closes = monthly.select("symbol", "price_date", "close", _months(last).alias("month"))
    usable = closes.where(F.datediff(F.last_day("month"), "price_date") <= max_price_age_days)
    closes = usable.groupBy("symbol").agg(F.map_from_entries(F.collect_list(F.struct("month", "close"))).alias("facts"))
    rows = with_symbol_facts(held, stored(closes)).select("part", "account_id", "qty", "oversold", "facts", _months(last).alias("month"))
    rows = rows.withColumn("close", F.try_element_at("facts", "month"))
    live = (F.col("qty") > 0) & ~F.col("oversold")
    valued = live & F.col("close").isNotNull()
    out = rows.groupBy("part", "account_id", F.last_day("month").alias("month_end")).agg(
        F.sum(F.when(valued, product_units(F.col("qty"), F.col("close")))).cast("decimal(38,0)").alias("_units"),
        F.count_if(valued).cast("long").alias("valued_count"),
        F.count_if(live & F.col("close").isNull()).cast("long").alias("unpriced_count"),
        F.count_if(F.col("oversold")).cast("long").alias("oversold_count"),
    )
    total = F.coalesce(from_product_units(F.col("_units")), F.lit(0).cast(VALUE)).alias("total_value")
    return out.select("account_id", "month_end", total, "valued_count", "unpriced_count", "oversold_count")
