"""Figures of an account are added up where its holdings lie, and don't depend on how accounts are dealt out."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from tickline.operators import portfolio, symbol_facts
from tickline.operators.risk import account_risk

DAY = dt.date(2025, 1, 1)
PRICES = "exchange string, symbol string, trade_date date, ingested_at timestamp, source_file string, close_price decimal(20,8), dataset_version string"


@pytest.fixture(scope="module")
def prices(spark):
    rows = [("X", s, DAY + dt.timedelta(days=k), dt.datetime(2025, 6, 1), "f", 10 + (k * n) % 7, "v") for n, s in enumerate("ABC", 1) for k in range(40)]
    return spark.createDataFrame([(*r[:5], Decimal(r[5]), r[6]) for r in rows], PRICES)


def _moves_after_explode(df):
    plan = df._jdf.queryExecution().executedPlan().toString().split("Generate ")[0]
    return re.findall("Exchange", plan)


def _in_one_part_and_many(monkeypatch, compute):
    whole = sorted(compute().collect())
    monkeypatch.setattr(symbol_facts, "PART_HOLDINGS", 2)
    assert whole and sorted(compute().collect()) == whole


def test_risk_adds_up_days_in_place(spark, prices, monkeypatch):
    held = spark.createDataFrame([(f"a{k % 5}", "ABCD"[k // 5], k + 1) for k in range(20)], "account_id string, symbol string, quantity int")
    held = held.withColumn("quantity", held["quantity"].cast("decimal(20,8)"))
    compute = lambda: account_risk(held, prices, DAY + dt.timedelta(days=39), "v")
    assert not _moves_after_explode(compute())
    _in_one_part_and_many(monkeypatch, compute)


def _trades(spark):
    rows = [(f"t{k:02d}", f"a{k % 5}", "ABCD"[k % 4], DAY + dt.timedelta(days=k), "SELL" if k % 7 == 6 else "BUY", Decimal(k + 1), Decimal(3), Decimal(0)) for k in range(30)]
    return spark.createDataFrame(rows + rows[:3], "transaction_id string, account_id string, symbol string, trade_date date, side string, quantity decimal(20,8), unit_price decimal(20,8), fees decimal(20,8)")


def test_value_history_adds_up_months_in_place(spark, prices, monkeypatch):
    compute = lambda: portfolio.value_history(portfolio.parse_transactions(_trades(spark)), prices)
    assert not _moves_after_explode(compute())
    _in_one_part_and_many(monkeypatch, compute)


def _steps(df, name):
    return df._jdf.queryExecution().executedPlan().toString().count(name)


def test_transactions_are_sorted_once(spark):
    """No second copy of all trades is held in memory to find repeated ones."""
    parsed = portfolio.parse_transactions(_trades(spark))
    assert parsed.count() == 30 and not _steps(parsed, "HashAggregate") and _steps(parsed, "Exchange") == 1


def test_daily_flows_hold_no_groups(spark):
    flows = portfolio.daily_flows(portfolio.parse_transactions(_trades(spark)).where("valid"))
    assert flows.count() == 30 and not _steps(flows, "HashAggregate")


def test_positions_hold_no_groups(spark):
    held = portfolio.positions(portfolio.parse_transactions(_trades(spark)))
    assert sum(r.trade_count for r in held.collect()) == 30 and not _steps(held, "HashAggregate")


def test_holdings_take_three_shuffles(spark):
    assert _steps(portfolio.positions(portfolio.parse_transactions(_trades(spark))), "Exchange") == 3


def test_total_does_not_repeat_the_valuation(spark, prices):
    valued = portfolio.valuation(portfolio.parse_transactions(_trades(spark)), prices, DAY + dt.timedelta(days=39))
    assert not _steps(valued, "Window")
    *_, total = rows = sorted(valued.collect(), key=lambda r: r.status == "TOTAL")
    assert len(rows) > 1 and total.market_value == sum(r.market_value for r in rows[:-1] if r.status == "VALUED") > 0
