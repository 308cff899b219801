"""Small cases with results written out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tickline.functions.decimals import exact_product
from tickline.operators import portfolio
from tickline.operators.prices import volume_anomalies
from tickline.session import checkpoint_root
from tickline.sinks.prices import read_price_table, write_price_table
from tickline.sources.lines import to_whole

TRADES = "transaction_id string, account_id string, symbol string, trade_date date, side string, quantity decimal(20,8), unit_price decimal(20,8), fees decimal(20,8)"


def trades(spark, *rows):
    day = dt.date(2024, 1, 2)
    return spark.createDataFrame([(str(k), "a", s, day, side, D(q), D(1), D(0)) for k, (s, side, q) in enumerate(rows)], TRADES)


def test_holdings_beyond_a_billion(spark):
    got = portfolio.positions(portfolio.parse_transactions(trades(
        spark, ("X", "BUY", "600000000"), ("X", " buy\t", "600000000"), ("\nY", "BUY", "2000000000"), ("Y", "SELL", "0.5")
    ))).collect()
    assert {r.symbol: r.quantity for r in got} == {"X": D("1200000000"), "Y": D("1999999999.5")}


@pytest.mark.parametrize(("a", "b", "product"), [
    ("0.12345678", "0.12345678", "0.0152415765279684"), ("1999999999.5", "3", "5999999998.5"), ("-1.5", "0.00000001", "-0.000000015"), ("0", "7", "0"),
])
def test_market_values_are_exact(spark, a, b, product):
    row = spark.range(1).select(exact_product(F.lit(D(a)).cast("decimal(20,8)"), F.lit(D(b)).cast("decimal(20,8)")).alias("v")).first()
    assert row.v == D(product)


def test_oversized_whole_numbers_are_null(spark):
    text = spark.createDataFrame([("99999999999999999999",), ("12.0",), ("12.5",), ("x",)], "t string")
    assert [r[0] for r in text.select(to_whole(F.col("t"))).collect()] == [None, 12, None, None]


def test_price_keys_stay_unique_in_either_order(spark, tmp_path):
    def delivery(name, close, days):
        rows = [("v", "NSE", "X", dt.date(year, 1, 2), name, dt.datetime(2024, 5, close), D(close)) for year in days]
        return spark.createDataFrame(rows, "dataset_version string, exchange string, symbol string, trade_date date, source_file string, ingested_at timestamp, close_price decimal(20,8)")

    one, two = delivery("a.csv", 3, (2022, 2023)), delivery("b.csv", 4, (2023, 2024))
    for k, order in enumerate(((one, two), (two, one))):
        for rows in order:
            write_price_table(rows, str(tmp_path / str(k)))
        got = read_price_table(spark, str(tmp_path / str(k))).orderBy("trade_date").collect()
        assert [(r.trade_date.year, r.source_file) for r in got] == [(2022, "a.csv"), (2023, "b.csv"), (2024, "b.csv")]


def test_sales_use_up_earliest_purchases(spark):
    deals = [("BUY", 10, 5), ("BUY", 10, 7), ("SELL", 4, 9), ("SELL", 8, 9), ("SELL", 9, 9), ("BUY", 50, 1), ("SELL", 1, 9)]
    rows = [(str(k), "a", "X", dt.date(2024, 1, 1 + k), side, D(q), D(price), D(0)) for k, (side, q, price) in enumerate(deals)]
    got = portfolio.realised_profit(portfolio.parse_transactions(spark.createDataFrame(rows, TRADES))).orderBy("trade_date").collect()
    # 4 at 5; then 6 at 5 and 2 at 7; the third sells 9 of the 8 left, which ends the account's matching
    assert [(r.transaction_id, r.cost, r.profit, r.first_bought and r.first_bought.day) for r in got] == [
        ("2", 20, 16, 1), ("3", 44, 28, 1), ("4", None, None, None), ("6", None, None, None)
    ]


def test_volumes_far_from_usual(spark):
    """Twenty bars of 10 or 20 shares, then one each of made-up volumes; the median before them stays 15."""
    volumes = [10, 20] * 10 + [151, 1, 150, 2]
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(k), v) for k, v in enumerate(volumes)]
    one = {c: F.lit(D(1)).cast("decimal(20,8)") for c in ("open_price", "high_price", "low_price", "close_price")}
    text = {c: F.lit("x") for c in ("exchange", "symbol", "source_name", "source_file", "source_hash", "run_id", "dataset_version")}
    fixed = one | text | {"currency": F.lit("INR"), "price_basis": F.lit("raw"), "ingested_at": F.current_timestamp()}
    bars = spark.createDataFrame(rows, "trade_date date, volume_qty long").withColumns(fixed)
    found = volume_anomalies(bars.union(bars)).orderBy("trade_date").collect()
    assert [(r.volume_qty, r.usual_volume, r.kind) for r in found] == [(151, 15.0, "HIGH"), (1, 20.0, "LOW")]


def test_checkpoint_folder_of_the_application_counts(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir().startswith(checkpoint_root(spark))
