"""Laws and worked examples on small frames built by the tests.

All names, symbols and values below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tickline.functions.decimals import change_ratio, momentum_action, momentum_score
from tickline.operators import advice, portfolio, prices, signals, stats

PRICE_SCHEMA = (
    "exchange string, symbol string, trade_date date, open_price decimal(20,8), high_price decimal(20,8), "
    "low_price decimal(20,8), close_price decimal(20,8), volume_qty bigint, currency string, price_basis string, "
    "source_name string, source_file string, source_hash string, ingested_at timestamp, run_id string, "
    "dataset_version string"
)


def bars(spark, symbol, closes, start=dt.date(2024, 1, 1), version="v1"):
    rows = []
    for i, c in enumerate(closes):
        c = D(str(c))
        rows.append(("NSE", symbol, start + dt.timedelta(days=i), c, c, c, c, 100, "INR", "raw", "src",
                     "f.csv.gz", "h", dt.datetime(2024, 1, 1), "r1", version))
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def test_momentum_example(spark):
    df = bars(spark, "AAA", [100] + [101] * 19 + [121])
    out = signals.momentum_signals(df).collect()
    assert len(out) == 1
    assert out[0]["momentum_return"] == D("0.21")
    assert out[0]["score"] == D("1")
    assert out[0]["action"] == "BUY"


def test_rows_after_a_date_never_change_its_signal(spark):
    closes = [100 + (i * 7) % 13 for i in range(40)]
    full = {r["trade_date"]: r for r in signals.momentum_signals(bars(spark, "AAA", closes)).collect()}
    cut = {r["trade_date"]: r for r in signals.momentum_signals(bars(spark, "AAA", closes[:30])).collect()}
    for d, r in cut.items():
        assert full[d] == r


def test_score_and_action_thresholds(spark):
    vals = ["-0.10", "-0.02", "0", "0.02", "0.10", "0.20", "0.0199", "-0.0199"]
    df = spark.createDataFrame([(D(v),) for v in vals], "m decimal(20,8)")
    got = df.select(momentum_score(F.col("m")).alias("s"), momentum_action(F.col("m")).alias("a")).collect()
    assert [r["s"] for r in got[:6]] == [D("0"), D("0.4"), D("0.5"), D("0.6"), D("1"), D("1")]
    assert [r["a"] for r in got] == ["SELL", "SELL", "HOLD", "BUY", "BUY", "BUY", "HOLD", "HOLD"]


def test_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame(
        [(D("199999999"), D("200000000")), (D("110"), D("100")), (D("90"), D("100")), (D("2"), D("3"))],
        "a decimal(20,8), b decimal(20,8)",
    )
    got = [r[0] for r in df.select(change_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [D("-0.00000001"), D("0.10"), D("-0.10"), D("-0.33333333")]


def test_forward_return_example(spark):
    out = signals.forward_returns(bars(spark, "AAA", [100] + [105] * 19 + [110])).collect()
    assert len(out) == 1 and out[0]["forward_return"] == D("0.10")


def test_backtest_window_reaches_outside_range_with_step(spark):
    df = bars(spark, "AAA", [100 + i for i in range(45)])
    out = signals.backtest_momentum(df, "2024-01-21", "2024-01-25", "v1", 2).collect()
    assert sorted(r["signal_date"] for r in out) == [dt.date(2024, 1, 21), dt.date(2024, 1, 23), dt.date(2024, 1, 25)]
    assert signals.backtest_momentum(bars(spark, "AAA", list(range(100, 140))), "2024-01-21", "2024-01-25").count() == 0


def test_median_and_summary(spark):
    obs = spark.createDataFrame(
        [("AAA", "BUY", D("0.20")), ("AAA", "BUY", D("-0.02")), ("AAA", "BUY", D("0.01"))],
        "symbol string, action string, forward_return decimal(20,8)",
    )
    r = signals.backtest_summary(obs).collect()[0]
    assert r["median_forward_return"] == pytest.approx(0.01)
    assert r["hit_count"] == 2 and r["directional_count"] == 3


def test_evaluation_summary_example(spark):
    done = spark.createDataFrame(
        [("BUY", D("0.10")), ("BUY", D("-0.02")), ("SELL", D("-0.10")), ("SELL", D("0.05")), ("HOLD", D("0"))],
        "action string, forward_return decimal(20,8)",
    )
    got = {r["action"]: r for r in advice.evaluation_summary(done).collect()}
    assert got["BUY"]["mean_forward_return"] == pytest.approx(0.04)
    assert got["BUY"]["hit_rate"] == pytest.approx(0.5)
    assert got["SELL"]["mean_forward_return"] == pytest.approx(-0.025)
    assert got["HOLD"]["hit_rate"] is None and got["HOLD"]["directional_count"] == 0


def test_ranking_buckets_example(spark):
    rets = ["0.10", "0.02", "0.50", "-0.50", "-0.02", "-0.04"]
    ev = spark.createDataFrame(
        [("run", i + 1, "COMPLETED", D(v)) for i, v in enumerate(rets)],
        "ranking_run_id string, rank bigint, status string, forward_return decimal(20,8)",
    )
    r = advice.ranking_buckets(ev, 2).collect()[0]
    assert r["top_mean"] == pytest.approx(0.06) and r["top_median"] == pytest.approx(0.06)
    assert r["bottom_mean"] == pytest.approx(-0.03)
    assert (r["bottom_min_rank"], r["bottom_max_rank"]) == (5, 6)


def test_ranking_backtest_summary_example(spark):
    done = spark.createDataFrame([(0.10,), (-0.04,), (0.06,)], "spread double")
    r = signals.ranking_backtest_summary(done, 4).collect()[0]
    assert r["attempted_dates"] == 4 and r["completed_dates"] == 3
    assert r["positive_spread_rate"] == pytest.approx(2 / 3)
    assert r["mean_spread"] == pytest.approx(0.04)
    assert r["median_spread"] == pytest.approx(0.06)


def test_rank_momentum_drops_short_and_orders_by_return(spark):
    a = bars(spark, "AAA", [100] * 20 + [120])
    b = bars(spark, "BBB", [100] * 20 + [101])
    c = bars(spark, "CCC", [100] * 20 + [90])
    short = bars(spark, "DDD", [100] * 20)
    wl = spark.createDataFrame([], "list_name string, symbol string")
    out = signals.rank_momentum(a.union(b).union(c).union(short), wl, "2024-01-21", "v1").collect()
    assert [(r["rank"], r["symbol"], r["action"]) for r in out] == [(1, "AAA", "BUY"), (2, "BBB", "HOLD"), (3, "CCC", "SELL")]


def test_dedupe_ignores_input_order(spark):
    base = bars(spark, "AAA", [100, 101, 102])
    later = base.withColumn("ingested_at", F.lit(dt.datetime(2024, 2, 1))).withColumn("close_price", F.col("close_price") + 1)
    df = base.union(later).union(base)
    a = sorted(prices.dedupe_prices(df).collect())
    b = sorted(prices.dedupe_prices(df.orderBy(F.rand(7)).repartition(5)).collect())
    assert a == b and len(a) == 3
    assert all(r["ingested_at"] == dt.datetime(2024, 2, 1) for r in a)
    split = prices.dedupe_split(df).collect()
    assert len(split) == 9 and sum(r["kept"] for r in split) == 3


def test_positions_and_oversell(spark):
    trades = spark.createDataFrame(
        [
            ("T1", "A", " aaa ", dt.date(2024, 1, 1), "buy", D("10"), D("5"), D("0")),
            ("T2", "A", "AAA", dt.date(2024, 1, 2), "SELL", D("4"), D("5"), D("0")),
            ("T3", "B", "BBB", dt.date(2024, 1, 1), "SELL", D("3"), D("5"), D("0")),
            ("T4", "B", "BBB", dt.date(2024, 1, 2), "BUY", D("5"), D("5"), D("0")),
            ("T5", "B", "BBB", dt.date(2024, 1, 2), "BUY", D("5"), D("5"), D("-1")),
        ],
        "transaction_id string, account_id string, symbol string, trade_date date, side string, "
        "quantity decimal(20,8), unit_price decimal(20,8), fees decimal(20,8)",
    )
    parsed = portfolio.parse_transactions(trades)
    assert parsed.where(~F.col("valid")).count() == 1
    got = {(r["account_id"], r["symbol"]): r for r in portfolio.positions(parsed).collect()}
    assert got[("A", "AAA")]["quantity"] == D("6") and not got[("A", "AAA")]["oversold"]
    assert got[("B", "BBB")]["quantity"] == D("2") and got[("B", "BBB")]["oversold"]
    first = portfolio.first_oversells(parsed).collect()
    assert [(r["symbol"], r["transaction_id"]) for r in first] == [("BBB", "T3")]


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([("g", D(x)) for x in ("1", "2", "3", "10")], "g string, v decimal(20,8)")
    r = stats.with_median_rank(df, ["g"], "v").groupBy("g").agg(stats.median_of("v").alias("m")).collect()[0]
    assert r["m"] == pytest.approx(2.5)


def test_generic_transforms(spark):
    from pyspark.sql.types import StructType, StructField, StringType, IntegerType

    from tickline.functions import transforms as T

    df = spark.createDataFrame([(" x ", "", "12", '{"k": 1}', "05-Jan-2024")], ["A Col", "B", "n", "m", "d"])
    df = T.trim_nullify(T.normalize_names(df))
    assert df.columns == ["a_col", "b", "n", "m", "d"]
    r = df.collect()[0]
    assert r["a_col"] == "x" and r["b"] is None
    df = T.parse_dates(df, ["d"], "d-MMM-yyyy")
    df = T.cast_rename(df, {"n": ("num", "int"), "m": ("props", "map<string,int>"), "zz": ("q", "int")})
    r = df.collect()[0]
    assert r["num"] == 12 and r["props"] == {"k": 1} and r["d"] == dt.date(2024, 1, 5)
    schema = StructType([StructField("num", IntegerType()), StructField("extra", StringType())])
    out, added = T.enforce_schema(df, schema)
    assert out.columns == ["num", "extra"] and added == ["extra"]
    with pytest.raises(ValueError):
        T.enforce_schema(df, schema, strict=True)


def test_bucketed_rank_equals_single_sort(spark):
    from pyspark.sql import Window

    from tickline.operators.ranking import rank_within

    rows = [(g, f"S{i:03d}", D(str(round(((i * 37) % 101 - 50) / 997, 8)))) for g in ("a", "b") for i in range(300)]
    rows += [("a", "T1", D("0.001")), ("a", "T0", D("0.001"))]  # a tie broken by symbol
    df = spark.createDataFrame(rows, "g string, symbol string, v decimal(20,8)")
    got = rank_within(df, ["g"], "v", [F.col("symbol").asc()], bucket_width=0.01, count_col="n")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("symbol").asc())
    want = df.withColumn("rank", F.row_number().over(w).cast("long"))
    assert sorted(got.select("g", "symbol", "rank").collect()) == sorted(want.select("g", "symbol", "rank").collect())
    assert {r["g"]: r["n"] for r in got.select("g", "n").distinct().collect()} == {"a": 302, "b": 300}


def test_quality_actions_block_and_clean(spark):
    from tickline.operators import quality as Q

    base = bars(spark, "AAA", [100, 101, 102])
    copy = base.withColumn("ingested_at", F.lit(dt.datetime(2024, 3, 1)))
    df = base.union(copy).union(copy)  # every key twice, the later copy exactly repeated
    suite = [Q.Check("unique_key", "unique_key", {"keys": ["dataset_version", "symbol", "trade_date"], "mostly": 0.3},
                     action_on_warn="CLEAN")]
    report = Q.run_checks(df, suite)
    assert report.collect()[0]["action"] == "CLEAN"
    kept = Q.apply_actions(df, report, suite, prices.survivor_sort()).collect()
    assert len(kept) == 3 and all(r["ingested_at"] == dt.datetime(2024, 3, 1) for r in kept)
    strict = [Q.Check("unique_key", "unique_key", {"keys": ["dataset_version", "symbol", "trade_date"], "mostly": 0.9},
                      severity="FAIL")]
    blocked = Q.run_checks(df, strict)
    assert blocked.collect()[0]["action"] == "BLOCK"
    with pytest.raises(Q.BlockedByQuality):
        Q.apply_actions(df, blocked, strict, prices.survivor_sort())
    assert Q.apply_actions(df, blocked, strict, prices.survivor_sort(), strict=False).count() == 0
    with pytest.raises(ValueError):
        Q.run_checks(df, [Q.Check("x", "no_such_check")])


def test_policy_escalates_only():
    from tickline.operators.quality import decide_action

    assert decide_action("PASS", "FAIL") == "OBSERVE"
    assert decide_action("WARN", "WARN") == "OBSERVE"
    assert decide_action("WARN", "FAIL") == "QUARANTINE"
    assert decide_action("FAIL", "WARN") == "QUARANTINE"
    assert decide_action("FAIL", "FAIL") == "BLOCK"
    assert decide_action("WARN", "WARN", action_on_warn="CLEAN") == "CLEAN"
    assert decide_action("FAIL", "FAIL", action_on_fail="OBSERVE") == "BLOCK"


def test_silver_stops_on_a_failed_check(spark):
    from tickline.operators import lakehouse as L

    rows = [("f", i + 2, "AAA", "EQ", dt.date(2024, 1, 2 + i % 3)) for i in range(10)]
    df = spark.createDataFrame(rows, "source_file string, line_number bigint, symbol string, series string, trade_date date")
    for c in L.SILVER_DAILY_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("decimal(20,8)" if c not in ("ttl_trd_qnty", "no_of_trades", "deliv_qty", "trade_year") else "bigint"))
    out, report = L.silver_daily(df)
    assert out.count() == 0
    assert report.where(F.col("status") == "FAIL").count() > 0
