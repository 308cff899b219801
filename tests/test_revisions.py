"""Corrected prices, advice rechecks, account risk and factors on small built tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from tickline.operators.corrections import latest_revisions, price_revisions
from tickline.operators.features import compare_factors
from tickline.operators.rechecks import recheck_advice
from tickline.operators.risk import account_risk
from tickline.plans import files, portfolio
from tickline.sinks.deliveries import current_rows

from conftest import duckdb_rows, normalize_rows

HEADER = "SYMBOL, SERIES, DATE1, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TTL_TRD_QNTY"
LISTING = "file_name string, feed string, size_bytes long, content_sha256 string, modified_at timestamp"
PRICES = "dataset_version string, symbol string, trade_date date, close_price decimal(20,8), ingested_at timestamp, source_file string"
DAY = dt.date(2024, 1, 1)


def _reports(spark, reports):
    """Report files (made up): name, minute of delivery, and the close of each symbol."""
    start = dt.datetime(2024, 1, 5)
    listing = [(f"r/{name}", "daily_report", 1, name, start + dt.timedelta(minutes=minute)) for name, minute, _ in reports]
    lines = []
    for name, _, closes in reports:
        rows = [HEADER, *(f"{s}, EQ, 05-Jan-2024, {c}, {c}, {c}, {c}, 10" for s, c in closes)]
        lines += [(f"r/{name}", k + 1, row) for k, row in enumerate(rows)]
    return spark.createDataFrame(listing, LISTING), spark.createDataFrame(lines, "file_name string, line_number long, line_text string")


def test_late_copies_undo_no_correction(spark, tmp_path):
    first, fixed = [("A", 10), ("B", 20)], [("A", 11)]
    listing, lines = _reports(spark, [("a", 0, first), ("b", 1, fixed), ("c", 2, first), ("bad", 3, [("A", -1)])])
    revisions, failed = price_revisions(listing, lines)
    got = {(r.symbol, r.revision): (float(r.close_price), r.source_file, r.known_to and r.known_to.minute) for r in revisions.collect()}
    assert got == {("A", 1): (10.0, "r/a", 1), ("A", 2): (11.0, "r/b", None), ("B", 1): (20.0, "r/a", None)}
    assert [r.source_file for r in failed.collect()] == ["r/bad"]

    out = str(tmp_path / "store")
    assert [files.deliver_corrections(revisions, failed, listing, out) for _ in range(2)] == ["corrected_v1", "corrected_v2"]
    stored = current_rows(spark, out, "prices")
    for version in ("corrected_v1", "corrected_v2"):
        rows = stored.where(stored.dataset_version == version)
        assert sorted((r.symbol, float(r.close_price)) for r in rows.collect()) == [("A", 11.0), ("B", 20.0)]
    assert latest_revisions(revisions).count() == 2


@pytest.mark.parametrize("late", [[], [50], list(range(5, 58)), list(range(60))])
def test_advice_is_rechecked_from_what_was_known(spark, late):
    """Sixty days of prices, some of which arrive only after the request."""
    asked = dt.datetime(2024, 6, 1)
    days = [DAY + dt.timedelta(days=k) for k in range(60)]
    rows = [("v", "A", d, k + 100, asked + dt.timedelta(days=1 if k in late else -1), "f") for k, d in enumerate(days)]
    rows.append(("v", "A", days[-1], 500, asked + dt.timedelta(days=2), "g"))  # a correction after the request
    prices = spark.createDataFrame([(*r[:3], Decimal(r[3]), *r[4:]) for r in rows], PRICES)
    requests = spark.createDataFrame(
        [("r", "x", "A", days[-1], asked, "v")] * 2 + [("r", "x", "B", None, asked, "v")],
        "run_id string, account_id string, symbol string, as_of_date date, generated_at timestamp, input_dataset_version string",
    )
    got = {r.symbol: r for r in recheck_advice(requests, prices).collect()}
    known = [k for k in range(60) if k not in late]
    want = "NO_PRICE" if not known else "STALE_PRICE" if known[-1] < 52 else "RECORDED" if len(known) > 20 else "SHORT_HISTORY"
    assert len(got) == 2 and got["A"].known_status == want and got["A"].revised
    if want == "RECORDED":
        now, before = known[-1] + 100, known[-21] + 100
        assert float(got["A"].known_reference_price) == now
        assert float(got["A"].known_score) == pytest.approx(min(1, 0.5 + 5 * (now - before) / before), abs=1e-7)
    assert got["A"].current_status == "RECORDED" and float(got["A"].current_reference_price) == 500
    assert got["B"].known_status == got["B"].current_status == "NO_PRICE" and not got["B"].revised


def test_risk_is_the_mean_of_the_worst_days(spark):
    closes = [100, 90, 99, 99, 110]
    rows = [("v", "A", DAY + dt.timedelta(days=k), Decimal(c), dt.datetime(2024, 2, 1), "f") for k, c in enumerate(closes)]
    rows += [("v", "OLD", DAY - dt.timedelta(days=30), Decimal(5), dt.datetime(2024, 2, 1), "f")]
    prices = spark.createDataFrame(rows, PRICES)
    held = spark.createDataFrame([("x", "A", Decimal(2)), ("x", "OLD", Decimal(9)), ("y", "OLD", Decimal(1)), ("z", "A", Decimal(4))],
                                 "account_id string, symbol string, quantity decimal(28,8)")
    got = {r.account_id: r for r in account_risk(held, prices, DAY + dt.timedelta(days=4), "v", tail_percent=40).collect()}
    assert set(got) == {"x", "z"} and got["x"].market_value == 220
    assert got["x"].value_at_risk == pytest.approx(0) and got["x"].expected_shortfall == pytest.approx(22 / 3)
    assert got["z"].expected_shortfall == pytest.approx(2 * got["x"].expected_shortfall)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_account_risk_matches_sql(spark, data_dir, scale):
    """Sums of doubles depend on their order in the last places, so those are compared relatively."""
    root = os.path.join(data_dir, scale)
    got = normalize_rows(portfolio.account_risk_job(spark, root).collect())
    want = normalize_rows(duckdb_rows(root, portfolio.ACCOUNT_RISK_SQL, ["trades", "eod_prices"]))
    assert [r[:2] for r in got] == [r[:2] for r in want] and got
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for g, w in zip(got, want, strict=True) for a, b in zip(g[2:], w[2:], strict=True))


def test_factor_scores_are_rank_correlations(spark):
    def day(k, pairs):
        return [("v", f"S{i}", DAY + dt.timedelta(days=k), "f", float(v), float(r)) for i, (v, r) in enumerate(pairs)]

    rows = day(0, [(1, 10), (2, 20), (3, 90)]) + day(1, [(1, 3), (2, 2), (3, 1)]) + day(2, [(1, 1), (1, 2)]) + day(3, [(1, 1), (1, 2), (2, 3)])
    values = spark.createDataFrame(rows, "dataset_version string, symbol string, trade_date date, factor string, value double, forward_return double")
    (got,) = compare_factors(values).collect()
    assert got.date_count == 3 and got.positive_share == pytest.approx(2 / 3)
    assert got.mean_score == pytest.approx((1 - 1 + math.sqrt(3) / 2) / 3)
