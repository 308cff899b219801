"""Simulated portfolios against a day-by-day account kept in plain Python."""

import math
import os
import statistics

import pytest

from tickline.plans import research

from conftest import duckdb_rows


def _simulate(dates, closes, ranks, top_n, step, rate):
    """Keep the value held in each symbol, day by day; returns the value on every day."""
    start = min(ranks)
    held, cash, latest, values = {}, 1.0, {}, []
    for k, day in enumerate(d for d in dates if d >= start):
        for symbol in held:
            close = closes.get((symbol, day), latest[symbol])
            held[symbol], latest[symbol] = held[symbol] * close / latest[symbol], close
        if k % step == 0:
            value = cash + sum(held.values())
            chosen = ranks.get(day, [])[:top_n]
            target = {s: 1 / len(chosen) for s in chosen}
            moved = sum(abs(target.get(s, 0) - held.get(s, 0) / value) for s in {*target, *held})
            value -= value * rate * moved
            held, cash = {s: value * share for s, share in target.items()}, 0.0 if chosen else value
            latest = {s: closes[s, day] for s in chosen}
        values.append(cash + sum(held.values()))
    return values


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strategies_match_a_simulation(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = duckdb_rows(root, "WITH " + research.PANEL_SQL + "SELECT symbol, trade_date, close_price FROM panel WHERE dataset_version = 'nse_eod_v1'", ["eod_prices"])
    closes = {(s, d): float(c) for s, d, c in rows}
    dates = sorted({d for _, d in closes})
    ranks = {}
    for day, _, symbol, *_ in sorted(duckdb_rows(root, research.RANKING_HISTORY_SQL, ["eod_prices"]), key=lambda r: r[:2]):
        ranks.setdefault(day, []).append(symbol)

    got = {(r.top_n, r.step, float(r.cost_rate)): r for r in research.simulate_strategies_job(spark, root).collect()}
    assert set(got) == {(n, s, c) for n in (2, 10) for s in (5, 20) for c in (0, 0.001)}
    for (top_n, step, rate), row in got.items():
        values = [1.0, *_simulate(dates, closes, ranks, top_n, step, rate)]
        changes = [b / a - 1 for a, b in zip(values, values[1:], strict=False)]
        spread = statistics.stdev(changes)
        highest = [max(values[: k + 1]) for k in range(len(values))]
        want = [values[-1] - 1, spread, statistics.mean(changes) / spread, max(1 - v / h for v, h in zip(values, highest, strict=True))]
        assert all(math.isclose(g, w, rel_tol=1e-7, abs_tol=1e-9) for g, w in zip([row.total_return, row.volatility, row.sharpe, row.max_drawdown], want, strict=True))
