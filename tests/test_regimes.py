"""Regimes are found again in a market built from known phases."""

import datetime as dt
import os
import random

from tickline.operators.regimes import market_regimes
from tickline.plans import research


def test_phases_of_a_market_are_found(spark):
    rng, start = random.Random(3), dt.date(2024, 1, 1)
    phases = [(0.03, 0.005), (0.0, 0.02), (-0.1, 0.05)]  # return and volatility
    truth = [k % 3 for k in range(300)]
    rows = [(start + dt.timedelta(days=d), rng.gauss(phases[k][0], 0.01), rng.gauss(phases[k][1], 0.001)) for d, k in enumerate(truth)]
    got = market_regimes(spark.createDataFrame(rows, "trade_date date, market_return double, market_volatility double")).orderBy("trade_date").collect()
    right = sum(r.regime == k + 1 for r, k in zip(got, truth, strict=True))
    assert right >= 294 and all(1 / 3 <= r.probability <= 1 + 1e-9 for r in got)


def test_every_day_with_a_history_has_a_regime(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    got = research.market_regimes_job(spark, root).collect()
    days = research.read_table(spark, root, "eod_prices").where("dataset_version = 'nse_eod_v1' and close_price > 0").select("trade_date").distinct().count()
    assert days - 20 == len(got) == len({r.trade_date for r in got})
    assert {r.regime for r in got} <= {1, 2, 3}
    assert research.market_regimes_job(spark, str(tmp_path)).count() == 0
