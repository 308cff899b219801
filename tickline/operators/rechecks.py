"""Advice as it was known when it was given, against advice from all prices stored now.

Where every price row up to the as-of date had arrived before the request,
both are the same.  Only the other requests look at single stored rows: the
latest dates first, and further back only while too few of them were known,
so that a request reads about as many rows as its momentum needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.dates import local_date
from tickline.functions.decimals import PRICE, change_ratio, momentum_action, momentum_score
from tickline.operators.advice import MAX_PRICE_AGE_DAYS
from tickline.operators.asof import asof_lookup
from tickline.operators.panel import LOOKBACK, SERIES_KEY, close_panel, observations, series_window
from tickline.session import materialize

REQUEST = ["run_id", "account_id", "symbol", "as_of_date", "generated_at", "input_dataset_version"]
ADVICE = ["status", "action", "price_date", "reference_price", "score"]
PROBE = [*SERIES_KEY, "as_of", "generated_at"]


def _advice(max_price_age_days: int) -> list[Column]:
    """The advice that follows from match_date, close_price, prev_close and enough (the series reaches back far enough)."""
    status = (
        F.when(F.col("match_date").isNull(), "NO_PRICE")
        .when(F.datediff("as_of", "match_date") > max_price_age_days, "STALE_PRICE")
        .when(~F.col("enough"), "SHORT_HISTORY")
        .otherwise("RECORDED")
    )
    given = status == "RECORDED"
    momentum = F.when(given, change_ratio(F.col("close_price"), F.col("prev_close")))
    values = [status, momentum_action(momentum), F.when(given, F.col("match_date")), F.when(given, F.col("close_price").cast(PRICE)), momentum_score(momentum)]
    return [v.alias(name) for v, name in zip(values, ADVICE, strict=True)]


def known_closes(probes: DataFrame, eod_prices: DataFrame, series: DataFrame, lookback: int = LOOKBACK, first_depth: int = 32) -> DataFrame:
    """The latest close and the one ``lookback`` observations before it, from rows ingested by ``generated_at`` alone.

    ``probes`` has the columns of ``PROBE`` and obs, the number in ``series``
    (dataset_version, symbol, trade_date, obs) of the latest observation up to
    as_of.  Returns the probe with match_date, close_price, prev_close and enough.
    """
    rows = eod_prices.where("close_price > 0").join(probes.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi")
    rows = rows.groupBy(*SERIES_KEY, "trade_date", "ingested_at", "source_file").agg(F.max("close_price").alias("close_price"))
    rows = materialize(rows.join(series.select(*SERIES_KEY, "trade_date", "obs"), [*SERIES_KEY, "trade_date"]).withColumnRenamed("obs", "_obs"))
    depth, found = first_depth, None
    while True:
        back = F.explode(F.sequence(F.greatest(F.lit(1), F.col("obs") - depth + 1), F.col("obs"))).alias("_obs")
        known = probes.select(*PROBE, "obs", back).join(rows, [*SERIES_KEY, "_obs"]).where("ingested_at <= generated_at")
        survivor = F.max(F.struct("ingested_at", "source_file", "close_price")).alias("_best")
        closes = known.groupBy(*PROBE, "_obs", "trade_date").agg(survivor)
        latest_first = F.sort_array(F.collect_list(F.struct("_obs", "trade_date", F.col("_best.close_price").alias("close"))), asc=False)
        seen = probes.join(closes.groupBy(*PROBE).agg(latest_first.alias("_seen")), PROBE, "left")
        seen = materialize(seen.withColumn("enough", F.coalesce(F.size("_seen") > lookback, F.lit(False))))
        last = F.get("_seen", F.lit(0))
        answers = seen.select(
            *PROBE, last["trade_date"].alias("match_date"), last["close"].alias("close_price"), F.get("_seen", F.lit(lookback))["close"].alias("prev_close"), "enough",
        )
        settled = F.col("enough") | (F.col("obs") <= depth)
        done = answers.join(seen.where(settled).select(*PROBE), PROBE, "left_semi")
        found = done if found is None else found.unionByName(done)
        probes = seen.where(~settled).select(*PROBE, "obs")
        if probes.isEmpty():
            return found
        depth *= 4


def recheck_advice(requests: DataFrame, eod_prices: DataFrame, max_price_age_days: int = MAX_PRICE_AGE_DAYS) -> DataFrame:
    """Each distinct request's advice as known when it was given and as of now, and whether they differ."""
    as_of = F.coalesce(F.col("as_of_date"), local_date(F.col("generated_at")))
    asked = requests.select(*REQUEST).distinct().withColumn("as_of", as_of).withColumn("dataset_version", F.col("input_dataset_version"))
    probes = asked.select(*PROBE).distinct()
    wanted = eod_prices.join(asked.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi")
    arrived = wanted.where("close_price > 0").groupBy(*SERIES_KEY, "trade_date").agg(F.max("ingested_at").alias("_arrived"))
    complete = F.max("_arrived").over(series_window("trade_date").rowsBetween(Window.unboundedPreceding, 0))
    series = observations(close_panel(wanted), LOOKBACK, None).join(arrived, [*SERIES_KEY, "trade_date"])
    series = materialize(series.withColumn("complete_at", complete).drop("_arrived", "momentum_return"))

    hits = asof_lookup(probes, series, ["close_price", "prev_close", "obs", "complete_at"], probe_date="as_of")
    now = materialize(probes.join(hits, [*SERIES_KEY, "as_of"], "left").withColumn("enough", F.coalesce(F.col("obs") > LOOKBACK, F.lit(False))))
    late = F.coalesce(F.col("complete_at") > F.col("generated_at"), F.lit(False))
    columns = [*PROBE, "match_date", "close_price", "prev_close", "enough"]
    known = now.where(~late).select(*columns).unionByName(known_closes(now.where(late).select(*PROBE, "obs"), eod_prices, series))

    advice = _advice(max_price_age_days)
    both = now.select(*PROBE, F.struct(*advice).alias("current")).join(known.select(*PROBE, F.struct(*advice).alias("known")), PROBE)
    revised = F.lit(False)
    for name in ADVICE:
        revised = revised | ~F.col(f"known.{name}").eqNullSafe(F.col(f"current.{name}"))
    return asked.join(both, PROBE).select(
        *REQUEST, *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("known", "current") for name in ADVICE], revised.alias("revised")
    )
