"""As-of and range lookups on observation series.

The as-of lookup finds, for each probe date, the latest series row on or
before it.  Instead of a range join (or a query per probe) probes and
observations are unioned and swept once per series in date order, carrying
the last observation forward.  Callers pass *distinct* probe dates, which
are bounded by the calendar per series, and join the answer back to their
requests with an equi-join; a symbol with very many requests therefore
never makes a sweep partition large.

Range lookups ("the first 20 observations after a date") use the
observation number: the as-of match gives index ``i``, and the later rows
are equi-joined on ``i + 1 .. i + 20``, a fixed fan-out of 20.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.panel import SERIES_KEY, close_panel, observations

HORIZON = 20


def asof_lookup(
    probes: DataFrame,
    series: DataFrame,
    carry: list[str],
    probe_date: str = "as_of_date",
    keys: tuple[str, ...] = SERIES_KEY,
) -> DataFrame:
    """Per distinct probe ``(keys, probe_date)``, the latest series row with
    ``trade_date <= probe_date``.

    Output: keys, probe_date, match_date and the ``carry`` columns (NULL
    when nothing matches).
    """
    match = F.struct(F.col("trade_date").alias("match_date"), *[F.col(c) for c in carry])
    obs = series.select(*keys, F.col("trade_date").alias("_d"), F.lit(0).alias("_kind"), match.alias("_m"))
    m_type = obs.schema["_m"].dataType
    pr = probes.select(*keys, F.col(probe_date).alias("_d")).distinct().select(
        *keys, "_d", F.lit(1).alias("_kind"), F.lit(None).cast(m_type).alias("_m")
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy("_d", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = obs.unionByName(pr).withColumn("_hit", F.last("_m", ignorenulls=True).over(w))
    return swept.where(F.col("_kind") == 1).select(
        *keys, F.col("_d").alias(probe_date), *[F.col(f"_hit.{f.name}").alias(f.name) for f in m_type.fields]
    )


def _probes(requests: DataFrame) -> DataFrame:
    return (
        requests.where(F.col("as_of_date").isNotNull())
        .select(F.col("input_dataset_version").alias("dataset_version"), "symbol", "as_of_date")
        .distinct()
    )


def asof_close(requests: DataFrame, eod_prices: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Latest close on or before each requested date, with its age.

    status: NO_PRICE without one, STALE when older than ``max_age_days``,
    else OK.
    """
    probes = _probes(requests)
    panel = close_panel(eod_prices).join(probes.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi")
    hit = asof_lookup(probes, panel, ["close_price"])
    age = F.datediff("as_of_date", "match_date")
    status = (
        F.when(F.col("match_date").isNull(), "NO_PRICE")
        .when(age > max_age_days, "STALE")
        .otherwise("OK")
    )
    return hit.select(
        F.col("dataset_version").alias("input_dataset_version"),
        "symbol", "as_of_date",
        F.col("match_date").alias("price_date"),
        "close_price",
        age.cast("int").alias("age_days"),
        status.alias("status"),
    )


def future_closes(
    requests: DataFrame, eod_prices: DataFrame, cutoff: dt.date | str, horizon: int = HORIZON
) -> DataFrame:
    """The first ``horizon`` observations after each requested date, up to
    ``cutoff``, numbered 1..horizon."""
    probes = _probes(requests)
    panel = close_panel(eod_prices.where(F.col("trade_date") <= F.lit(str(cutoff)).cast("date")))
    panel = panel.join(probes.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi")
    obs = observations(panel, horizon=None).select(*SERIES_KEY, "trade_date", "close_price", "obs")
    hit = asof_lookup(probes, obs, ["obs"]).withColumn("_i", F.coalesce(F.col("obs"), F.lit(0)))
    steps = hit.select(
        *SERIES_KEY, "as_of_date", "_i", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).withColumn("_target", F.col("_i") + F.col("step"))
    later = obs.withColumnRenamed("obs", "_target")
    out = steps.join(later, [*SERIES_KEY, "_target"], "inner")
    return out.select(
        F.col("dataset_version").alias("input_dataset_version"),
        "symbol", "as_of_date",
        F.col("step").cast("long"),
        "trade_date", "close_price",
    )


def evaluate_forward(
    items: DataFrame,
    panel: DataFrame,
    cutoff: dt.date | str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forward outcome of items priced at an observation of their series.

    ``items`` carries dataset_version, symbol, price_date and
    reference_price; ``panel`` is a close panel.  Later observations are
    those with ``price_date < trade_date <= cutoff``; prices after the
    cutoff are filtered out before any window, so they can never leak in.

    Every observation is annotated once, in the series window, with the
    count of later observations up to the cutoff and the 20th of them; the
    items then need a single equi-join on (version, symbol, price_date).
    Adds evaluation_as_of_date, future_observations_found, status
    (COMPLETED/PENDING), future_price_date, future_close_price and
    forward_return (from the stored reference price).
    """
    from tickline.functions.decimals import change_ratio

    cut = F.lit(str(cutoff)).cast("date")
    upto = panel.where(F.col("trade_date") <= cut)
    w = Window.partitionBy(*SERIES_KEY).orderBy("trade_date")
    series_n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEY))
    ann = upto.select(
        *SERIES_KEY,
        F.col("trade_date").alias("price_date"),
        (series_n - F.row_number().over(w)).alias("_later"),
        F.lead("trade_date", horizon).over(w).alias("_fdate"),
        F.lead("close_price", horizon).over(w).alias("_fclose"),
    )
    found = F.least(F.lit(horizon), F.coalesce(F.col("_later"), F.lit(0))).cast("long")
    done = found >= horizon
    joined = items.join(ann, [*SERIES_KEY, "price_date"], "left")
    return (
        joined.withColumn("evaluation_as_of_date", cut)
        .withColumn("future_observations_found", found)
        .withColumn("status", F.when(done, "COMPLETED").otherwise("PENDING"))
        .withColumn("future_price_date", F.when(done, F.col("_fdate")))
        .withColumn("future_close_price", F.when(done, F.col("_fclose")))
        .withColumn(
            "forward_return",
            F.when(done, change_ratio(F.col("_fclose"), F.col("reference_price"))),
        )
        .drop("_later", "_fdate", "_fclose")
    )
