"""Point-in-time recommendations, ranking snapshots and their evaluation.

Requests of every account, symbol and run are answered in one plan: each
request becomes a probe ``(version, symbol, as_of)``, distinct probes are
matched to the latest observation on or before them (see
:mod:`tickline.operators.asof`), and the answers are joined back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.dates import local_date
from tickline.functions.decimals import PRICE, SCORE, exact_product, momentum_action, momentum_score
from tickline.functions.text import norm_symbol
from tickline.operators.asof import asof_lookup, evaluate_forward
from tickline.operators.panel import LOOKBACK, SERIES_KEY, close_panel, observations
from tickline.operators.ranking import rank_within
from tickline.operators.stats import exact_mean, hit, median_of, with_median_rank
from tickline.session import materialize

STRATEGY_NAME = "baseline_momentum"
STRATEGY_VERSION = "v1"
EXCHANGE = "NSE"
CURRENCY = "INR"
MAX_PRICE_AGE_DAYS = 7
SYMBOL_PARTS = 64


#: Up to so many requested versions filter the scan of prices; with more, all are read.
FILTERED_VERSIONS = 1000


def _of_versions(eod_prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Prices of the requested versions.

    Versions are few and each holds a large part of the prices, so they
    filter the scan; a join on them would gather a version in one task.
    Later joins on the series keep results right either way.
    """
    found = requests.select("input_dataset_version").distinct().limit(FILTERED_VERSIONS + 1).collect()
    if len(found) > FILTERED_VERSIONS:
        return eod_prices
    return eod_prices.where(F.col("dataset_version").isin([r[0] for r in found]))


def _series(panel: DataFrame) -> DataFrame:
    """Observation series with momentum."""
    return observations(panel, horizon=None).select(
        *SERIES_KEY, "trade_date", "close_price", "obs", "momentum_return"
    )


def recommendations(
    requests: DataFrame, eod_prices: DataFrame, max_price_age_days: int = MAX_PRICE_AGE_DAYS
) -> DataFrame:
    """One recommendation (or refusal status) per recommendation id.

    status: NO_PRICE, STALE_PRICE, SHORT_HISTORY, DUPLICATE_ID or RECORDED.
    """
    req = requests.select(
        "run_id", "account_id", "symbol", "as_of_date", "generated_at", "input_dataset_version"
    ).distinct()
    req = req.withColumn(
        "_as_of", F.coalesce(F.col("as_of_date"), local_date(F.col("generated_at")))
    ).withColumn("dataset_version", F.col("input_dataset_version"))
    probes = req.select(*SERIES_KEY, F.col("_as_of").alias("as_of")).distinct()
    wanted = close_panel(eod_prices).join(probes.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi")
    series = _series(wanted)
    hits = asof_lookup(probes, series, ["close_price", "obs", "momentum_return"], probe_date="as_of")
    r = req.join(
        hits.withColumnRenamed("as_of", "_as_of"), [*SERIES_KEY, "_as_of"], "left"
    )
    age = F.datediff(F.col("_as_of"), F.col("match_date"))
    status = (
        F.when(F.col("match_date").isNull(), "NO_PRICE")
        .when(age > max_price_age_days, "STALE_PRICE")
        .when(F.col("obs") <= LOOKBACK, "SHORT_HISTORY")
        .otherwise("RECORDED")
    )
    stored_as_of = F.coalesce(F.col("as_of_date"), F.col("match_date"), F.col("_as_of"))
    rid = F.concat_ws(
        ":", F.lit(STRATEGY_NAME), F.lit(STRATEGY_VERSION), F.col("account_id"), F.lit(EXCHANGE),
        F.col("symbol"), F.date_format(stored_as_of, "yyyy-MM-dd"), F.col("run_id"),
    )
    r = r.withColumn("status", status).withColumn("_stored", stored_as_of).withColumn("recommendation_id", rid)
    per_id = Window.partitionBy("recommendation_id")
    r = r.withColumn("_copies", F.count(F.lit(1)).over(per_id)).withColumn(
        "_pick", F.row_number().over(per_id.orderBy("input_dataset_version", "generated_at"))
    )
    r = r.where(F.col("_pick") == 1).withColumn(
        "status", F.when(F.col("_copies") > 1, "DUPLICATE_ID").otherwise(F.col("status"))
    )
    ok = F.col("status") == "RECORDED"
    mom = F.when(ok, F.col("momentum_return"))
    return r.select(
        "recommendation_id", "account_id", "symbol",
        F.col("_stored").alias("as_of_date"),
        "status",
        momentum_action(mom).alias("action"),
        F.when(ok, F.col("match_date")).alias("price_date"),
        F.when(ok, F.col("close_price")).cast(PRICE).alias("reference_price"),
        momentum_score(mom).alias("score"),
        "input_dataset_version",
        mom.alias("momentum_return"),
        "generated_at", "run_id",
    )


RECOMMENDATION_COLUMNS = [
    "recommendation_id", "account_id", "symbol", "as_of_date", "status", "action",
    "price_date", "reference_price", "score", "input_dataset_version",
]


def holding_advice(holdings: DataFrame, eod_prices: DataFrame, as_of: dt.date | str, version: str, run_id: str) -> tuple[DataFrame, DataFrame]:
    """Advice and market value for every holding (account_id, symbol, quantity) as of a date.

    Returns the advised holdings and the recommendations behind them.
    """
    day = F.lit(str(as_of)).cast("date")
    requests = holdings.select(
        F.lit(run_id).alias("run_id"), "account_id", "symbol", day.alias("as_of_date"),
        F.lit(None).cast("timestamp").alias("generated_at"), F.lit(version).alias("input_dataset_version"),
    )
    recs = materialize(recommendations(requests, eod_prices.where((F.col("trade_date") <= day) & (F.col("dataset_version") == version))))
    advised = holdings.join(recs.select("account_id", "symbol", "status", "action", "price_date", "reference_price", "score"), ["account_id", "symbol"])
    value = exact_product(F.col("quantity"), F.col("reference_price")).alias("market_value")
    return advised.select("account_id", "symbol", "quantity", "status", "action", "price_date", "reference_price", "score", value), recs


def recommendation_ledger_rows(recs: DataFrame) -> DataFrame:
    """RECORDED recommendations in the ledger's stored shape."""
    pct = F.format_number(F.bround(F.col("momentum_return") * 100, 2), 2)
    rationale = F.concat(F.lit("20-observation momentum of "), F.regexp_replace(pct, ",", ""), F.lit("%"))
    return recs.where(F.col("status") == "RECORDED").select(
        "recommendation_id", "account_id",
        F.lit(EXCHANGE).alias("exchange"),
        "symbol", "action", "as_of_date", "price_date", "reference_price",
        F.lit(CURRENCY).alias("currency"),
        F.col("score").cast(SCORE).alias("score"),
        rationale.alias("rationale"),
        F.lit(STRATEGY_NAME).alias("strategy_name"),
        F.lit(STRATEGY_VERSION).alias("strategy_version"),
        "generated_at", "run_id", "input_dataset_version",
    )


def evaluate_recommendations(
    recs: DataFrame, eod_prices: DataFrame, cutoff: dt.date | str
) -> DataFrame:
    """Outcome 20 observations after each RECORDED recommendation's price
    date, as known at ``cutoff``.  Prices after the cutoff are never read."""
    cut = F.lit(str(cutoff)).cast("date")
    items = recs.where((F.col("status") == "RECORDED") & (F.col("price_date") <= cut)).select(
        "recommendation_id",
        F.col("input_dataset_version").alias("dataset_version"),
        "symbol", "price_date", "reference_price",
    )
    panel = close_panel(eod_prices.where(F.col("trade_date") <= cut)).join(
        items.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    )
    out = evaluate_forward(items, panel, cutoff)
    return out.select(
        "recommendation_id", "evaluation_as_of_date", "future_observations_found", "status",
        "future_price_date", "future_close_price", "forward_return",
    )


def completed_evaluations(recs: DataFrame, evals: DataFrame) -> DataFrame:
    """COMPLETED evaluations joined to their recommendations."""
    done = evals.where(F.col("status") == "COMPLETED").select(
        "recommendation_id", "future_price_date", "future_close_price", "forward_return"
    )
    rec = recs.where(F.col("status") == "RECORDED").select(
        "recommendation_id", "account_id", "symbol", "action", "price_date", "reference_price"
    )
    return (
        done.join(rec, "recommendation_id", "inner")
        .select(
            "recommendation_id", "account_id", "symbol", "action", "price_date", "reference_price",
            "future_price_date", "future_close_price", "forward_return",
        )
        .orderBy("future_price_date", "recommendation_id")
    )


def evaluation_summary(completed: DataFrame) -> DataFrame:
    """Per strategy, version and action: count, mean, hits and hit rate."""
    ret = F.col("forward_return")
    directional = F.col("action").isin("BUY", "SELL")
    out = (
        completed.withColumn("strategy_name", F.lit(STRATEGY_NAME))
        .withColumn("strategy_version", F.lit(STRATEGY_VERSION))
        .groupBy("strategy_name", "strategy_version", "action")
        .agg(
            F.count(F.lit(1)).alias("evaluation_count"),
            exact_mean(ret).alias("mean_forward_return"),
            F.count_if(directional).alias("directional_count"),
            F.count_if(hit(F.col("action"), ret)).alias("hit_count"),
        )
    )
    rate = F.when(F.col("directional_count") > 0, F.col("hit_count") / F.col("directional_count"))
    return out.select(
        "strategy_name", "strategy_version", "action",
        F.col("evaluation_count").cast("long"), "mean_forward_return",
        F.col("directional_count").cast("long"), F.col("hit_count").cast("long"),
        rate.cast("double").alias("hit_rate"),
    )


# ---------------------------------------------------------------- rankings


def ranking_snapshots(
    requests: DataFrame,
    watchlists: DataFrame,
    eod_prices: DataFrame,
    max_price_age_days: int = MAX_PRICE_AGE_DAYS,
) -> DataFrame:
    """Candidates of every ranking request, ranked 1..n per run.

    A run id carried by more than one distinct request, or with nothing
    eligible, yields no rows.  Keeps ``input_dataset_version``.
    """
    # a run id is refused when carried by more than one distinct request
    req = requests.select(
        "ranking_run_id", "as_of_date", "list_name", "generated_at", "input_dataset_version"
    ).distinct()
    reused = req.groupBy("ranking_run_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    req = req.join(reused, "ranking_run_id", "left_anti").drop("generated_at").withColumn(
        "dataset_version", F.col("input_dataset_version")
    )
    series = _series(close_panel(_of_versions(eod_prices, requests)))
    lists = (
        watchlists.select("list_name", norm_symbol(F.col("symbol")).alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )
    listed = req.where(F.col("list_name").isNotNull()).join(lists, "list_name", "inner")
    # every symbol of a version: the symbols are dealt into parts, which each
    # meet a copy of the few requests
    part = F.pmod(F.hash("symbol"), F.lit(SYMBOL_PARTS)).alias("_part")
    every = series.select(*SERIES_KEY, part).distinct()
    parts = F.explode(F.sequence(F.lit(0), F.lit(SYMBOL_PARTS - 1))).alias("_part")
    unlisted = req.where(F.col("list_name").isNull()).select("*", parts).join(every, ["dataset_version", "_part"]).drop("_part")
    members = listed.unionByName(unlisted)
    probes = members.select(*SERIES_KEY, "as_of_date").distinct()
    hits = asof_lookup(probes, series, ["close_price", "obs", "momentum_return"])
    eligible = (
        members.join(hits, [*SERIES_KEY, "as_of_date"], "inner")
        .where(F.col("match_date").isNotNull())
        .where(F.datediff("as_of_date", "match_date") <= max_price_age_days)
        .where(F.col("obs") > LOOKBACK)
    )
    ranked = rank_within(eligible, ["ranking_run_id"], "momentum_return", [F.col("symbol").asc()])
    m = F.col("momentum_return")
    return ranked.select(
        "ranking_run_id",
        "rank",
        "symbol", "as_of_date",
        F.col("match_date").alias("price_date"),
        F.col("close_price").alias("reference_price"),
        "momentum_return",
        momentum_score(m).alias("score"),
        momentum_action(m).alias("action"),
        "input_dataset_version",
    )


SNAPSHOT_COLUMNS = [
    "ranking_run_id", "rank", "symbol", "as_of_date", "price_date", "reference_price",
    "momentum_return", "score", "action",
]


def snapshot_headers(
    candidates: DataFrame, requests: DataFrame, max_price_age_days: int = MAX_PRICE_AGE_DAYS
) -> DataFrame:
    """One header per recorded run: count, age limit and the hash of the
    eligible symbols (sorted, newline-joined)."""
    from tickline.operators.catalog import symbols_hash

    per_run = candidates.groupBy("ranking_run_id", "as_of_date", "input_dataset_version").agg(
        F.count(F.lit(1)).cast("long").alias("eligible_candidate_count"),
        symbols_hash(F.collect_set("symbol")).alias("universe_hash"),
    )
    gen = requests.groupBy("ranking_run_id").agg(F.min("generated_at").alias("generated_at"))
    return per_run.join(gen, "ranking_run_id", "left").select(
        "ranking_run_id",
        F.lit(EXCHANGE).alias("exchange"),
        "as_of_date", "generated_at",
        F.lit(STRATEGY_NAME).alias("strategy_name"),
        F.lit(STRATEGY_VERSION).alias("strategy_version"),
        "input_dataset_version", "universe_hash",
        F.lit(max_price_age_days).cast("long").alias("max_price_age_days"),
        "eligible_candidate_count",
    )


def evaluate_ranking_snapshots(
    candidates: DataFrame, eod_prices: DataFrame, cutoff: dt.date | str
) -> DataFrame:
    """Outcome of every candidate 20 observations after its own price date;
    runs whose as-of date is after ``cutoff`` are left out."""
    cut = F.lit(str(cutoff)).cast("date")
    items = candidates.where(F.col("as_of_date") <= cut).select(
        "ranking_run_id", "rank", "symbol", "action", "price_date", "reference_price",
        F.col("input_dataset_version").alias("dataset_version"),
    )
    panel = close_panel(eod_prices.where(F.col("trade_date") <= cut)).join(
        items.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    )
    out = evaluate_forward(items, panel, cutoff)
    return out.select(
        "ranking_run_id", "rank", "symbol", "action", "price_date", "reference_price",
        "evaluation_as_of_date", "future_observations_found", "status",
        "future_price_date", "future_close_price", "forward_return",
        F.col("dataset_version").alias("input_dataset_version"),
    )


EVALUATION_COLUMNS = [
    "ranking_run_id", "rank", "symbol", "action", "price_date", "reference_price",
    "evaluation_as_of_date", "future_observations_found", "status",
    "future_price_date", "future_close_price", "forward_return",
]


def ranking_action_summary(evals: DataFrame) -> DataFrame:
    """COMPLETED candidates per run and action: count, mean, median, hits.
    HOLD has no direction, so its hit count and rate are NULL."""
    done = evals.where(F.col("status") == "COMPLETED")
    keys = ["ranking_run_id", "action"]
    ret = F.col("forward_return")
    agg = with_median_rank(done, keys, "forward_return").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("evaluation_count"),
        exact_mean(ret).alias("mean_forward_return"),
        median_of("forward_return").alias("median_forward_return"),
        F.count_if(hit(F.col("action"), ret)).alias("_hits"),
    )
    hold = F.col("action") == "HOLD"
    return agg.select(
        "ranking_run_id", "action",
        F.col("evaluation_count").cast("long"),
        "mean_forward_return", "median_forward_return",
        F.when(~hold, F.col("_hits")).cast("long").alias("hit_count"),
        F.when(~hold, F.col("_hits") / F.col("evaluation_count")).cast("double").alias("hit_rate"),
    )


def ranking_buckets(evals: DataFrame, bucket_size: int = 10) -> DataFrame:
    """Top and bottom ``bucket_size`` COMPLETED candidates of each run.

    Completed rows are renumbered per run, so ranks may have gaps.  Runs
    with fewer than twice ``bucket_size`` completed rows give no row.
    """
    k = bucket_size
    done = evals.where(F.col("status") == "COMPLETED")
    # positions among completed rows (ranks may have gaps), numbered in
    # rank bands so a large run is not sorted in one task
    ranked = rank_within(done, ["ranking_run_id"], "rank", [], descending=False, bucket_width=1000,
                         rank_col="_pos", count_col="_n").where(F.col("_n") >= 2 * k)
    bucket = F.when(F.col("_pos") <= k, "top").when(F.col("_pos") > F.col("_n") - k, "bottom")
    members = with_median_rank(
        ranked.withColumn("bucket", bucket).where(F.col("bucket").isNotNull()),
        ["ranking_run_id", "bucket"], "forward_return",
    )
    # decimal(20,8) sums stay exact through the top - bottom difference; a
    # wider input type would make Spark drop a decimal place there
    ret = F.col("forward_return")
    is_top = F.col("bucket") == "top"
    is_bottom = F.col("bucket") == "bottom"
    top_sum = F.sum(F.when(is_top, ret))
    bottom_sum = F.sum(F.when(is_bottom, ret))
    top_mean = top_sum.cast("double") / F.lit(k)
    bottom_mean = bottom_sum.cast("double") / F.lit(k)
    return members.groupBy("ranking_run_id").agg(
        F.min(F.when(is_top, F.col("rank"))).cast("long").alias("top_min_rank"),
        F.max(F.when(is_top, F.col("rank"))).cast("long").alias("top_max_rank"),
        top_mean.alias("top_mean"),
        median_of("forward_return", where=is_top).alias("top_median"),
        (F.count_if(is_top & (ret > 0)) / F.lit(k)).cast("double").alias("top_positive_rate"),
        F.min(F.when(is_bottom, F.col("rank"))).cast("long").alias("bottom_min_rank"),
        F.max(F.when(is_bottom, F.col("rank"))).cast("long").alias("bottom_max_rank"),
        bottom_mean.alias("bottom_mean"),
        median_of("forward_return", where=is_bottom).alias("bottom_median"),
        (F.count_if(is_bottom & (ret > 0)) / F.lit(k)).cast("double").alias("bottom_positive_rate"),
        ((top_sum - bottom_sum).cast("double") / F.lit(k)).alias("spread"),
    )
