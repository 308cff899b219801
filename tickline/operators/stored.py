"""Questions about what the store already holds: records by id, committed
snapshots, gaps in price series, changes between dataset versions, and an
inventory of every dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.prices import load_price_rows, price_rules, violations

BAR_COLUMNS = ["close_price", "high_price", "low_price", "open_price", "volume_qty"]
FOUND_COLUMNS = ["symbol", "action", "price_date", "reference_price", "forward_return"]


def lookup_records(lookups: DataFrame, recommendations: DataFrame, ranking_evaluations: DataFrame) -> DataFrame:
    """Stored records for each distinct (ledger, record_id) asked for.

    A record held more than once is DUPLICATE and shows no values, one that
    isn't held is NOT_FOUND.  Ranking runs answer with a row for each rank
    that has a completed evaluation.  Copies are counted before the join, so
    a record repeated many times costs one row.
    """
    advice = recommendations.select(
        F.lit("recommendations").alias("ledger"), F.col("recommendation_id").alias("record_id"),
        F.lit(None).cast("long").alias("rank"), *FOUND_COLUMNS[:-1], F.lit(None).cast("decimal(20,8)").alias("forward_return"),
    )
    evaluations = ranking_evaluations.where(F.col("status") == "COMPLETED").select(
        F.lit("ranking_evaluations").alias("ledger"), F.col("ranking_run_id").alias("record_id"), "rank", *FOUND_COLUMNS,
    )
    held = advice.unionByName(evaluations).groupBy("ledger", "record_id", "rank").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*FOUND_COLUMNS)).alias("record"))
    wanted = lookups.where(F.col("ledger").isin("recommendations", "ranking_evaluations")).select("ledger", "record_id").distinct()
    found = F.col("copies") == 1
    return wanted.join(held, ["ledger", "record_id"], "left").select(
        "ledger", "record_id", "rank",
        F.when(F.col("copies").isNull(), "NOT_FOUND").when(found, "FOUND").otherwise("DUPLICATE").alias("status"),
        *[F.when(found, F.col("record")[c]).alias(c) for c in FOUND_COLUMNS],
    )


def judge_snapshots(ranking_runs: DataFrame, ranking_candidates: DataFrame) -> DataFrame:
    """One row per snapshot id: its header's values and why it isn't committed (NULL if it is)."""
    values = ["eligible_candidate_count", "generated_at", "universe_hash", "max_price_age_days"]
    headers = ranking_runs.groupBy("ranking_run_id").agg(F.count(F.lit(1)).alias("headers"), F.min(F.struct(*values)).alias("header"))
    held = ranking_candidates.groupBy("ranking_run_id").agg(F.count(F.lit(1)).alias("candidates"))
    fault = (
        F.when(F.col("headers").isNull(), "no header")
        .when(F.col("headers") > 1, "several headers")
        .when(F.coalesce("candidates", F.lit(0)) != F.col("header.eligible_candidate_count"), "wrong candidate count")
    )
    return headers.join(held, "ranking_run_id", "full").select("ranking_run_id", fault.alias("reason"), "header.*")


def committed_snapshots(ranking_runs: DataFrame, ranking_candidates: DataFrame) -> DataFrame:
    """Candidates of snapshots with exactly one header and as many candidates as it says."""
    header = judge_snapshots(ranking_runs, ranking_candidates).where("reason is null")
    return ranking_candidates.join(header, "ranking_run_id").select(
        "ranking_run_id", "rank", "symbol", "as_of_date", "price_date", "reference_price", "momentum_return", "score",
        "action", "input_dataset_version", "generated_at", "universe_hash", "max_price_age_days",
    ).orderBy("ranking_run_id", "rank")


def price_gaps(eod_prices: DataFrame) -> DataFrame:
    """Runs of trading days on which a symbol has no valid price row.

    Each good day opens a stretch that lasts until the next one; what lies
    between them is the gap.  Missing days are never generated: trading days
    know their neighbours.
    """
    market = ["dataset_version", "exchange"]
    days = eod_prices.select(*market, "trade_date").distinct()
    calendar = Window.partitionBy(*market).orderBy("trade_date")
    days = days.select(
        *market, "trade_date", F.row_number().over(calendar).alias("day"),
        F.lag("trade_date").over(calendar).alias("day_before"), F.lead("trade_date").over(calendar).alias("day_after"))
    series = [*market, "symbol"]
    bars = eod_prices.groupBy(*series, "trade_date").agg(F.max(F.size(violations(price_rules())) == 0).alias("good"))
    bars = bars.join(days, [*market, "trade_date"])
    so_far = Window.partitionBy(*series).orderBy("day")
    good = F.col("good")
    stretches = bars.withColumn("stretch", F.count_if(good).over(so_far)).groupBy(*series, "stretch").agg(
        F.min(F.when(good, F.struct("day", "day_before", "day_after"))).alias("opening"),
        F.min(F.struct("day", "trade_date")).alias("first"), F.max(F.struct("day", "trade_date")).alias("last"),
        F.count_if(~good).alias("bad_days"))
    following = F.lead("opening").over(Window.partitionBy(*series).orderBy("stretch"))
    gaps = stretches.withColumn("following", following).select(
        *series, "bad_days",
        F.coalesce(F.col("opening.day") + 1, F.col("first.day")).alias("start"),
        F.coalesce(F.col("following.day") - 1, F.col("last.day")).alias("end"),
        F.when(F.col("opening").isNull(), F.col("first.trade_date")).otherwise(F.col("opening.day_after")).alias("first_day"),
        F.when(F.col("following").isNull(), F.col("last.trade_date")).otherwise(F.col("following.day_before")).alias("last_day"))
    return gaps.where("end >= start").select(
        *series, "first_day", "last_day", (F.col("end") - F.col("start") + 1 - F.col("bad_days")).cast("long").alias("missing_days"), "bad_days")


def compare_versions(eod_prices: DataFrame, old: str, new: str) -> DataFrame:
    """Bars added, removed or altered from one dataset version to another, after the price load's rules."""
    kept, _ = load_price_rows(eod_prices.where(F.col("dataset_version").isin(old, new)))
    bar = F.struct(*BAR_COLUMNS)
    sides = kept.groupBy("exchange", "symbol", "trade_date").agg(
        F.max(F.when(F.col("dataset_version") == old, bar)).alias("old"), F.max(F.when(F.col("dataset_version") == new, bar)).alias("new"))
    differing = F.array_compact(F.array(*[F.when(F.col("old")[c] != F.col("new")[c], F.lit(c)) for c in BAR_COLUMNS]))
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").when(F.size("changed_columns") > 0, "CHANGED")
    return sides.withColumn("changed_columns", differing).withColumn("change", change).where("change is not null").select(
        "exchange", "symbol", "trade_date", "change", "changed_columns",
        F.col("old.close_price").alias("old_close"), F.col("new.close_price").alias("new_close"))


def inventory(dataset: DataFrame, name: str, keys: list[str], date) -> DataFrame:
    """One row: how many rows and keys a dataset holds, and its first and last date."""
    held = dataset.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min(date).alias("first"), F.max(date).alias("last"))
    return held.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("row_count"), F.count(F.lit(1)).alias("key_count"),
        F.count_if(F.col("copies") > 1).alias("duplicated_keys"), F.min("first").alias("first_date"), F.max("last").alias("last_date"),
    ).select(F.lit(name).alias("dataset"), "*")
