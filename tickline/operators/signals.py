"""Momentum signals, forward returns, rankings and backtests.

All operators take the stored ``eod_prices`` table (and a watchlist table
where a universe is involved) and work on every series in one plan: one
shuffle by series for the lag/lead windows, and one by ranking date or run
for ranks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.decimals import PRICE, change_ratio
from tickline.functions.text import norm_symbol
from tickline.operators.panel import (
    HORIZON,
    LOOKBACK,
    SERIES_KEY,
    close_panel,
    normalized_universe,
    observations,
    with_signal,
)
from tickline.operators.ranking import rank_within
from tickline.operators.stats import exact_mean, hit, median_of, with_median_rank


def _d(x: dt.date | str) -> F.Column:
    return F.lit(str(x)).cast("date")


def momentum_signals(eod_prices: DataFrame) -> DataFrame:
    """Momentum, score and action of every observation with a full lookback."""
    obs = observations(close_panel(eod_prices), horizon=None)
    out = with_signal(obs.where(F.col("prev_close").isNotNull()))
    return out.select(
        "dataset_version", "symbol", "trade_date", "close_price", "momentum_return", "score", "action"
    )


def forward_returns(eod_prices: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return to the close ``horizon`` observations later, where one exists."""
    obs = observations(close_panel(eod_prices), horizon=horizon)
    return obs.where(F.col("future_close_price").isNotNull()).select(
        "dataset_version", "symbol", "trade_date", "close_price",
        "future_date", "future_close_price", "forward_return",
    )


def backtest_momentum(
    eod_prices: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    version: str = "nse_eod_v1",
    step: int = 1,
) -> DataFrame:
    """Signals in ``[start, end]`` paired with their forward returns.

    Windows reach outside the range; the range filter comes after them so a
    signal near the edges still sees its full lookback and horizon.  Of the
    eligible rows of each symbol, every ``step``-th is kept from the first.
    """
    if step < 1:
        raise ValueError("step must be >= 1")
    obs = observations(close_panel(eod_prices, version))
    eligible = obs.where(
        F.col("trade_date").between(_d(start), _d(end))
        & F.col("prev_close").isNotNull()
        & F.col("future_close_price").isNotNull()
    )
    if step > 1:
        w = Window.partitionBy(*SERIES_KEY).orderBy("trade_date")
        eligible = eligible.withColumn("_k", F.row_number().over(w)).where((F.col("_k") - 1) % step == 0)
    out = with_signal(eligible)
    return out.select(
        "symbol",
        F.col("trade_date").alias("signal_date"),
        "close_price", "momentum_return", "score", "action",
        "future_date", "future_close_price", "forward_return",
    )


def backtest_summary(observations_df: DataFrame) -> DataFrame:
    """Per (symbol, action): count, exact mean and median, hits, hit rate."""
    keys = ["symbol", "action"]
    ret = F.col("forward_return")
    directional = F.col("action").isin("BUY", "SELL")
    out = with_median_rank(observations_df, keys, "forward_return").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observation_count"),
        exact_mean(ret).alias("mean_forward_return"),
        median_of("forward_return").alias("median_forward_return"),
        F.count_if(directional).alias("directional_count"),
        F.count_if(hit(F.col("action"), ret)).alias("hit_count"),
    )
    rate = F.when(F.col("directional_count") > 0, F.col("hit_count") / F.col("directional_count"))
    return out.select(
        "symbol", "action",
        F.col("observation_count").cast("long"),
        "mean_forward_return", "median_forward_return",
        F.col("directional_count").cast("long"),
        F.col("hit_count").cast("long"),
        rate.cast("double").alias("hit_rate"),
    )


def _latest_eligible(
    panel: DataFrame, as_of: dt.date | str, max_price_age_days: int
) -> DataFrame:
    """Per series: its latest observation on or before ``as_of`` when that
    is fresh enough and has a full lookback."""
    upto = panel.where(F.col("trade_date") <= _d(as_of))
    obs = observations(upto, horizon=None)
    last = F.max("obs").over(Window.partitionBy(*SERIES_KEY))
    return obs.withColumn("_last", last).where(
        (F.col("obs") == F.col("_last"))
        & (F.col("obs") > LOOKBACK)
        & (F.datediff(_d(as_of), F.col("trade_date")) <= max_price_age_days)
    )


def rank_momentum(
    eod_prices: DataFrame,
    watchlists: DataFrame,
    as_of: dt.date | str,
    version: str = "nse_eod_v1",
    max_price_age_days: int = 7,
    list_name: str | None = None,
) -> DataFrame:
    """Rank the eligible universe by momentum as of one date.

    The universe filter is a semi-join applied before any window.  Ranks
    follow the rounded return, then the symbol.
    """
    panel = close_panel(eod_prices, version)
    universe = normalized_universe(watchlists, list_name)
    if universe is not None:
        panel = panel.join(universe, "symbol", "left_semi")
    latest = with_signal(_latest_eligible(panel, as_of, max_price_age_days))
    ranked = rank_within(latest, ["dataset_version"], "momentum_return", [F.col("symbol").asc()])
    return ranked.select(
        "rank", "symbol", F.col("trade_date").alias("price_date"), "close_price",
        "momentum_return", "score", "action",
    )


def rank_extremes(ranked: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` by rank and bottom ``n`` worst first.

    The bottom list is omitted when the ranking holds ``n`` or fewer rows.
    """
    # ranks are dense 1..n, so n is the greatest rank: one scalar
    total = ranked.agg(F.max("rank")).first()[0] or 0
    r = ranked.select("rank", "symbol", "momentum_return").withColumn("_n", F.lit(total))
    top = r.where(F.col("rank") <= n).select(
        F.lit("top").alias("list"), F.col("rank").alias("position"), "rank", "symbol", "momentum_return"
    )
    bottom = r.where((F.col("_n") > n) & (F.col("rank") > F.col("_n") - n)).select(
        F.lit("bottom").alias("list"),
        (F.col("_n") - F.col("rank") + 1).cast("long").alias("position"),
        "rank", "symbol", "momentum_return",
    )
    return top.unionByName(bottom)


def ranking_history(eod_prices: DataFrame, version: str = "nse_eod_v1") -> DataFrame:
    """Per trading date, rank the symbols that trade that day by momentum."""
    obs = observations(close_panel(eod_prices, version), horizon=None)
    cands = with_signal(obs.where(F.col("prev_close").isNotNull()))
    ranked = rank_within(cands, ["trade_date"], "momentum_return", [F.col("symbol").asc()],
                         count_col="ranked_count")
    return ranked.select("trade_date", "rank", "symbol", "momentum_return", "score", "action", "ranked_count")


def recent_closes(
    eod_prices: DataFrame,
    version: str = "nse_eod_v1",
    as_of: dt.date | str | None = None,
    n: int = 21,
) -> DataFrame:
    """Last ``n`` observations on or before ``as_of`` per symbol, oldest = 1."""
    panel = close_panel(eod_prices, version)
    if as_of is not None:
        panel = panel.where(F.col("trade_date") <= _d(as_of))
    w = Window.partitionBy(*SERIES_KEY).orderBy(F.col("trade_date").desc())
    kept = panel.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    size = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEY))
    return kept.withColumn("_k", size).select(
        "symbol", "trade_date", "close_price",
        (F.col("_k") - F.col("_rn") + 1).cast("long").alias("position"),
    )


def close_series_check(eod_prices: DataFrame) -> DataFrame:
    """Per (version, symbol): observation count, date range and the number
    of dates carried by differing rows.  Exact repeats do not count."""
    rows = eod_prices.where(F.col("close_price") > 0)
    whole = F.struct(*[F.col(c) for c in eod_prices.columns])
    per_date = rows.groupBy("dataset_version", "symbol", "trade_date").agg(
        F.min(whole).alias("_lo"), F.max(whole).alias("_hi")
    )
    differing = ~(F.col("_lo").eqNullSafe(F.col("_hi")))
    out = per_date.groupBy("dataset_version", "symbol").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_if(differing).alias("duplicated_dates"),
    )
    return out.select(
        "dataset_version", "symbol",
        F.col("observations").cast("long"), "first_date", "last_date",
        F.col("duplicated_dates").cast("long"),
        (F.col("duplicated_dates") == 0).alias("usable"),
    )


def universe_history(
    eod_prices: DataFrame,
    watchlists: DataFrame,
    cutoff: dt.date | str,
    version: str = "nse_eod_v1",
    list_name: str | None = None,
) -> DataFrame:
    """Close history up to ``cutoff`` for a list's symbols, or all symbols."""
    panel = close_panel(eod_prices.where(F.col("trade_date") <= _d(cutoff)), version)
    universe = normalized_universe(watchlists, list_name)
    if universe is not None:
        panel = panel.join(universe, "symbol", "left_semi")
    return panel.select("symbol", "trade_date", "close_price")


def query_prices(eod_prices: DataFrame, symbol: str | None = None) -> DataFrame:
    """Symbol, date and close of stored rows, ordered by symbol and date."""
    rows = eod_prices
    if symbol is not None:
        rows = rows.where(F.upper(F.trim(F.col("symbol"))) == F.lit(symbol.strip().upper()))
    return rows.select("symbol", "trade_date", "close_price", "dataset_version").orderBy(
        "symbol", "trade_date"
    )


def sampled_ranking_dates(
    panel: DataFrame, start: dt.date | str, end: dt.date | str, step: int
) -> DataFrame:
    """Every ``step``-th distinct panel date in the range, from the first.

    Distinct dates are bounded by the calendar, so numbering them in one
    window is cheap at any data volume.
    """
    dates = panel.where(F.col("trade_date").between(_d(start), _d(end))).select("trade_date").distinct()
    w = Window.orderBy("trade_date")
    return (
        dates.withColumn("_k", F.row_number().over(w))
        .where((F.col("_k") - 1) % step == 0)
        .select(F.col("trade_date").alias("ranking_date"))
    )


def backtest_ranking(
    eod_prices: DataFrame,
    watchlists: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    cutoff: dt.date | str,
    version: str = "nse_eod_v1",
    list_name: str | None = None,
    bucket_size: int = 10,
    step: int = 20,
) -> tuple[DataFrame, DataFrame]:
    """Rolling top-versus-bottom bucket backtest.

    Returns ``(completed, sampled_dates)``.  Buckets are chosen without
    looking ahead: a date is skipped when any bucket member lacks its 20th
    later observation on or before ``cutoff``, never by filtering missing
    returns before ranking.
    """
    panel = close_panel(eod_prices, version)
    universe = normalized_universe(watchlists, list_name)
    if universe is not None:
        panel = panel.join(universe, "symbol", "left_semi")
    obs = observations(panel)
    dates = sampled_ranking_dates(panel, start, end, step)
    cands = obs.where(F.col("prev_close").isNotNull()).join(
        dates, F.col("trade_date") == F.col("ranking_date"), "left_semi"
    )
    ranked = rank_within(cands, ["trade_date"], "momentum_return", [F.col("symbol").asc()],
                         rank_col="_rank", count_col="_n")
    k = bucket_size
    bucket = (
        F.when(F.col("_rank") <= k, F.lit("top"))
        .when(F.col("_rank") > F.col("_n") - k, F.lit("bottom"))
    )
    members = ranked.where(F.col("_n") >= 2 * k).withColumn("_bucket", bucket).where(
        F.col("_bucket").isNotNull()
    )
    done = F.col("future_date").isNotNull() & (F.col("future_date") <= _d(cutoff))
    ret = F.col("forward_return")

    def side(name: str, c: F.Column) -> F.Column:
        return F.when(F.col("_bucket") == name, c)

    per_date = members.groupBy("trade_date").agg(
        F.max("_n").cast("long").alias("ranked_count"),
        F.bool_and(done).alias("_complete"),
        F.sum(side("top", ret)).alias("_top_sum"),
        F.sum(side("bottom", ret)).alias("_bottom_sum"),
        F.count_if((F.col("_bucket") == "top") & (ret > 0)).alias("_top_pos"),
        F.count_if((F.col("_bucket") == "bottom") & (ret > 0)).alias("_bottom_pos"),
    )
    top_mean = F.col("_top_sum").cast("double") / F.lit(k)
    bottom_mean = F.col("_bottom_sum").cast("double") / F.lit(k)
    completed = per_date.where(F.col("_complete")).select(
        F.col("trade_date").alias("ranking_date"),
        "ranked_count",
        top_mean.alias("top_mean_return"),
        bottom_mean.alias("bottom_mean_return"),
        ((F.col("_top_sum") - F.col("_bottom_sum")).cast("double") / F.lit(k)).alias("spread"),
        (F.col("_top_pos") / F.lit(k)).cast("double").alias("top_positive_rate"),
        (F.col("_bottom_pos") / F.lit(k)).cast("double").alias("bottom_positive_rate"),
    )
    return completed, dates


def check_ranking_dates(dates: DataFrame, cutoff: dt.date | str) -> int:
    """Number of sampled dates; refuses none, or one equal to the cutoff."""
    row = dates.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ranking_date") == _d(cutoff)).alias("at_cutoff"),
    ).first()
    if row["n"] == 0:
        raise ValueError("no ranking dates in the requested range")
    if row["at_cutoff"] > 0:
        raise ValueError("a ranking date equals the evaluation cutoff")
    return int(row["n"])


def ranking_backtest_summary(completed: DataFrame, attempted: int) -> DataFrame:
    """Attempted and completed dates, positive-spread share, mean and median
    spread of a rolling ranking backtest."""
    spread = F.col("spread")
    ranked = with_median_rank(completed.withColumn("_g", F.lit(1)), ["_g"], "spread")
    out = ranked.agg(
        F.count(F.lit(1)).alias("completed_dates"),
        F.count_if(spread > 0).alias("positive_spread_count"),
        F.avg(spread).alias("mean_spread"),
        median_of("spread", decimal=False).alias("median_spread"),
    )
    rate = F.when(F.col("completed_dates") > 0, F.col("positive_spread_count") / F.col("completed_dates"))
    return out.select(
        F.lit(attempted).cast("long").alias("attempted_dates"),
        F.col("completed_dates").cast("long"),
        F.col("positive_spread_count").cast("long"),
        rate.cast("double").alias("positive_spread_rate"),
        F.col("mean_spread").cast("double"),
        F.col("median_spread").cast("double"),
    )
