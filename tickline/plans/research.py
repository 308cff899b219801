"""Signal, ranking and backtest jobs over the stored price table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import signals as S
from tickline.operators import asof as A
from tickline.operators.features import compare_factors, factor_values, feature_table
from tickline.operators.regimes import market_days, market_regimes
from tickline.operators.strategies import compare_strategies, strategy_values
from tickline.session import materialize
from tickline.sources.tables import read_table

DEFAULT_VERSION = "nse_eod_v1"
DEFAULT_AS_OF = dt.date(2025, 6, 30)
DEFAULT_CUTOFF = dt.date(2025, 12, 31)
BACKTEST_START = dt.date(2024, 1, 1)
BACKTEST_END = dt.date(2025, 12, 31)
RANKING_BACKTEST_END = dt.date(2025, 6, 30)


def _eod(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eod_prices")


def momentum_signals_job(spark: SparkSession, root: str) -> DataFrame:
    """Momentum, score and action of every observation of every version."""
    return S.momentum_signals(_eod(spark, root))


def forward_returns_job(spark: SparkSession, root: str) -> DataFrame:
    """20-observation forward return of every observation that has one."""
    return S.forward_returns(_eod(spark, root))


def backtest_momentum_job(
    spark: SparkSession,
    root: str,
    start: dt.date = BACKTEST_START,
    end: dt.date = BACKTEST_END,
    version: str = DEFAULT_VERSION,
    step: int = 1,
) -> DataFrame:
    """Signals of every symbol in a date range with their forward returns."""
    return S.backtest_momentum(_eod(spark, root), start, end, version, step)


def backtest_summary_job(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per symbol and action summary of the momentum backtest."""
    return S.backtest_summary(backtest_momentum_job(spark, root, **params))


def rank_momentum_job(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    version: str = DEFAULT_VERSION,
    max_price_age_days: int = 7,
    list_name: str | None = None,
) -> DataFrame:
    """Momentum ranking of all (or one list's) symbols as of one date."""
    return S.rank_momentum(
        _eod(spark, root), read_table(spark, root, "watchlists"), as_of, version, max_price_age_days, list_name
    )


def rank_extremes_job(spark: SparkSession, root: str, n: int = 10, **params) -> DataFrame:
    """Best and worst ``n`` of the momentum ranking."""
    return S.rank_extremes(rank_momentum_job(spark, root, **params), n)


def ranking_history_job(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Momentum ranking of the symbols trading on every date."""
    return S.ranking_history(_eod(spark, root), version)


def recent_closes_job(
    spark: SparkSession, root: str, version: str = DEFAULT_VERSION, as_of: dt.date | None = None, n: int = 21
) -> DataFrame:
    """Last ``n`` closes of every symbol, oldest first."""
    return S.recent_closes(_eod(spark, root), version, as_of, n)


def close_series_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Series profile per version and symbol, flagging duplicated dates."""
    return S.close_series_check(_eod(spark, root))


def universe_history_job(
    spark: SparkSession,
    root: str,
    cutoff: dt.date = DEFAULT_AS_OF,
    version: str = DEFAULT_VERSION,
    list_name: str | None = None,
) -> DataFrame:
    """Close history up to a cutoff for a watchlist or for every symbol."""
    return S.universe_history(_eod(spark, root), read_table(spark, root, "watchlists"), cutoff, version, list_name)


def query_prices_job(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """Symbol, date and close of all stored rows, ordered."""
    return S.query_prices(_eod(spark, root), symbol)


def backtest_ranking_job(
    spark: SparkSession,
    root: str,
    start: dt.date = BACKTEST_START,
    end: dt.date = RANKING_BACKTEST_END,
    cutoff: dt.date = DEFAULT_CUTOFF,
    version: str = DEFAULT_VERSION,
    list_name: str | None = None,
    bucket_size: int = 10,
    step: int = 20,
) -> DataFrame:
    """Completed dates of the rolling top-versus-bottom momentum backtest."""
    completed, dates = S.backtest_ranking(
        _eod(spark, root), read_table(spark, root, "watchlists"),
        start, end, cutoff, version, list_name, bucket_size, step,
    )
    S.check_ranking_dates(dates, cutoff)
    return completed


def ranking_backtest_summary_job(
    spark: SparkSession,
    root: str,
    start: dt.date = BACKTEST_START,
    end: dt.date = RANKING_BACKTEST_END,
    cutoff: dt.date = DEFAULT_CUTOFF,
    version: str = DEFAULT_VERSION,
    list_name: str | None = None,
    bucket_size: int = 10,
    step: int = 20,
) -> DataFrame:
    """One-row summary of the rolling ranking backtest."""
    completed, dates = S.backtest_ranking(
        _eod(spark, root), read_table(spark, root, "watchlists"),
        start, end, cutoff, version, list_name, bucket_size, step,
    )
    attempted = S.check_ranking_dates(dates, cutoff)
    return S.ranking_backtest_summary(completed, attempted)


def asof_close_job(spark: SparkSession, root: str, max_age_days: int = 7) -> DataFrame:
    """Latest close on or before every requested (version, symbol, date)."""
    return A.asof_close(read_table(spark, root, "advice_requests"), _eod(spark, root), max_age_days)


def future_closes_job(spark: SparkSession, root: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """First 20 closes after every requested date, up to a cutoff."""
    return A.future_closes(read_table(spark, root, "advice_requests"), _eod(spark, root), cutoff)


def feature_table_job(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Research features of every observation; with ``table_path`` they are
    written there, partitioned by the date as of which they were known."""
    rows = feature_table(read_table(spark, root, "eod_prices"))
    if table_path is not None:
        rows.repartition("trade_date", "dataset_version").write.mode("overwrite").partitionBy("trade_date").parquet(table_path)
    return rows


def compare_factors_job(spark: SparkSession, root: str) -> DataFrame:
    """How well momentum and volatility order symbols by their later return."""
    return compare_factors(factor_values(_eod(spark, root)))


def simulate_strategies_job(spark: SparkSession, root: str, version: str = DEFAULT_VERSION, table_path: str | None = None) -> DataFrame:
    """Return and risk of momentum portfolios with trading costs; with
    ``table_path`` the daily values of each setting are written there."""
    values = materialize(strategy_values(_eod(spark, root), version))
    if table_path is not None:
        values.write.mode("overwrite").partitionBy("top_n", "step").parquet(table_path)
    return compare_strategies(values)


def market_regimes_job(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Regime of every trading day, learned from the market's returns and volatility."""
    return market_regimes(market_days(_eod(spark, root), version))


# DuckDB SQL stating what some of these jobs return, over the stored tables
# registered as views under their names; used by the tests.

PANEL_SQL = """
panel AS (
  SELECT dataset_version, symbol, trade_date, close_price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dataset_version, symbol, trade_date
      ORDER BY ingested_at DESC, source_file DESC, close_price DESC) AS rn
    FROM eod_prices WHERE close_price > 0)
  WHERE rn = 1)
"""

MOMENTUM_SIGNALS_SQL = "WITH " + PANEL_SQL + """,
obs AS (
  SELECT *, lag(close_price, 20) OVER (PARTITION BY dataset_version, symbol ORDER BY trade_date) AS prev
  FROM panel),
units AS (
  SELECT *, CAST(close_price * 100000000 AS HUGEINT) AS cu, CAST(prev * 100000000 AS HUGEINT) AS pu
  FROM obs WHERE prev IS NOT NULL),
m AS (
  SELECT *, CAST(sign(cu - pu) * ((2 * abs(cu - pu) * 100000000 + pu) // (2 * pu)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(10,8)) AS mom
  FROM units)
SELECT dataset_version, symbol, trade_date, close_price,
       CAST(mom AS DECIMAL(20,8)) AS momentum_return,
       CAST(greatest(0, least(1, 0.5 + 5 * mom)) AS DECIMAL(10,8)) AS score,
       CASE WHEN mom >= 0.02 THEN 'BUY' WHEN mom <= -0.02 THEN 'SELL' ELSE 'HOLD' END AS action
FROM m
"""

FORWARD_RETURNS_SQL = "WITH " + PANEL_SQL + """,
obs AS (
  SELECT *, lead(close_price, 20) OVER w AS fut, lead(trade_date, 20) OVER w AS fdate
  FROM panel WINDOW w AS (PARTITION BY dataset_version, symbol ORDER BY trade_date)),
units AS (
  SELECT *, CAST(fut * 100000000 AS HUGEINT) AS fu, CAST(close_price * 100000000 AS HUGEINT) AS cu
  FROM obs WHERE fut IS NOT NULL)
SELECT dataset_version, symbol, trade_date, close_price, fdate AS future_date, fut AS future_close_price,
       CAST(CAST(sign(fu - cu) * ((2 * abs(fu - cu) * 100000000 + cu) // (2 * cu)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(10,8)) AS DECIMAL(20,8)) AS forward_return
FROM units
"""

RANK_MOMENTUM_SQL = """
WITH panel AS (
  SELECT symbol, trade_date, close_price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dataset_version, symbol, trade_date
      ORDER BY ingested_at DESC, source_file DESC, close_price DESC) AS rn
    FROM eod_prices
    WHERE close_price > 0 AND dataset_version = 'nse_eod_v1' AND trade_date <= DATE '2025-06-30')
  WHERE rn = 1),
obs AS (
  SELECT *, row_number() OVER w AS k, lag(close_price, 20) OVER w AS prev,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM panel WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
units AS (
  SELECT *, CAST(close_price * 100000000 AS HUGEINT) AS cu, CAST(prev * 100000000 AS HUGEINT) AS pu
  FROM obs WHERE k = n AND k > 20 AND DATE '2025-06-30' - trade_date <= 7),
m AS (
  SELECT *, CAST(sign(cu - pu) * ((2 * abs(cu - pu) * 100000000 + pu) // (2 * pu)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(10,8)) AS mom
  FROM units)
SELECT CAST(row_number() OVER (ORDER BY mom DESC, symbol ASC) AS BIGINT) AS rank,
       symbol, trade_date AS price_date, close_price,
       CAST(mom AS DECIMAL(20,8)) AS momentum_return,
       CAST(greatest(0, least(1, 0.5 + 5 * mom)) AS DECIMAL(10,8)) AS score,
       CASE WHEN mom >= 0.02 THEN 'BUY' WHEN mom <= -0.02 THEN 'SELL' ELSE 'HOLD' END AS action
FROM m
"""

RECENT_CLOSES_SQL = "WITH " + PANEL_SQL + """
SELECT symbol, trade_date, close_price, CAST(least(21, n) - rn + 1 AS BIGINT) AS position
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM panel WHERE dataset_version = 'nse_eod_v1')
WHERE rn <= 21
"""

CLOSE_SERIES_CHECK_SQL = """
WITH d AS (
  SELECT dataset_version, symbol, trade_date, count(*) AS nd
  FROM (SELECT DISTINCT * FROM eod_prices WHERE close_price > 0)
  GROUP BY ALL)
SELECT dataset_version, symbol, CAST(count(*) AS BIGINT) AS observations,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       CAST(count(*) FILTER (WHERE nd > 1) AS BIGINT) AS duplicated_dates,
       count(*) FILTER (WHERE nd > 1) = 0 AS usable
FROM d GROUP BY ALL
"""

QUERY_PRICES_SQL = """
SELECT symbol, trade_date, close_price, dataset_version FROM eod_prices ORDER BY symbol, trade_date
"""

ASOF_CLOSE_SQL = "WITH " + PANEL_SQL + """,
probes AS (
  SELECT DISTINCT input_dataset_version, symbol, as_of_date FROM advice_requests WHERE as_of_date IS NOT NULL),
m AS (
  SELECT p.*, x.trade_date, x.close_price,
         row_number() OVER (PARTITION BY p.input_dataset_version, p.symbol, p.as_of_date
                            ORDER BY x.trade_date DESC NULLS LAST) AS rn
  FROM probes p LEFT JOIN panel x
    ON x.dataset_version = p.input_dataset_version AND x.symbol = p.symbol AND x.trade_date <= p.as_of_date)
SELECT input_dataset_version, symbol, as_of_date, trade_date AS price_date, close_price,
       CAST(as_of_date - trade_date AS INTEGER) AS age_days,
       CASE WHEN trade_date IS NULL THEN 'NO_PRICE' WHEN as_of_date - trade_date > 7 THEN 'STALE' ELSE 'OK' END AS status
FROM m WHERE rn = 1
"""

RANKING_HISTORY_SQL = """
WITH panel AS (
  SELECT symbol, trade_date, close_price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dataset_version, symbol, trade_date
      ORDER BY ingested_at DESC, source_file DESC, close_price DESC) AS rn
    FROM eod_prices WHERE close_price > 0 AND dataset_version = 'nse_eod_v1')
  WHERE rn = 1),
obs AS (SELECT *, lag(close_price, 20) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM panel),
units AS (
  SELECT *, CAST(close_price * 100000000 AS HUGEINT) AS cu, CAST(prev * 100000000 AS HUGEINT) AS pu
  FROM obs WHERE prev IS NOT NULL),
m AS (
  SELECT *, CAST(sign(cu - pu) * ((2 * abs(cu - pu) * 100000000 + pu) // (2 * pu)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(10,8)) AS mom
  FROM units)
SELECT trade_date, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY mom DESC, symbol ASC) AS BIGINT) AS rank,
       symbol, CAST(mom AS DECIMAL(20,8)) AS momentum_return,
       CAST(greatest(0, least(1, 0.5 + 5 * mom)) AS DECIMAL(10,8)) AS score,
       CASE WHEN mom >= 0.02 THEN 'BUY' WHEN mom <= -0.02 THEN 'SELL' ELSE 'HOLD' END AS action,
       CAST(count(*) OVER (PARTITION BY trade_date) AS BIGINT) AS ranked_count
FROM m
"""

BACKTEST_MOMENTUM_SQL = """
WITH panel AS (
  SELECT symbol, trade_date, close_price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dataset_version, symbol, trade_date
      ORDER BY ingested_at DESC, source_file DESC, close_price DESC) AS rn
    FROM eod_prices WHERE close_price > 0 AND dataset_version = 'nse_eod_v1')
  WHERE rn = 1),
obs AS (
  SELECT *, lag(close_price, 20) OVER w AS prev, lead(close_price, 20) OVER w AS fut,
         lead(trade_date, 20) OVER w AS fdate
  FROM panel WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
units AS (
  SELECT *, CAST(close_price * 100000000 AS HUGEINT) AS cu, CAST(prev * 100000000 AS HUGEINT) AS pu,
         CAST(fut * 100000000 AS HUGEINT) AS fu
  FROM obs
  WHERE prev IS NOT NULL AND fut IS NOT NULL AND trade_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'),
m AS (
  SELECT *, CAST(sign(cu - pu) * ((2 * abs(cu - pu) * 100000000 + pu) // (2 * pu)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(10,8)) AS mom,
         CAST(sign(fu - cu) * ((2 * abs(fu - cu) * 100000000 + cu) // (2 * cu)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(10,8)) AS fwd
  FROM units)
SELECT symbol, trade_date AS signal_date, close_price, CAST(mom AS DECIMAL(20,8)) AS momentum_return,
       CAST(greatest(0, least(1, 0.5 + 5 * mom)) AS DECIMAL(10,8)) AS score,
       CASE WHEN mom >= 0.02 THEN 'BUY' WHEN mom <= -0.02 THEN 'SELL' ELSE 'HOLD' END AS action,
       fdate AS future_date, fut AS future_close_price, CAST(fwd AS DECIMAL(20,8)) AS forward_return
FROM m
"""

FUTURE_CLOSES_SQL = "WITH " + PANEL_SQL + """,
probes AS (
  SELECT DISTINCT input_dataset_version, symbol, as_of_date FROM advice_requests WHERE as_of_date IS NOT NULL),
m AS (
  SELECT p.input_dataset_version, p.symbol, p.as_of_date, x.trade_date, x.close_price,
         row_number() OVER (PARTITION BY p.input_dataset_version, p.symbol, p.as_of_date ORDER BY x.trade_date) AS step
  FROM probes p JOIN panel x
    ON x.dataset_version = p.input_dataset_version AND x.symbol = p.symbol
   AND x.trade_date > p.as_of_date AND x.trade_date <= DATE '2025-12-31')
SELECT input_dataset_version, symbol, as_of_date, CAST(step AS BIGINT) AS step, trade_date, close_price
FROM m WHERE step <= 20
"""

BACKTEST_SUMMARY_SQL = """
WITH b AS (""" + BACKTEST_MOMENTUM_SQL + """)
SELECT symbol, action, CAST(count(*) AS BIGINT) AS observation_count,
       CAST(sum(forward_return) AS DOUBLE) / count(*) AS mean_forward_return,
       median(CAST(forward_return AS DOUBLE)) AS median_forward_return,
       CAST(count(*) FILTER (WHERE action IN ('BUY', 'SELL')) AS BIGINT) AS directional_count,
       CAST(count(*) FILTER (WHERE (action = 'BUY' AND forward_return > 0) OR (action = 'SELL' AND forward_return < 0))
            AS BIGINT) AS hit_count,
       CASE WHEN count(*) FILTER (WHERE action IN ('BUY', 'SELL')) > 0 THEN
         count(*) FILTER (WHERE (action = 'BUY' AND forward_return > 0) OR (action = 'SELL' AND forward_return < 0))
         / count(*) FILTER (WHERE action IN ('BUY', 'SELL')) END AS hit_rate
FROM b GROUP BY symbol, action
"""

UNIVERSE_HISTORY_SQL = "WITH " + PANEL_SQL + """
SELECT symbol, trade_date, close_price FROM panel
WHERE dataset_version = 'nse_eod_v1' AND trade_date <= DATE '2025-06-30'
"""

RANK_EXTREMES_SQL = "WITH r AS (" + RANK_MOMENTUM_SQL + """),
n AS (SELECT count(*) AS n FROM r)
SELECT 'top' AS list, rank AS position, rank, symbol, momentum_return FROM r WHERE rank <= 10
UNION ALL
SELECT 'bottom', CAST(n.n - r.rank + 1 AS BIGINT), r.rank, r.symbol, r.momentum_return
FROM r, n WHERE n.n > 10 AND r.rank > n.n - 10
"""


def backtest_ranking_sql(bucket_size: int = 10, step: int = 20, start: str = "2024-01-01",
                         end: str = "2025-06-30", cutoff: str = "2025-12-31") -> str:
    """DuckDB statement of the rolling ranking backtest (all symbols)."""
    k = bucket_size
    return f"""
WITH panel AS (
  SELECT symbol, trade_date, close_price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dataset_version, symbol, trade_date
      ORDER BY ingested_at DESC, source_file DESC, close_price DESC) AS rn
    FROM eod_prices WHERE close_price > 0 AND dataset_version = 'nse_eod_v1')
  WHERE rn = 1),
obs AS (
  SELECT *, lag(close_price, 20) OVER w AS prev, lead(close_price, 20) OVER w AS fut,
         lead(trade_date, 20) OVER w AS fdate
  FROM panel WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
dates AS (
  SELECT trade_date FROM (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS k
    FROM (SELECT DISTINCT trade_date FROM panel
          WHERE trade_date BETWEEN DATE '{start}' AND DATE '{end}'))
  WHERE (k - 1) % {step} = 0),
units AS (
  SELECT o.*, CAST(close_price * 100000000 AS HUGEINT) AS cu, CAST(prev * 100000000 AS HUGEINT) AS pu,
         CAST(fut * 100000000 AS HUGEINT) AS fu
  FROM obs o SEMI JOIN dates USING (trade_date) WHERE prev IS NOT NULL),
m AS (
  SELECT *, CAST(sign(cu - pu) * ((2 * abs(cu - pu) * 100000000 + pu) // (2 * pu)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(10,8)) AS mom,
         CASE WHEN fut IS NOT NULL THEN
           CAST(sign(fu - cu) * ((2 * abs(fu - cu) * 100000000 + cu) // (2 * cu)) AS DECIMAL(38,0))
           * CAST(0.00000001 AS DECIMAL(10,8)) END AS fwd
  FROM units),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY mom DESC, symbol ASC) AS r,
         count(*) OVER (PARTITION BY trade_date) AS n
  FROM m),
b AS (
  SELECT *, CASE WHEN r <= {k} THEN 'top' WHEN r > n - {k} THEN 'bottom' END AS bucket
  FROM ranked WHERE n >= {2 * k}),
per AS (
  SELECT trade_date, max(n) AS n,
         bool_and(fdate IS NOT NULL AND fdate <= DATE '{cutoff}') AS complete,
         sum(fwd) FILTER (WHERE bucket = 'top') AS ts, sum(fwd) FILTER (WHERE bucket = 'bottom') AS bs,
         count(*) FILTER (WHERE bucket = 'top' AND fwd > 0) AS tp,
         count(*) FILTER (WHERE bucket = 'bottom' AND fwd > 0) AS bp
  FROM b WHERE bucket IS NOT NULL GROUP BY trade_date)
SELECT trade_date AS ranking_date, CAST(n AS BIGINT) AS ranked_count,
       CAST(ts AS DOUBLE) / {k} AS top_mean_return, CAST(bs AS DOUBLE) / {k} AS bottom_mean_return,
       CAST(ts - bs AS DOUBLE) / {k} AS spread, tp / {k} AS top_positive_rate, bp / {k} AS bottom_positive_rate
FROM per WHERE complete
"""


BACKTEST_RANKING_SQL = backtest_ranking_sql()


def ranking_backtest_summary_sql(bucket_size: int = 10) -> str:
    """DuckDB statement of the backtest summary (sampled and completed dates)."""
    return "WITH c AS (" + backtest_ranking_sql(bucket_size) + """),
d AS (
  SELECT count(*) AS n FROM (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS k
    FROM (SELECT DISTINCT trade_date FROM (
            SELECT * FROM (SELECT *, row_number() OVER (
                PARTITION BY dataset_version, symbol, trade_date
                ORDER BY ingested_at DESC, source_file DESC, close_price DESC) AS rn
              FROM eod_prices WHERE close_price > 0 AND dataset_version = 'nse_eod_v1') WHERE rn = 1)
          WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'))
  WHERE (k - 1) % 20 = 0)
SELECT CAST((SELECT n FROM d) AS BIGINT) AS attempted_dates, CAST(count(*) AS BIGINT) AS completed_dates,
       CAST(count(*) FILTER (WHERE spread > 0) AS BIGINT) AS positive_spread_count,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE spread > 0) / count(*) END AS positive_spread_rate,
       avg(spread) AS mean_spread, median(spread) AS median_spread
FROM c
"""


RANKING_BACKTEST_SUMMARY_SQL = ranking_backtest_summary_sql()

FEATURE_TABLE_SQL = "WITH " + PANEL_SQL + """,
r AS (
  SELECT *, CAST(close_price AS DOUBLE) / CAST(lag(close_price) OVER w AS DOUBLE) - 1 AS daily_return
  FROM panel WINDOW w AS (PARTITION BY dataset_version, symbol ORDER BY trade_date)),
v AS (
  SELECT *, CASE WHEN count(daily_return) OVER w = 20 THEN stddev_samp(daily_return) OVER w END AS volatility
  FROM r
  WINDOW w AS (PARTITION BY dataset_version, symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
p AS (
  SELECT dataset_version, symbol, trade_date, momentum_return AS momentum,
         CAST(rank() OVER (PARTITION BY dataset_version, trade_date ORDER BY momentum_return) - 1 AS DOUBLE)
           / count(*) OVER (PARTITION BY dataset_version, trade_date) AS momentum_percentile
  FROM (""" + MOMENTUM_SIGNALS_SQL + """))
SELECT dataset_version, symbol, trade_date, daily_return, volatility, momentum, momentum_percentile
FROM v LEFT JOIN p USING (dataset_version, symbol, trade_date)
"""


def _change_sql(new: str, old: str) -> str:
    n, o = f"CAST({new} * 100000000 AS HUGEINT)", f"CAST({old} * 100000000 AS HUGEINT)"
    return f"CAST(sign({n} - {o}) * ((2 * abs({n} - {o}) * 100000000 + {o}) // (2 * {o})) AS DOUBLE)"


COMPARE_FACTORS_SQL = "WITH features AS (" + FEATURE_TABLE_SQL + "), " + PANEL_SQL + """,
obs AS (
  SELECT *, lag(close_price, 20) OVER w AS p20, lag(close_price, 60) OVER w AS p60, lag(close_price, 240) OVER w AS p240,
         lead(close_price, 20) OVER w AS later
  FROM panel WINDOW w AS (PARTITION BY dataset_version, symbol ORDER BY trade_date)),
long AS (
  SELECT dataset_version, trade_date, factor, v, """ + _change_sql("later", "close_price") + """ AS r
  FROM (
    SELECT *, 'momentum_20' AS factor, """ + _change_sql("close_price", "p20") + """ AS v FROM obs UNION ALL
    SELECT *, 'momentum_60', """ + _change_sql("close_price", "p60") + """ FROM obs UNION ALL
    SELECT *, 'momentum_240', """ + _change_sql("close_price", "p240") + """ FROM obs UNION ALL
    SELECT obs.*, 'volatility', volatility FROM obs JOIN features USING (dataset_version, symbol, trade_date))
  WHERE v IS NOT NULL AND later IS NOT NULL),
ranked AS (
  SELECT *, 2 * rank() OVER (g ORDER BY v) + count(*) OVER (g, v) - count(*) OVER g AS x,
         2 * rank() OVER (g ORDER BY r) + count(*) OVER (PARTITION BY dataset_version, factor, trade_date, r) - count(*) OVER g AS y
  FROM long WINDOW g AS (PARTITION BY dataset_version, factor, trade_date)),
days AS (
  SELECT dataset_version, factor, sum((x - 2) * (y - 2)) AS xy, sum((x - 2) * (x - 2)) AS xx, sum((y - 2) * (y - 2)) AS yy
  FROM ranked GROUP BY dataset_version, factor, trade_date)
SELECT dataset_version, factor, count(*) AS date_count,
       avg(CAST(xy AS DOUBLE) / sqrt(CAST(xx AS DOUBLE) * CAST(yy AS DOUBLE))) AS mean_score,
       CAST(count(*) FILTER (WHERE xy > 0) AS DOUBLE) / count(*) AS positive_share
FROM days WHERE xx > 0 AND yy > 0 GROUP BY dataset_version, factor
""".replace("OVER (g, v)", "OVER (PARTITION BY dataset_version, factor, trade_date, v)")
