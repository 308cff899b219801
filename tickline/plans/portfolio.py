"""Portfolio jobs over the trades and stored price tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import portfolio as P
from tickline.operators.risk import account_risk
from tickline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return P.parse_transactions(read_table(spark, root, "trades"))


def parse_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised transactions, valid or rejected with a reason."""
    return _parsed(spark, root)


def portfolio_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Current holdings per account and symbol, flagging oversold ones."""
    return P.positions(_parsed(spark, root))


def oversold_report_job(spark: SparkSession, root: str) -> DataFrame:
    """First transaction that oversold each oversold series."""
    return P.first_oversells(_parsed(spark, root))


def realised_profit_job(spark: SparkSession, root: str) -> DataFrame:
    """Profit of every sale, matched with the earliest purchases still held."""
    return P.realised_profit(_parsed(spark, root))


def portfolio_valuation_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, max_price_age_days: int = 7
) -> DataFrame:
    """Holdings valued at an as-of date with a grand total."""
    return P.valuation(_parsed(spark, root), read_table(spark, root, "eod_prices"), as_of, max_price_age_days)


def portfolio_value_history_job(spark: SparkSession, root: str, max_price_age_days: int = 7) -> DataFrame:
    """Point-in-time value of every account at each month end."""
    return P.value_history(_parsed(spark, root), read_table(spark, root, "eod_prices"), max_price_age_days)


def account_risk_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, version: str = "nse_eod_v1") -> DataFrame:
    """What each account could lose in a day, from the past year's price moves."""
    trades = read_table(spark, root, "trades").where(F.col("trade_date") <= F.lit(str(as_of)).cast("date"))
    held = P.positions(P.parse_transactions(trades)).where("quantity > 0 and not oversold")
    return account_risk(held, read_table(spark, root, "eod_prices"), as_of, version)


# DuckDB SQL stating what some of these jobs return; used by the tests.

PARSE_TRANSACTIONS_SQL = """
WITH n AS (
  SELECT DISTINCT transaction_id, account_id, upper(trim(symbol)) AS symbol, trade_date,
         upper(trim(side)) AS side, quantity, unit_price, fees
  FROM trades),
c AS (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM n),
r AS (
  SELECT *, concat_ws('; ',
      CASE WHEN NOT coalesce(side IN ('BUY', 'SELL'), false) THEN 'side must be BUY or SELL' END,
      CASE WHEN NOT coalesce(quantity > 0, false) THEN 'quantity must be > 0' END,
      CASE WHEN NOT coalesce(unit_price > 0, false) THEN 'unit_price must be > 0' END,
      CASE WHEN NOT coalesce(fees >= 0, false) THEN 'fees must be >= 0' END,
      CASE WHEN NOT coalesce(length(symbol) > 0, false) THEN 'symbol is missing or blank' END,
      CASE WHEN copies <> 1 THEN 'transaction_id reused by differing rows' END) AS why
  FROM c)
SELECT transaction_id, account_id, symbol, trade_date, side, quantity, unit_price, fees,
       length(why) = 0 AS valid, nullif(why, '') AS reason
FROM r
"""

PORTFOLIO_POSITIONS_SQL = """
WITH p AS (""" + PARSE_TRANSACTIONS_SQL + """),
s AS (
  SELECT account_id, symbol, CASE WHEN side = 'SELL' THEN -quantity ELSE quantity END AS q, trade_date, transaction_id
  FROM p WHERE valid),
r AS (
  SELECT *, sum(q) OVER (PARTITION BY account_id, symbol ORDER BY trade_date, transaction_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s)
SELECT account_id, symbol, CAST(sum(q) AS DECIMAL(20,8)) AS quantity, CAST(count(*) AS BIGINT) AS trade_count,
       min(run) < 0 AS oversold
FROM r GROUP BY ALL
HAVING sum(q) <> 0 OR min(run) < 0
"""

PORTFOLIO_VALUATION_SQL = """
WITH h AS (SELECT * FROM (""" + PORTFOLIO_POSITIONS_SQL + """) WHERE quantity > 0 AND NOT oversold),
px AS (
  SELECT symbol, trade_date AS price_date, close_price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol
                                 ORDER BY trade_date DESC, ingested_at DESC, source_file DESC, close_price DESC) AS rn
    FROM eod_prices WHERE close_price > 0 AND trade_date <= DATE '2025-12-31')
  WHERE rn = 1),
v AS (
  SELECT h.account_id, h.symbol, h.quantity, px.price_date, px.close_price,
         CASE WHEN px.price_date IS NULL THEN 'NO_PRICE'
              WHEN DATE '2025-12-31' - px.price_date > 7 THEN 'STALE_PRICE' ELSE 'VALUED' END AS status
  FROM h LEFT JOIN px USING (symbol))
SELECT account_id, symbol, quantity, price_date, close_price, status,
       CASE WHEN status = 'VALUED' THEN CAST(quantity * close_price AS DECIMAL(38,16)) END AS market_value
FROM v
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, 'TOTAL',
       CAST(coalesce(sum(CASE WHEN status = 'VALUED' THEN quantity * close_price END), 0) AS DECIMAL(38,16))
FROM v
"""

PORTFOLIO_VALUE_HISTORY_SQL = """
WITH p AS (""" + PARSE_TRANSACTIONS_SQL + """),
s AS (
  SELECT account_id, symbol, trade_date, transaction_id, CASE WHEN side = 'SELL' THEN -quantity ELSE quantity END AS q
  FROM p WHERE valid),
r AS (
  SELECT *, sum(q) OVER (PARTITION BY account_id, symbol ORDER BY trade_date, transaction_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s),
lastm AS (SELECT CAST(date_trunc('month', max(trade_date)) AS DATE) AS m FROM eod_prices),
firsts AS (SELECT account_id, symbol, CAST(date_trunc('month', min(trade_date)) AS DATE) AS f FROM s GROUP BY ALL),
grid AS (
  SELECT account_id, symbol, last_day(CAST(unnest(generate_series(f, (SELECT m FROM lastm), INTERVAL 1 MONTH)) AS DATE))
           AS month_end
  FROM firsts WHERE f <= (SELECT m FROM lastm)),
h AS (
  SELECT g.account_id, g.symbol, g.month_end,
         (SELECT sum(q) FROM s WHERE s.account_id = g.account_id AND s.symbol = g.symbol AND s.trade_date <= g.month_end)
           AS qty,
         coalesce((SELECT min(run) FROM r WHERE r.account_id = g.account_id AND r.symbol = g.symbol
                   AND r.trade_date <= g.month_end) < 0, false) AS oversold
  FROM grid g),
pr AS (SELECT DISTINCT symbol, month_end FROM h),
pm AS (
  SELECT * FROM (
    SELECT pr.symbol, pr.month_end, e.trade_date AS price_date, e.close_price,
           row_number() OVER (PARTITION BY pr.symbol, pr.month_end
                              ORDER BY e.trade_date DESC, e.ingested_at DESC, e.source_file DESC, e.close_price DESC) AS rn
    FROM pr JOIN eod_prices e ON e.symbol = pr.symbol AND e.close_price > 0 AND e.trade_date <= pr.month_end)
  WHERE rn = 1),
j AS (
  SELECT h.*, pm.price_date, pm.close_price,
         h.qty > 0 AND NOT h.oversold AS live,
         pm.price_date IS NOT NULL AND h.month_end - pm.price_date <= 7 AS usable
  FROM h LEFT JOIN pm USING (symbol, month_end))
SELECT account_id, month_end,
       CAST(coalesce(sum(qty * close_price) FILTER (WHERE live AND usable), 0) AS DECIMAL(38,16)) AS total_value,
       CAST(count(*) FILTER (WHERE live AND usable) AS BIGINT) AS valued_count,
       CAST(count(*) FILTER (WHERE live AND NOT usable) AS BIGINT) AS unpriced_count,
       CAST(count(*) FILTER (WHERE oversold) AS BIGINT) AS oversold_count
FROM j GROUP BY account_id, month_end
"""

OVERSOLD_REPORT_SQL = """
WITH p AS (""" + PARSE_TRANSACTIONS_SQL + """),
s AS (
  SELECT account_id, symbol, trade_date, transaction_id, CASE WHEN side = 'SELL' THEN -quantity ELSE quantity END AS q
  FROM p WHERE valid),
r AS (
  SELECT *, sum(q) OVER (PARTITION BY account_id, symbol ORDER BY trade_date, transaction_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s)
SELECT account_id, symbol, trade_date, transaction_id, CAST(run AS DECIMAL(20,8)) AS balance_after
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, symbol ORDER BY trade_date, transaction_id) AS k
      FROM r WHERE run < 0)
WHERE k = 1
"""

# Every sale meets all purchases it overlaps (fine for a test, not for scale).
REALISED_PROFIT_SQL = """
WITH p AS (""" + PARSE_TRANSACTIONS_SQL + """),
t AS (
  SELECT *, coalesce(sum(quantity) FILTER (WHERE side = 'BUY') OVER w, 0) AS b1,
         coalesce(sum(quantity) FILTER (WHERE side = 'SELL') OVER w, 0) AS s1
  FROM p WHERE valid
  WINDOW w AS (PARTITION BY account_id, symbol ORDER BY trade_date, transaction_id ROWS UNBOUNDED PRECEDING)),
o AS (
  SELECT *, bool_or(side = 'SELL' AND s1 > b1) OVER (
    PARTITION BY account_id, symbol ORDER BY trade_date, transaction_id ROWS UNBOUNDED PRECEDING) AS short
  FROM t),
c AS (
  SELECT s.transaction_id, min(b.trade_date) AS first_bought,
         sum(CAST(least(b.b1, s.s1) - greatest(b.b1 - b.quantity, s.s1 - s.quantity) AS DECIMAL(20,8))
             * CAST(b.unit_price AS DECIMAL(18,8))) AS cost
  FROM o s JOIN o b ON s.account_id = b.account_id AND s.symbol = b.symbol AND b.side = 'BUY'
                   AND b.b1 > s.s1 - s.quantity AND b.b1 - b.quantity < s.s1
  WHERE s.side = 'SELL' AND NOT s.short GROUP BY 1)
SELECT transaction_id, account_id, symbol, trade_date, quantity,
       CAST(CAST(quantity AS DECIMAL(20,8)) * CAST(unit_price AS DECIMAL(18,8)) AS DECIMAL(38,16)) AS proceeds,
       CAST(cost AS DECIMAL(38,16)) AS cost,
       CAST(CAST(quantity AS DECIMAL(20,8)) * CAST(unit_price AS DECIMAL(18,8)) - cost AS DECIMAL(38,16)) AS profit,
       first_bought
FROM o LEFT JOIN c USING (transaction_id) WHERE side = 'SELL'
"""

ACCOUNT_RISK_SQL = """
WITH known AS (SELECT * FROM trades WHERE trade_date <= DATE '2025-12-31'),
held AS (SELECT account_id, symbol, quantity FROM (""" + PORTFOLIO_POSITIONS_SQL.replace("FROM trades", "FROM known") + """)
         WHERE quantity > 0 AND NOT oversold),
panel AS (
  SELECT symbol, trade_date, close_price,
         CAST(close_price AS DOUBLE) / CAST(lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS DOUBLE) - 1 AS move,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS back
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                     ORDER BY ingested_at DESC, source_file DESC, close_price DESC) AS rn
        FROM eod_prices WHERE close_price > 0 AND dataset_version = 'nse_eod_v1' AND trade_date <= DATE '2025-12-31')
  WHERE rn = 1),
days AS (SELECT DISTINCT trade_date FROM panel ORDER BY trade_date DESC LIMIT 250),
counting AS (
  SELECT account_id, symbol, CAST(quantity * close_price AS DECIMAL(38,16)) AS value
  FROM held JOIN panel USING (symbol) WHERE back = 1 AND DATE '2025-12-31' - trade_date <= 7),
losses AS (
  SELECT account_id, d.trade_date, -sum(CAST(value AS DOUBLE) * coalesce(move, 0)) AS loss
  FROM counting CROSS JOIN days d LEFT JOIN panel p ON p.symbol = counting.symbol AND p.trade_date = d.trade_date
  GROUP BY account_id, d.trade_date),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loss DESC) AS k,
         CAST(ceil((SELECT count(*) FROM days) * 5 / 100) AS BIGINT) AS n
  FROM losses)
SELECT account_id, (SELECT sum(value) FROM counting c WHERE c.account_id = ordered.account_id) AS market_value,
       max(loss) FILTER (WHERE k = n) AS value_at_risk, avg(loss) FILTER (WHERE k <= n) AS expected_shortfall
FROM ordered GROUP BY account_id
"""
