"""tickline: end-of-day equity market data on Spark.

A library of DataFrame -> DataFrame operators that parse and validate
delivered price files, build de-duplicated price panels, compute
point-in-time momentum signals, rankings and forward evaluations, value
portfolios with as-of prices, keep append-only ledgers, and report on
data freshness and pipeline health.  Every operator works on all
symbols, accounts, files and runs in one Spark plan.
"""

__version__ = "0.1.0"
