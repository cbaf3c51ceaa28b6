"""Brokerage back-office analytics on Spark.

The package turns three raw inputs of a brokerage back office into reports:

* a single-sheet commission ledger (one row per revenue item),
* distributor and bank-extract workbooks, staged as one row per sheet row,
* backtest log lines of trading strategies, one log file per portfolio.

Everything is a lazy DataFrame transformation. ``functions`` holds Column
expressions, ``sources`` the loaders and writers, ``operators`` the analytics,
``plans`` the named jobs that read a folder of tables, and ``streaming`` the
incremental versions of four jobs.
"""

__version__ = "0.1.0"
