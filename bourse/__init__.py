"""bourse: market analytics on Spark.

Lands daily price history, order-book snapshots and a wallet transaction feed, loads
them into Parquet tables and computes per-item trading features: liquidity rankings,
multi-horizon volume means, low and high volume estimates, trade hubs, bid/ask margins
before and after fees, and order-book competition and age.
"""

__version__ = "0.1.0"
