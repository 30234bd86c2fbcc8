"""ticksmith: Spark-native analytics for exchange market data.

The library normalizes raw quote, candle and order-book feeds, computes exact
bid-ask spreads with rolling means, keeps a live per-pair board, archives raw
records as partitioned Parquet and answers historical and catalog queries.
Every job is a DataFrame plan; Python stays at the edges.
"""

__version__ = "0.1.0"
