"""signalbook: Spark-native analytics for trading-network telemetry, device health and budgets.

Every operator is a plain function from DataFrames (and typed parameters) to a DataFrame, or a
Column expression. Jobs in :mod:`signalbook.plans` bind operators to a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
