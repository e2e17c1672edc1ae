"""reviewlens: product-review analytics on Spark.

Turns fetched retailer review pages, forum threads and search-interest series into
typed tables, links free-text queries to products by embedding similarity, and
computes lifetime, daily and cumulative rating, recommendation and net-promoter
metrics plus sentiment distributions. Every job is a DataFrame function; the
``plans`` package wires them to stored tables, ``streaming`` keeps them current.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
