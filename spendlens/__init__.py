"""spendlens: purchase-history analytics on Spark.

The package turns raw order and refund exports into clean, pseudonymized
``orders``, ``items`` and ``refunds`` tables, then reports on them: all-time
per-shopper reports and per-request date-range analytics. Every operator is a
function from DataFrames to a DataFrame built from Spark SQL expressions, so
Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"

DEFAULT_ZONE = "America/Detroit"
