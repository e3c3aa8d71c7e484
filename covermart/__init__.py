"""Insurance analytics on Spark.

Turns raw customer, policy, claim and payment exports into a typed star schema
(staging views, dimensions, facts and a per-policy summary), defines governed
metrics that can be sliced by attribute or time, ships reports and data-quality
audits, and keeps the facts current with incremental and streaming loaders.

Every job is a plain function over DataFrames built from ``pyspark.sql``
built-ins, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans the shuffles.
"""

__version__ = "0.1.0"

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
