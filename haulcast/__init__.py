"""haulcast: freight-rate analytics and pricing models as Spark DataFrame jobs.

Sub-packages:

- ``sources``   declared schemas, table readers, current-version views, ingest jobs
- ``functions`` column expressions (calendar, geography, rounding, buckets)
- ``operators`` reusable DataFrame operators (quantiles, profiles, imputation,
                splits, encoders, linear solvers, tree learners, metrics, rules)
- ``plans``     the named jobs, each ``job(spark, folder) -> DataFrame``
- ``streaming`` Structured Streaming versions of the ingest, stats and scoring jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
