"""orderlake: batch and streaming analytics for a marketplace's order data on Spark.

Raw export tables land as audited bronze tables, orders are cleaned with ordered
quality rules (rejects go to a quarantine table with a reason), cleaned orders are
enriched with customer and payment data, and gold metric tables feed ranked reports.
Profiling operators describe any table (nulls, duplicates, key coverage, cardinality).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans it and the same code runs on one machine or a cluster.

Layout:
    functions/  column expressions: lenient timestamps, money rounding, quality rules
    sources/    declared schemas, raw/CSV/Parquet readers and writers, bronze landing
    operators/  generic operators: quality steps, skew-aware joins, profiling, ranking
    plans/      the order domain composed from operators, and the jobs that run it
    streaming/  Structured Streaming versions of landing, cleaning and gold upkeep
    session.py  recommended Spark settings for running the jobs at scale
    __main__.py spark-submit entry point that rebuilds lake layers
"""

__version__ = "0.1.0"
