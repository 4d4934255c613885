"""coldtrace: anomaly detection and evaluation for cold-store sensor series on Spark.

The package is a set of DataFrame-to-DataFrame operators (``coldtrace.operators``),
table readers and writers (``coldtrace.sources``), column helpers
(``coldtrace.functions``), whole jobs that read a folder of tables
(``coldtrace.plans``) and Structured Streaming jobs (``coldtrace.streaming``).
"""

__version__ = "0.1.0"
