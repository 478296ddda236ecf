"""benchscope: database-benchmark analytics on Apache Spark.

The package turns the raw material of a database benchmarking service -- the
users and orders tables loaded into each database under test, the registry of
benchmark runs, per-request logs shipped by the load clients, client-host
resource samples and exported result sheets -- into run metrics, M/M/1
queueing-model comparisons, data checks and reports.

Layout:

- ``sources``   explicit-schema readers and versioned dataset writers.
- ``functions`` column helpers (exact rounding, seeded uniforms, error classes).
- ``operators`` DataFrame-in / DataFrame-out building blocks.
- ``plans``     whole jobs that read the tables under one folder and return a
                 result DataFrame; each has the same signature ``(spark, base_dir)``.
- ``streaming`` Structured Streaming versions of the live metrics.
"""

__version__ = "0.1.0"
