"""feedlens: product analytics and experimentation on app event logs, built on Spark.

The package is a set of composable ``DataFrame -> DataFrame`` functions:

* ``functions``  – column expressions (dates, buckets, rounding, hashes, p-values)
* ``operators``  – reusable relational building blocks (slices, quantiles, two-sample tests,
  rolling bands, hash sampling)
* ``sources``    – declared schemas, readers and input-quality checks
* ``sinks``      – partitioned report tables and the keyed delivery outbox
* ``plans``      – the product, audience, experiment, monitoring and subscriber analyses
* ``streaming``  – the same metrics kept current from logs read as streams
* ``jobs``       – runnable jobs taking ``(spark, data_dir)`` with their schedule parameters
"""

__version__ = "0.1.0"
