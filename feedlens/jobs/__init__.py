"""Runnable jobs: each takes ``(spark, data_dir)`` plus its schedule parameters, reads the input
tables under ``data_dir`` and returns its result as a DataFrame. Jobs with side outputs write them
under the shared folder named by ``spark.checkpoint.dir`` unless a location is given."""
