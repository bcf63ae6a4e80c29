"""Intermediate tables in the shared folder, and Python functions over whole partitions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.session import fresh_run_id, job_dir

_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new place in the shared folder and read it back.

    The work before it is never repeated when an executor is lost. Unlike a checkpoint, the
    table comes back without a partitioning, so a later join shuffles both of its sides and
    Spark can split a skewed key."""
    path = job_dir(df.sparkSession, f"corpus/{name}", fresh_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow``, with this package on the import path of Python workers that share the disk of
    the program. Elsewhere it has to be installed or sent with ``--py-files``."""
    environment = df.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([_PACKAGE_PARENT, *filter(None, paths)])
    return df.mapInArrow(function, schema)
