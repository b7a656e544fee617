"""Parquet tables that grow batch by batch.

A stored table is a plain Parquet folder with one partition for each batch. A batch writes
only its own partition, and replaces it when it runs again after a stop, so earlier data
is never rewritten and nothing counts twice. Rows of different batches are combined when
the table is read: counts are summed, and of several versions of a row the newest wins.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's ``spark.checkpoint.dir``.

    That setting names the shared folder a cluster uses for checkpoints; jobs that need
    scratch state (stored tables, stream checkpoints) keep it there, never on a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return os.path.join(root, f"quarry-{name}-{uuid.uuid4().hex}")


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write ``rows`` as partition ``batch`` of the table at ``path``, replacing that partition only."""
    rows.withColumn(BATCH, F.lit(batch).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(BATCH).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str, up_to: int | None = None) -> DataFrame:
    """All rows of a stored table with their ``batch``; none if nothing was stored yet.

    With ``up_to``, later batches are left out: a batch reads the table as it was before it.
    """
    schema = f"{schema}, {BATCH} long"
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows if up_to is None else rows.where(F.col(BATCH) <= up_to)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of rows with equal ``keys``, those of the latest batch, which stored each key once."""
    # a rank limit is applied before rows travel, so old versions mostly stay where they are
    latest = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return rows.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank", BATCH)
