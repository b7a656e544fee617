"""Continuous ingest of person and closing-price files into typed rows plus quarantine.

Two append-only streams read the same landing folder: one writes valid rows, the other
the rejected lines with their reason. Each has its own checkpoint and uses the file
sink, whose commit log makes every micro-batch land exactly once; readers of the output
folders see only committed files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources import people as P
from quarry.sources import quotes as Q
from quarry.streaming.sources import line_stream


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start(path)


def start_line_ingest(spark: SparkSession, landing: str, output_dir: str, checkpoint_dir: str,
                      parse: Callable[[DataFrame], DataFrame], valid: tuple[str, ...], name: str,
                      available_now: bool = False, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the valid-row and quarantine streams; outputs ``<output_dir>/<name>`` and ``..._rejects``."""
    parsed = parse(line_stream(spark, landing, max_files_per_trigger))
    good = parsed.where(F.col("reason").isNull()).select(*valid)
    bad = parsed.where(F.col("reason").isNotNull()).select(*P.REJECT_COLUMNS)
    return [
        _start(good, os.path.join(output_dir, name), os.path.join(checkpoint_dir, name), available_now),
        _start(bad, os.path.join(output_dir, f"{name}_rejects"), os.path.join(checkpoint_dir, f"{name}_rejects"),
               available_now),
    ]


def start_person_ingest(spark: SparkSession, landing: str, output_dir: str, checkpoint_dir: str,
                        **options) -> list[StreamingQuery]:
    """Person files to ``person_records`` and ``person_records_rejects``."""
    return start_line_ingest(spark, landing, output_dir, checkpoint_dir, P.parse_person_lines, P.PERSON_COLUMNS,
                             "person_records", **options)


def start_close_ingest(spark: SparkSession, landing: str, output_dir: str, checkpoint_dir: str,
                       **options) -> list[StreamingQuery]:
    """Daily-close files to ``closing_prices`` and ``closing_prices_rejects``; backfills are ordinary files."""
    return start_line_ingest(spark, landing, output_dir, checkpoint_dir, Q.parse_quote_lines, Q.CLOSE_COLUMNS,
                             "closing_prices", **options)
