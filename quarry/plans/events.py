"""Queries over the event log (``events``): what follows errors, and what the JSON properties hold."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.temporal import following_within
from quarry.sources.lines import table_path

AFTERMATH_SECONDS = 30 * 60


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "events"))


def aftermath(events: DataFrame) -> DataFrame:
    """``error_id, user_id, error_ts, next_id, next_type, next_ts``: what each user did in the half hour after an error."""
    errors = events.where("event_type = 'error'").select(F.col("event_id").alias("error_id"), "user_id", F.col("ts").alias("error_ts"))
    later = events.select("user_id", F.col("event_id").alias("next_id"), F.col("event_type").alias("next_type"), F.col("ts").alias("next_ts"))
    return following_within(errors, later, "user_id", "error_ts", "next_ts", AFTERMATH_SECONDS).select(
        "error_id", "user_id", "error_ts", "next_id", "next_type", "next_ts")


def error_aftermath(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What users do in the half hour after an error, and which errors end their visit."""
    return aftermath(_events(spark, tables_dir))


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def json_fields(text: str) -> Iterator[tuple[str, str, float | None]]:
    """``path, type, number`` of every value in a JSON text, ``$`` being the whole; one of type ``invalid`` if it is none."""
    try:
        found = [("$", json.loads(text, parse_constant=_no_constant))]
    except (ValueError, RecursionError):
        yield "$", "invalid", None
        return
    while found:
        path, value = found.pop()
        if isinstance(value, dict):
            yield path, "object", None
            found += [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            yield path, "array", None
            found += [(f"{path}[*]", v) for v in value]
        elif value is None or isinstance(value, (bool, str)):
            yield path, {bool: "boolean", str: "string"}.get(type(value), "null"), None
        else:
            try:
                yield path, "number", float(value)
            except OverflowError:
                yield path, "number", math.copysign(math.inf, value)


def json_profile(texts: DataFrame) -> DataFrame:
    """``path, type, n, min_value, max_value``: every field found in the JSON texts of the only column of ``texts``.

    Fields are discovered from the data at any depth. Each batch of rows is summed up where
    it is read, so only its distinct fields travel.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for text in batch.column(0).to_pylist():
                for path, kind, number in json_fields(text):
                    entry = seen.setdefault((path.encode("utf-8", "replace").decode(), kind), [0, number, number])
                    entry[0] += 1
                    if number is not None:
                        entry[1:] = min(entry[1], number), max(entry[2], number)
            rows = [(*field, *entry) for field, entry in seen.items()]
            names = ["path", "type", "n", "min_value", "max_value"]
            types = [pa.string(), pa.string(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    found = texts.where(F.col(texts.columns[0]).isNotNull()).mapInArrow(
        profile, "path string, type string, n long, min_value double, max_value double")
    return found.groupBy("path", "type").agg(F.sum("n").alias("n"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def event_props_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the events' JSON properties with its types and value ranges."""
    return json_profile(_events(spark, tables_dir).select("props"))
