"""Builders for small line tables and row comparisons used across the tests."""

from __future__ import annotations

import datetime as dt

from quarry.sources.lines import LINE_SCHEMA

LANDED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def line_table(spark, lines, path="in/file-1.txt", landed=LANDED, first_id=1):
    """A line table holding ``lines`` in order as one delivered file."""
    rows = [(first_id + i, path, i + 1, landed, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def files_table(spark, files):
    """A line table from ``{path: [lines]}``, each file landing one day after the previous."""
    rows, next_id = [], 1
    for k, (path, lines) in enumerate(files.items()):
        landed = LANDED + dt.timedelta(days=k)
        for i, text in enumerate(lines):
            rows.append((next_id, path, i + 1, landed, text))
            next_id += 1
    return spark.createDataFrame(rows, LINE_SCHEMA)


def collect(df, *cols):
    """Rows as sorted tuples of the given (or all) columns."""
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
