"""Adjacency-list lines for the two friendship graphs.

Integer graph, ``user f1,f2,f3``: the trimmed line's owner is the text up to its first
white space and the list is the rest, split at commas; every piece is trimmed and empty
pieces dropped. The owner and all pieces must be ASCII digits fitting a signed 64-bit
integer, otherwise the whole line is invalid (``null``, ``blank``, ``bad_owner``,
``bad_friend``, first that applies).

String graph, ``user,f1 f2 f3``: the line splits at its first comma only; the owner is
the trimmed text before it (the whole line when there is no comma), the list is split
on white-space runs with empty pieces dropped. Only lines without an owner are rejected
(``null``, ``blank``, ``empty_owner``). Ids are compared exactly.

Both parsers give one row per valid line: ``line_id, path, landed_at, owner, friends``
where ``friends`` is the line's pieces in order (repeats and the owner itself are
removed later, when lines are unioned per owner).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.lines import computed_once

from quarry.functions import WHITESPACE_CLASS, trim_whitespace, unsigned_int64

REJECT_COLUMNS = ("line_id", "path", "line_no", "line", "reason")
_LINE_KEEP = ("line_id", "path", "line_no", "landed_at", "line")


# Largest signed 64-bit integer: ids above it are invalid.
_MAX_ID = 9223372036854775807


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Integer-id lines: add ``owner``, ``friends`` (array<bigint>) and ``reason``.

    Built from array and regex functions only (no per-element lambdas), so the whole
    parse stays in generated code: pieces are split around commas with their white
    space, leading zeros are dropped for the length check, and the largest piece is
    compared with the 64-bit limit as a decimal.
    """
    t = trim_whitespace(F.col("line"))
    owner_text = F.regexp_extract(F.col("_t"), rf"^[^ \t\n\x0B\f\r]*", 0)
    rest = trim_whitespace(F.col("_t").substr(F.length("_o") + 1, F.lit(2**31 - 1)))
    pieces = F.array_remove(F.split(rest, rf"{WHITESPACE_CLASS}*,{WHITESPACE_CLASS}*", -1), "")
    significant = F.regexp_replace(F.array_join("_pieces", ","), r"(^|,)0+([0-9])", "$1$2")
    # looks for a fault: a pattern of the whole list would recurse once for each id
    all_ids = ~significant.rlike("[^0-9,]|[0-9]{20}") & F.coalesce(
        F.array_max(F.col("_pieces").try_cast("array<decimal(38,0)>")) <= F.lit(_MAX_ID), F.lit(True))
    parsed = (
        lines.select(*_LINE_KEEP, t.alias("_t"))
        .withColumn("_o", owner_text)
        .withColumn("_pieces", pieces)
        .withColumn("owner", unsigned_int64(F.col("_o")))
        .withColumn("_ids_ok", all_ids)
        .withColumn("friends", F.when(F.col("_ids_ok"), F.col("_pieces").try_cast("array<bigint>")))
    )
    reason = (
        F.when(F.col("line").isNull(), "null")
        .when(F.col("_t") == "", "blank")
        .when(F.col("owner").isNull(), "bad_owner")
        .when(~F.col("_ids_ok"), "bad_friend")
    )
    return computed_once(parsed.withColumn("reason", reason).drop("_t", "_o", "_pieces", "_ids_ok"), ["owner", "friends", "reason"])


def parse_contact_lines(lines: DataFrame) -> DataFrame:
    """String-id lines: add ``owner``, ``friends`` (array<string>) and ``reason``."""
    comma = F.instr(F.col("line"), ",")
    owner_raw = F.when(comma > 0, F.col("line").substr(F.lit(1), comma - 1)).otherwise(F.col("line"))
    list_raw = F.when(comma > 0, F.col("line").substr(comma + 1, F.lit(2**31 - 1))).otherwise(F.lit(""))
    parsed = lines.select(
        *_LINE_KEEP,
        trim_whitespace(owner_raw).alias("owner"),
        F.array_remove(F.split(list_raw, rf"{WHITESPACE_CLASS}+", -1), "").alias("friends"),
    )
    reason = (
        F.when(F.col("line").isNull(), "null")
        .when(F.col("line").rlike(rf"^{WHITESPACE_CLASS}*\z"), "blank")
        .when(F.col("owner") == "", "empty_owner")
    )
    return computed_once(parsed.withColumn("reason", reason), ["owner", "friends", "reason"])


def valid_lists(parsed: DataFrame) -> DataFrame:
    """Valid lines of a parsed adjacency table."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "path", "landed_at", "owner", "friends")


def list_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines of a parsed adjacency table, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
