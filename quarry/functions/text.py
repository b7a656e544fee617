"""Text handling shared by every line format.

White space throughout the library means exactly the six ASCII characters space, tab,
line feed, vertical tab, form feed and carriage return (Java's ``\\s``). No-break space
(U+00A0) and ideographic space (U+3000) are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters as a Java regex character class.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_final_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of the text, if there is one."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing runs of the six white-space characters."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020 (Java ``String.trim``)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order, as an array of strings.

    Splitting on white-space runs leaves an empty piece only at a leading or trailing
    run (or for empty text); removing empty pieces gives exactly the runs in between.
    """
    return F.array_remove(F.split(_col(c), rf"{WHITESPACE_CLASS}+", -1), "")


def physical_lines(c: Column | str) -> Column:
    """Cut a cell at every line feed.

    A carriage return directly before a line feed, or at the very end of the cell,
    belongs to the break and is dropped. Empty pieces are kept, so a cell without a
    line feed gives one piece and an empty cell gives one empty piece.
    """
    return F.split(drop_final_cr(c), r"\r?\n", -1)
