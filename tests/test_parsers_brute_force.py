"""Spark parsers against plain-Python statements of the same rules, on generated dirty lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.sources.adjacency import parse_contact_lines, parse_friend_lines
from quarry.sources.people import parse_person_lines
from quarry.sources.quotes import parse_quote_lines
from tests.helpers import line_table

WS = " \t\n\x0b\f\r"
INT32 = (-(2**31), 2**31 - 1)
INT64_MAX = 2**63 - 1

# generated lines are invented: pieces of digits, signs, separators and odd characters
ALPHABET = st.sampled_from(list("0123456789+-,.;:eE aA\t\r\n") + ["é", "٣", " ", "N", "a", "x"])
LINE = st.one_of(st.none(), st.text(ALPHABET, max_size=24))
LINES = st.lists(LINE, min_size=50, max_size=120)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def person_reason(line):
    if line is None:
        return "null"
    p = _strip_cr(line).split(",")
    if len(p) < 3:
        return "too_few_fields"
    if not re.fullmatch(r"[+-]?[0-9]+", p[1], flags=re.ASCII) or not INT32[0] <= int(p[1]) <= INT32[1]:
        return "bad_age"
    if p[2] == "":
        return "empty_sex"
    return None


def quote_reason(line):
    if line is None:
        return "null"
    p = _strip_cr(line).split(",")
    if len(p) < 3:
        return "too_few_fields"
    if p[0] == "":
        return "empty_company"
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", p[1]):
        return "bad_date"
    import datetime

    try:
        datetime.date(int(p[1][:4]), int(p[1][5:7]), int(p[1][8:]))
    except ValueError:
        return "bad_date"
    price = p[2].strip("".join(chr(c) for c in range(0x21)))
    if not (re.fullmatch(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?", price) or price == "NaN"):
        return "bad_price"
    return None


def _is_id(s):
    return re.fullmatch(r"[0-9]+", s, flags=re.ASCII) is not None and int(s) <= INT64_MAX


def friend_parse(line):
    if line is None:
        return "null", None, None
    t = line.strip(WS)
    if t == "":
        return "blank", None, None
    m = re.match(r"[^ \t\n\x0b\f\r]*", t)
    owner, rest = m.group(0), t[m.end():]
    if not _is_id(owner):
        return "bad_owner", None, None
    pieces = [x.strip(WS) for x in rest.split(",")]
    pieces = [x for x in pieces if x != ""]
    if not all(_is_id(x) for x in pieces):
        return "bad_friend", None, None
    return None, int(owner), [int(x) for x in pieces]


def contact_parse(line):
    if line is None:
        return "null", None, None
    if line.strip(WS) == "" and all(c in WS for c in line):
        return "blank", None, None
    owner, _, rest = line.partition(",")
    owner = owner.strip(WS)
    if owner == "":
        return "empty_owner", None, None
    return None, owner, [x for x in re.split(r"[ \t\n\x0b\f\r]+", rest) if x != ""]


@SETTINGS
@given(LINES)
def test_person_rules(spark, lines):
    got = {r.line_id: r.reason for r in parse_person_lines(line_table(spark, lines)).collect()}
    assert got == {i + 1: person_reason(s) for i, s in enumerate(lines)}


@SETTINGS
@given(st.lists(st.one_of(LINE, st.builds(lambda a, d, p: f"{a},{d},{p}", st.text(ALPHABET, max_size=4),
                                          st.sampled_from(["2013-02-28", "2013-02-30", "2013-2-3", "2024-02-29", "x"]),
                                          st.text(ALPHABET, max_size=8))), min_size=50, max_size=120))
def test_quote_rules(spark, lines):
    got = {r.line_id: r.reason for r in parse_quote_lines(line_table(spark, lines)).collect()}
    assert got == {i + 1: quote_reason(s) for i, s in enumerate(lines)}


@SETTINGS
@given(LINES)
def test_friend_rules(spark, lines):
    rows = parse_friend_lines(line_table(spark, lines)).collect()
    got = {r.line_id: (r.reason, r.owner if r.reason is None else None, list(r.friends) if r.reason is None else None)
           for r in rows}
    assert got == {i + 1: friend_parse(s) for i, s in enumerate(lines)}


@SETTINGS
@given(LINES)
def test_contact_rules(spark, lines):
    rows = parse_contact_lines(line_table(spark, lines)).collect()
    got = {r.line_id: (r.reason, r.owner if r.reason is None else None, list(r.friends) if r.reason is None else None)
           for r in rows}
    assert got == {i + 1: contact_parse(s) for i, s in enumerate(lines)}
