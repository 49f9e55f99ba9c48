"""Scalar column expressions.

All of these are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by ``strip``: the Unicode White_Space class plus the four ASCII
# information separators (U+001C..U+001F), which Python's str.strip also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"

# Bulletin dates that are not ISO look like '5 March 2020'.
_MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, newlines, Unicode spaces).

    ``trim`` only removes the ASCII space character, so a regular expression is used.
    """
    return F.regexp_replace(_c(col), _STRIP_RE, "")


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, and nothing else."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def fold_name(col: Column | str) -> Column:
    """A name for comparison: lower case, no outer white space, one space for each inner run of it."""
    return F.trim(F.regexp_replace(F.lower(_c(col)), r"(?U)\s+", " "))


def clean_name(col: Column | str) -> Column:
    """Collapse runs of spaces to one space, then delete newlines; no strip."""
    return F.regexp_replace(F.regexp_replace(_c(col), " {2,}", " "), "\n", "")


def sanitize_rank(col: Column | str) -> Column:
    """Title-case every run of letters and drop spaces: 'no rank' -> 'NoRank'.

    Each maximal run of letters gets an upper-case first letter and lower-case rest, so
    'sub-species' becomes 'Sub-Species' (plain ``initcap`` would give 'Sub-species').
    """
    c = _c(col)
    parts = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    titled = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substr(p, F.lit(1), F.lit(1))), F.lower(F.substr(p, F.lit(2)))),
        ).otherwise(p),
    )
    return F.regexp_replace(F.array_join(titled, ""), " ", "")


def is_blank(col: Column | str) -> Column:
    """True when the text is null or empty."""
    c = _c(col)
    return c.isNull() | (c == "")


def parse_count(col: Column | str) -> Column:
    """Integer text -> bigint; null or empty -> 0; any other text -> null."""
    c = _c(col)
    return F.when(is_blank(c), F.lit(0).cast("bigint")).when(
        c.rlike(r"^[0-9]+\z"), c.try_cast("bigint")
    )


def parse_iso_date(col: Column | str) -> Column:
    """'YYYY-MM-DD' -> date; null, blank or anything else -> null."""
    c = _c(col)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def parse_bulletin_date(col: Column | str) -> Column:
    """Bulletin report date: 'YYYY-MM-DD' or 'D Month YYYY' (English month, any case)."""
    c = _c(col)
    m = F.regexp_extract(c, r"^\s*([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})\s*$", 2)
    month_no = F.array_position(F.array(*[F.lit(x) for x in _MONTHS]), F.lower(m))
    day = F.regexp_extract(c, r"^\s*([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})\s*$", 1)
    year = F.regexp_extract(c, r"^\s*([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})\s*$", 3)
    iso_text = F.concat_ws("-", year, F.lpad(month_no.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    long_form = F.when(month_no > 0, F.try_to_date(iso_text, "yyyy-MM-dd"))
    return F.coalesce(parse_iso_date(c), long_form)


def parse_thousands(col: Column | str) -> Column:
    """'1,234' or '1234' -> 1234; 'NA', blank or other text -> null."""
    c = F.regexp_replace(_c(col), ",", "")
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def na_to_null(col: Column | str) -> Column:
    """Null when the text is 'NA' or empty, otherwise the text unchanged."""
    c = _c(col)
    return F.when(~(c.isin("NA", "") | c.isNull()), c)


def vertex_id(label: str | Column, key: Column | str) -> Column:
    """Deterministic vertex id '<Label>:<key>'."""
    lab = F.lit(label) if isinstance(label, str) else label
    return F.concat(lab, F.lit(":"), _c(key))
