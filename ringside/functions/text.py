"""Text functions of the crawl, as native Spark Column expressions.

All of them run inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's ``str.split()`` treats as white space: the
# controls \t \n \v \f \r and \x1c-\x1f, U+0085, and the Unicode separators
# (Zs, Zl, Zp), among them U+00A0 and U+3000. U+200B is not white space.
WHITESPACE_RUN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """Normalise extracted text, step by step as the crawl does.

    NULL or '' gives ''; runs of white space become one space and the ends are
    trimmed; every '(' and ')' is deleted with no trim after; then leading and
    trailing '"' are stripped, then leading and trailing "'".
    """
    collapsed = F.trim(F.regexp_replace(F.coalesce(_col(text), F.lit("")), WHITESPACE_RUN, " "))
    no_parens = F.translate(collapsed, "()", "")
    return F.btrim(F.btrim(no_parens, F.lit('"')), F.lit("'"))


def id_from_url(url) -> Column:
    """The text after the last '/', trailing slashes ignored; NULL for NULL or ''.

    Query and fragment stay part of the id; a URL of only slashes gives ''.
    """
    u = _col(url)
    return F.when(u.isNotNull() & (u != ""), F.substring_index(F.rtrim(u, F.lit("/")), "/", -1))


def strip_label(text, label) -> Column:
    """Remove every literal occurrence of ``label`` from ``text``, then clean it."""
    lab = F.lit(label) if isinstance(label, str) else label
    return clean_text(F.replace(F.coalesce(_col(text), F.lit("")), lab, F.lit("")))


def label_to_key(label) -> Column:
    """Profile label to attribute key: colons removed, cleaned, lower-cased."""
    return F.lower(clean_text(F.replace(_col(label), F.lit(":"), F.lit(""))))


def recode_method(method) -> Column:
    """The site's method 'Other' (exactly) is a draw; other values pass unchanged."""
    m = _col(method)
    return F.when(m == "Other", F.lit("DRAW")).otherwise(m)


def split_record(record) -> Column:
    """Career record text to ``struct<win, loss, draw, no_contest, error>``.

    ``Record: W-L-D`` or ``Record: W-L-D (n NC)``: every 'Record:' is removed
    and the text cleaned (so parentheses go), then split on '-'. Anything but
    three parts is 'bad record'. The third part splits at its first space into
    draw and no-contests (' NC' removed, cleaned); without a space no-contests
    are '0'. Digits are not checked. A NULL record is 'bad record'.
    """
    r = _col(record)
    cleaned = clean_text(F.replace(r, F.lit("Record:"), F.lit("")))
    parts = F.split(cleaned, "-")
    third = F.get(parts, F.lit(2))
    halves = F.split(third, " ", 2)
    two = F.size(halves) == 2
    ok = r.isNotNull() & (F.size(parts) == 3)
    nc = clean_text(F.replace(F.get(halves, F.lit(1)), F.lit(" NC"), F.lit("")))
    return F.struct(
        F.when(ok, F.get(parts, F.lit(0))).alias("win"),
        F.when(ok, F.get(parts, F.lit(1))).alias("loss"),
        F.when(ok, F.when(two, F.get(halves, F.lit(0))).otherwise(third)).alias("draw"),
        F.when(ok, F.when(two, nc).otherwise(F.lit("0"))).alias("no_contest"),
        F.when(~ok, F.lit("bad record")).alias("error"),
    )


def merge_attributes(left, right, protected=("id",)) -> Column:
    """Union of two string maps; the right side wins a clash except on ``protected`` keys."""
    lm, rm = _col(left), _col(right)
    keep = F.array(*[F.lit(k) for k in protected])
    right_part = F.map_filter(
        F.coalesce(rm, F.create_map().cast("map<string,string>")),
        lambda k, v: ~F.array_contains(keep, k) | ~F.map_contains_key(F.coalesce(lm, F.create_map().cast("map<string,string>")), k),
    )
    left_part = F.map_filter(
        F.coalesce(lm, F.create_map().cast("map<string,string>")),
        lambda k, v: F.array_contains(keep, k) | ~F.map_contains_key(right_part, k),
    )
    return F.map_concat(left_part, right_part)



# ----------------------------------------------------------- typed values
# Stored profile values are text as the site shows them; '--' marks a missing
# value. Each reader returns NULL for '--' and for anything it cannot read.


def whole_number(text) -> Column:
    """A count such as '12' as a bigint."""
    return F.trim(_col(text)).try_cast("bigint")


def decimal_number(text) -> Column:
    """A rate such as '3.45' (or '3.0') as a double."""
    return F.trim(_col(text)).try_cast("double")


def leading_number(text, pattern: str) -> Column:
    """The first group of ``pattern`` matched against the trimmed text, as a bigint."""
    return F.regexp_extract(F.trim(_col(text)), pattern, 1).try_cast("bigint")


def height_inches(text) -> Column:
    """A height such as "5' 11" (the inch mark is lost when cleaned) in inches."""
    trimmed = F.trim(_col(text))
    feet = F.regexp_extract(trimmed, r"^(\d+)' *(\d+)\"?$", 1).try_cast("bigint")
    inches = F.regexp_extract(trimmed, r"^(\d+)' *(\d+)\"?$", 2).try_cast("bigint")
    return feet * 12 + inches


def month_day_year(text) -> Column:
    """A date written 'Jan 08, 1990' or 'January 08, 1990'."""
    trimmed = F.trim(_col(text))
    return F.coalesce(F.try_to_date(trimmed, "MMM dd, yyyy"), F.try_to_date(trimmed, "MMMM dd, yyyy"))
