"""One Arrow stage that parses each page once and returns raw element values.

``parse_pages`` is the only operator that runs Python over page bodies. It
keeps chosen columns, adds one column per ``Pick`` and leaves the HTML behind,
so every later step is a native Spark expression over small structs.

The generic selector jobs of the library (every match, first match, an
attribute, the text) are built on it.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ringside.functions import markup
from ringside.functions.markup import Pick, attr_field

_shipped = False


def _ship_reader_by_value() -> None:
    """Send the reader's code with each task, so executors need no install."""
    global _shipped
    if not _shipped:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(markup)
        _shipped = True


def _element_type(pick: Pick) -> T.StructType:
    fields = []
    if pick.text:
        fields.append(T.StructField("text", T.StringType()))
    for name in pick.attrs:
        fields.append(T.StructField(attr_field(name), T.StringType()))
    for child in pick.children:
        fields.append(T.StructField(child.name, pick_type(child)))
    return T.StructType(fields)


def pick_type(pick: Pick) -> T.DataType:
    element = _element_type(pick)
    return element if pick.first else T.ArrayType(element)


def parse_pages(pages: DataFrame, picks: tuple, keep: tuple = ("url",), html: str = "html") -> DataFrame:
    """Parse the ``html`` column of every row once with the given picks.

    Select the rows to parse before calling: filters and projections do not
    pass through a Python stage. The result holds ``keep``, one column per pick
    and ``parse_error``.
    """
    for p in picks:
        markup.parse_selector(p.selector)
    _ship_reader_by_value()
    keep = tuple(keep)
    source_types = {f.name: f for f in pages.schema.fields}
    fields = [source_types[name] for name in keep]
    fields += [T.StructField(p.name, pick_type(p)) for p in picks]
    fields.append(T.StructField("parse_error", T.StringType()))
    schema = T.StructType(fields)
    arrow_schema = to_arrow_schema(schema)
    body = functools.partial(
        markup.extract_batches, html_column=html, keep=keep, picks=tuple(picks), schema=arrow_schema
    )
    return pages.select(*keep, html).mapInArrow(body, schema)


def matches(pages: DataFrame, selector: str, attrs: tuple = (), text: bool = True, keep=("url",)) -> DataFrame:
    """Every match of ``selector`` per page, as ``(keep..., parse_error, pos, element)`` rows.

    Pages with no match keep one row with ``pos`` and ``element`` NULL.
    """
    parsed = parse_pages(pages, (Pick("found", selector, text=text, attrs=tuple(attrs)),), keep=keep)
    return parsed.select(*keep, "parse_error", F.posexplode_outer("found").alias("pos", "element"))


def unreadable() -> Column:
    """The error of a page that the reader could not handle, which says nothing about its matches."""
    return F.when(F.col("parse_error").isNotNull(), "unreadable page")


def extract_all(pages: DataFrame, selector: str) -> DataFrame:
    """``url, pos, text, error``: every match in document order; no match is an error."""
    found = matches(pages, selector)
    return found.select(
        "url",
        F.col("pos").cast("bigint").alias("pos"),
        F.col("element.text").alias("text"),
        F.coalesce(unreadable(), F.when(F.col("pos").isNull(), "no match")).alias("error"),
    )


def extract_first(pages: DataFrame, selector: str) -> DataFrame:
    """``url, text, error``: text under the first match, untrimmed; none is an error."""
    parsed = parse_pages(pages, (Pick("first", selector, first=True),))
    return parsed.select(
        "url",
        F.col("first.text").alias("text"),
        F.coalesce(unreadable(), F.when(F.col("first").isNull(), "no match")).alias("error"),
    )


def extract_attribute(pages: DataFrame, selector: str, attribute: str) -> DataFrame:
    """``url, pos, value, error`` per match; a match without the attribute is an error.

    Pages without a match add no rows.
    """
    parsed = parse_pages(pages, (Pick("found", selector, text=False, attrs=(attribute,)),))
    value = F.col("element").getField(attr_field(attribute))
    return parsed.select("url", F.posexplode("found").alias("pos", "element")).select(
        "url",
        F.col("pos").cast("bigint").alias("pos"),
        value.alias("value"),
        F.when(value.isNull(), F.lit("no attribute")).alias("error"),
    )


def extract_text(pages: DataFrame, selector: str) -> DataFrame:
    """``url, text, error``: the first match's text; '' is an error, white space is not."""
    parsed = parse_pages(pages, (Pick("first", selector, first=True),))
    raw = F.col("first.text")
    error = F.coalesce(unreadable(), F.when(F.col("first").isNull(), "no match").when(raw == "", "empty"))
    return parsed.select("url", F.when(error.isNull(), raw).alias("text"), error.alias("error"))


def nonempty_text(element: Column) -> Column:
    """The text of a matched element, NULL when the match is missing or its text is ''."""
    text = element.getField("text")
    return F.when(text != "", text)
