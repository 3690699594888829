"""Reducing repeated captures of a page to the one to use, and finding gaps.

A URL can be captured many times. The capture to use is the latest good one:
status 200 with a non-empty body, greatest ``fetched_at``, ties broken by the
greater ``page_id``. ``landed_at`` never matters, so a capture that lands late
cannot replace a newer one.

The reduction is a ``groupBy(url)`` whose partial aggregation runs before the
shuffle, so a URL polled very often (one listing page can hold a large share
of all rows) is collapsed on the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions.text import id_from_url


def is_good(status="status", html="html") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    h = F.col(html) if isinstance(html, str) else html
    return (s == 200) & h.isNotNull() & (h != "")


def capture_summary(pages: DataFrame, kinds=None) -> DataFrame:
    """Per URL: ``url, n_captures`` and ``best``, the latest good capture (NULL if none)."""
    if kinds is not None:
        pages = pages.filter(F.col("kind").isin(list(kinds)))
    order = F.when(is_good(), F.struct("fetched_at", "page_id"))
    best = F.max_by(F.struct("kind", "page_id", "fetched_at", "html"), order)
    return pages.groupBy("url").agg(F.count(F.lit(1)).alias("n_captures"), best.alias("best"))


def latest_capture(pages: DataFrame, kinds=None) -> DataFrame:
    """One row per URL with a good capture: ``url, kind, page_id, fetched_at, html, n_captures``.

    ``kinds`` limits the pages read; the filter reaches the Parquet scan.
    """
    return capture_summary(pages, kinds).filter(F.col("best").isNotNull()).select(
        "url", "best.kind", "best.page_id", "best.fetched_at", "best.html", "n_captures"
    )


def capture_failures(pages: DataFrame) -> DataFrame:
    """URLs without any good capture: ``url, kind, attempts, last_status, last_fetched_at``."""
    last = F.max_by(F.struct("status", "fetched_at", "kind"), F.struct("fetched_at", "page_id"))
    reduced = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(is_good().cast("int")).alias("any_good"),
        last.alias("last"),
    )
    return reduced.filter(F.col("any_good") == 0).select(
        "url",
        F.col("last.kind").alias("kind"),
        "attempts",
        F.col("last.status").alias("last_status"),
        F.col("last.fetched_at").alias("last_fetched_at"),
    )


def page_lookup(requests: DataFrame, pages: DataFrame, kinds=None) -> DataFrame:
    """Resolve requested URLs to their page: ``url, page_id, html, error``.

    ``error`` is 'unavailable' when the URL was captured but never well, and
    'absent' when it was never captured; ``page_id`` and ``html`` are then NULL.
    """
    summary = capture_summary(pages, kinds)
    wanted = requests.select("url").distinct()
    joined = wanted.join(summary, "url", "left")
    error = (
        F.when(F.col("best").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("n_captures").isNotNull(), F.lit("unavailable"))
        .otherwise(F.lit("absent"))
    )
    return joined.select("url", F.col("best.page_id").alias("page_id"), F.col("best.html").alias("html"), error.alias("error"))


def url_ids(pages: DataFrame) -> DataFrame:
    """``url, id, error`` for each distinct URL; NULL or '' is the error 'no url'."""
    urls = pages.select("url").distinct()
    bad = F.col("url").isNull() | (F.col("url") == "")
    return urls.select(
        "url", id_from_url("url").alias("id"), F.when(bad, F.lit("no url")).alias("error")
    )
