"""Where the ingest stages get page records: raw captures or captures parsed earlier.

A stage asks two things of its pages, per page kind:

* ``statuses``: per URL, how many captures it has and whether one was good,
  so a requested page that is missing can be told apart from one that failed;
* ``latest``: the parsed picks of the latest good capture of each URL,
  optionally only for the URLs a stage asks for.

``CapturedPages`` answers from the raw page table and parses on demand. How
depends on the kind of page. Listing pages are polled all along, so their
captures are reduced to the latest of each URL before one is parsed; that
combines on the map side. Of all other pages, the captures to parse are chosen
first, by small columns alone: the latest good one of each URL that was asked
for. Only their bodies are then parsed, fetched by page id. That id is unique, so
the bodies spread evenly over the tasks, however the page table's files are cut
and however often one URL was captured. ``ParsedCaptures``
answers from a state of one status row and one parsed record per URL, kept by
the streaming job as captures arrive, so no page body is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.operators.captures import capture_summary, is_good
from ringside.operators.extract import parse_pages

# Kinds whose pages are captured over and over.
POLLED_KINDS = ("event_listing", "fighter_listing")


def slim_captures(pages: DataFrame) -> DataFrame:
    """``url, kind, page_id, fetched_at, status, good`` of raw captures."""
    return pages.select("url", "kind", "page_id", "fetched_at", "status", is_good().alias("good"))


def _only(df: DataFrame, urls: DataFrame | None) -> DataFrame:
    if urls is None:
        return df
    return df.join(urls.select("url").distinct(), "url", "left_semi")


def latest_records(parsed: DataFrame) -> DataFrame:
    """Per URL, the parsed record with the greatest ``(fetched_at, page_id)``."""
    values = [c for c in parsed.columns if c != "url"]
    best = parsed.groupBy("url").agg(F.max_by(F.struct(*values), F.struct("fetched_at", "page_id")).alias("r"))
    return best.select("url", *[F.col(f"r.{c}").alias(c) for c in values])


class CapturedPages:
    """Raw captures (``site_pages`` rows); pages are parsed when records are asked for."""

    def __init__(self, pages: DataFrame):
        self.pages = pages

    def statuses(self, kind: str, urls: DataFrame | None = None) -> DataFrame:
        """``url, n_captures, good`` of each captured URL of ``kind``."""
        captures = slim_captures(self.pages.filter(F.col("kind") == kind))
        return _only(captures.groupBy("url").agg(F.count(F.lit(1)).alias("n_captures"), F.max("good").alias("good")), urls)

    def latest(self, kind: str, picks: tuple, urls: DataFrame | None = None, keep: tuple = ()) -> DataFrame:
        """``url``, ``keep`` (of ``page_id, fetched_at``), the picks and ``parse_error``
        of the latest good capture of each URL of ``kind`` (of ``urls`` if given)."""
        captures = self.pages.filter(F.col("kind") == kind)
        if kind in POLLED_KINDS:
            best = capture_summary(captures).filter(F.col("best").isNotNull())
            bodies = best.select("url", *[F.col(f"best.{c}").alias(c) for c in keep], F.col("best.html").alias("html"))
            return parse_pages(_only(bodies, urls), picks, keep=("url", *keep))
        return parse_pages(self.bodies(captures, urls), picks, keep=("url", *keep))

    @staticmethod
    def bodies(captures: DataFrame, urls: DataFrame | None = None) -> DataFrame:
        """``url, page_id, fetched_at, html`` of the latest good capture of each URL, of ``urls`` if given."""
        good = captures.filter(is_good())
        latest = good.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("latest"))
        chosen = _only(latest, urls).select("url", "latest.page_id", "latest.fetched_at")
        # A shuffle by page id also where one side is small: it is what spreads the bodies.
        return good.select("page_id", "html").join(chosen.hint("shuffle_hash"), "page_id")

    def requested(self, urls: DataFrame, kind: str, picks: tuple) -> DataFrame:
        """What ``lookup`` gives, with the captures judged once and the parsed values never joined.

        Requests without a good capture pass the parser too, without a body.
        """
        captures = self.pages.filter(F.col("kind") == kind)
        good = F.coalesce(is_good(), F.lit(False)).alias("good")
        latest = captures.groupBy("url").agg(F.max(F.struct(good, "fetched_at", "page_id")).alias("latest"))
        asked = urls.join(latest, "url", "left")
        error = F.when(F.col("latest").isNull(), "absent").when(~F.col("latest.good"), "unavailable")
        # Requests without a body get a text of their own for a page id, which spreads them over the tasks.
        key = F.when(F.col("latest.good"), F.col("latest.page_id").cast("string")).otherwise(F.concat(F.lit("no page "), F.coalesce("url", F.lit(""))))
        asked = asked.select(*urls.columns, error.alias("lookup_error"), key.alias("page_id"))
        bodies = captures.filter(is_good()).select(F.col("page_id").cast("string").alias("page_id"), "html")
        # A shuffle also where one side is small: it is what spreads the bodies.
        found = bodies.join(asked.hint("shuffle_hash"), "page_id", "right")
        parsed = parse_pages(found, picks, keep=(*urls.columns, "lookup_error"))
        there = F.col("lookup_error").isNull()
        return parsed.select(*urls.columns, "lookup_error", *[F.when(there, F.col(p.name)).alias(p.name) for p in picks], "parse_error")

    def parsed_captures(self, kind: str, picks: tuple) -> DataFrame:
        """The latest good capture per URL among these pages, parsed, with ``page_id, fetched_at``."""
        return self.latest(kind, picks, keep=("page_id", "fetched_at"))


class ParsedCaptures:
    """Capture state kept by the streaming job: per URL a status and a parsed record.

    ``status`` has ``kind, url, n_captures, good``, one row per URL;
    ``latest`` maps a kind to one row per URL with a good capture: ``url,
    page_id, fetched_at``, the picks and ``parse_error`` of its latest good
    capture. Nothing here reads a page body.
    """

    def __init__(self, status: DataFrame, latest: dict):
        self.status = status
        self.parsed = latest

    def statuses(self, kind: str, urls: DataFrame | None = None) -> DataFrame:
        rows = _only(self.status.filter(F.col("kind") == kind), urls)
        return rows.select("url", "n_captures", "good")

    def latest(self, kind: str, picks: tuple, urls: DataFrame | None = None, keep: tuple = ()) -> DataFrame:
        rows = _only(self.parsed[kind], urls)
        values = [c for c in rows.columns if c not in ("url", "page_id", "fetched_at")]
        return rows.select("url", *keep, *values)


def as_source(pages) -> CapturedPages | ParsedCaptures:
    """A page source from a raw page table, or the source itself."""
    if isinstance(pages, (CapturedPages, ParsedCaptures)):
        return pages
    return CapturedPages(pages)


def lookup_errors(urls: DataFrame, source, kind: str) -> DataFrame:
    """``urls`` (with ``url``) plus ``lookup_error``: 'unavailable' when the page
    was captured but never well, 'absent' when it was never captured."""
    status = as_source(source).statuses(kind, urls.select("url").distinct())
    error = (
        F.when(F.col("good"), F.lit(None).cast("string"))
        .when(F.col("n_captures").isNotNull(), F.lit("unavailable"))
        .otherwise(F.lit("absent"))
    )
    return urls.join(status, "url", "left").withColumn("lookup_error", error).drop("n_captures", "good")


def lookup(urls: DataFrame, source, kind: str, picks: tuple) -> DataFrame:
    """``urls`` plus ``lookup_error`` and the parsed picks of each requested page.

    The picks are NULL where ``lookup_error`` is set.
    """
    source = as_source(source)
    if isinstance(source, CapturedPages) and kind not in POLLED_KINDS:
        return source.requested(urls, kind, picks)
    records = source.latest(kind, picks, urls.select("url").distinct())
    return lookup_errors(urls, source, kind).join(records, "url", "left")
