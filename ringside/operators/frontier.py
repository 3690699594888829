"""Which listing pages and ids a crawl visits, and which ids it already holds.

The crawl reads listing pages in page order until an empty one and, on each
page, skips or stops at ids that are already stored. Here those loops become
set operations: page frontiers are generated ranges, known ids are joins to
the distinct stored keys, and "stop at the first known" or "stop at the first
empty page" are per-list minimums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.operators.captures import is_good

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def listing_prefixes(page_kinds: DataFrame) -> DataFrame:
    """``kind, prefix``: each listing URL template up to its page number.

    Templates carry ``{letter}`` and ``{page}``; the page number comes last.
    """
    listing = page_kinds.filter(F.col("path").contains("{page}"))
    before_page = F.substring_index(F.col("path"), "{page}", 1)
    return listing.select("kind", F.concat("base_url", before_page).alias("prefix"))


# Page numbers are listed and ranked within blocks of this many consecutive numbers.
PAGE_BLOCK = 4096


def _numbered(captures: DataFrame) -> DataFrame:
    """Captures of listing pages (``prefix, url, good``) with ``n``, the number after the prefix; others are left out."""
    rest = F.substring(F.col("url"), F.length("prefix") + 1, F.length("url"))
    own = captures.filter(F.col("url").startswith(F.col("prefix")) & rest.rlike("^[0-9]+$"))
    return own.withColumn("n", rest.try_cast("bigint"))


def _pages_up_to(listings: DataFrame, numbered: DataFrame) -> DataFrame:
    """``page, url, captured`` for the pages 1 to ``m`` of each row of ``listings`` (``prefix, m``).

    Blocks of page numbers come first and are spread over the tasks; each task
    then lists the numbers of its blocks. So a listing of any length, or a
    single URL with a huge page number, never forms one long array.
    """
    last = lambda n: F.floor((n - 1) / F.lit(PAGE_BLOCK)).cast("bigint")
    blocks = listings.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last(F.col("m")))).alias("_block"))
    parts = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Another spelling of a page's number, such as 007, is another URL.
    canonical = numbered.filter(F.col("good") & (F.col("url") == F.concat("prefix", F.col("n").cast("string"))))
    stored = canonical.groupBy("prefix", last(F.col("n")).alias("_block")).agg(F.collect_set("n").alias("_stored"))
    spread = blocks.repartition(parts, "prefix", "_block").join(stored, ["prefix", "_block"], "left")
    first = F.col("_block") * PAGE_BLOCK + 1
    every = F.sequence(first, F.least(first + PAGE_BLOCK - 1, F.col("m")))
    own = F.coalesce("_stored", F.array().cast("array<bigint>"))
    marked = lambda numbers, captured: F.transform(numbers, lambda n: F.struct(n.alias("page"), F.lit(captured).alias("captured")))
    listed = spread.withColumn("_p", F.explode(F.concat(marked(F.array_intersect(every, own), True), marked(F.array_except(every, own), False))))
    scope = [c for c in listings.columns if c not in ("m", "prefix")]
    return listed.select(*scope, "_p.page", F.concat("prefix", F.col("_p.page").cast("string")).alias("url"), "_p.captured")


def event_page_frontier(pages: DataFrame, page_kinds: DataFrame) -> DataFrame:
    """``page, url, captured`` for pages 1 up to the highest captured event-listing page."""
    prefix = listing_prefixes(page_kinds).filter(F.col("kind") == "event_listing")
    captures = pages.filter(F.col("kind") == "event_listing").select("kind", "url", is_good().alias("good"))
    numbered = _numbered(captures.join(F.broadcast(prefix), "kind"))
    return _pages_up_to(numbered.groupBy("prefix").agg(F.max("n").alias("m")).filter("m > 0"), numbered)


def fighter_page_frontier(pages: DataFrame, page_kinds: DataFrame) -> DataFrame:
    """``letter, page, url, captured`` for every letter a-z, pages 1 up to its highest captured page."""
    kinds = page_kinds.filter(F.col("kind") == "fighter_listing").select("base_url", "path")
    letters = F.explode(F.array(*[F.lit(c) for c in LETTERS])).alias("letter")
    templates = kinds.select("base_url", "path", letters).select(
        "letter",
        F.concat("base_url", F.replace(F.substring_index("path", "{page}", 1), F.lit("{letter}"), "letter")).alias("prefix"),
    )
    captures = pages.filter(F.col("kind") == "fighter_listing").select(
        "url", is_good().alias("good"), F.regexp_extract("url", r"[?&]char=([^&#]*)", 1).alias("letter")
    )
    numbered = _numbered(captures.join(F.broadcast(templates), "letter"))
    top = numbered.groupBy("letter").agg(F.max("n").alias("m"))
    sized = templates.join(top, "letter", "left").withColumn("m", F.greatest(F.coalesce("m", F.lit(1)), F.lit(1)).cast("bigint"))
    return _pages_up_to(sized, numbered)


def stored_keys(stored: DataFrame, key: str = "id") -> DataFrame:
    """Distinct stored keys; a table without the key column is an error."""
    if key not in stored.columns:
        raise ValueError(f"stored table has no {key!r} column")
    return stored.select(F.col(key).alias("_known_id")).distinct()


def mark_known(candidates: DataFrame, stored: DataFrame, update: bool = False, key: str = "id") -> DataFrame:
    """Add ``known``: the candidate's id is stored. In update mode nothing counts as stored."""
    keys = stored_keys(stored, key)
    if update:
        return candidates.withColumn("known", F.lit(False))
    flagged = candidates.join(keys, candidates[key] == keys["_known_id"], "left")
    return flagged.withColumn("known", F.col("_known_id").isNotNull()).drop("_known_id")


def skip_known(candidates: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Candidates whose id is not stored, wherever they stand on their page."""
    keys = stored_keys(stored, key)
    return candidates.join(keys, candidates[key] == keys["_known_id"], "left_anti")


def take_until(candidates: DataFrame, stop: Column, scope: list) -> DataFrame:
    """Per list (``scope``), the candidates before the first one that meets ``stop``, in ``pos`` order.

    ``stop`` is any condition on the candidates' columns; where it is NULL it is
    not met. A list is one listing page, so it stays small whatever the table size.
    """
    first = F.min(F.when(stop, F.col("pos"))).over(Window.partitionBy(*scope))
    kept = candidates.withColumn("_stop", first)
    return kept.filter(F.col("_stop").isNull() | (F.col("pos") < F.col("_stop"))).drop("_stop")


def take_until_known(candidates: DataFrame, stored: DataFrame, scope: list, key: str = "id") -> DataFrame:
    """Per list (``scope``), the candidates before the first stored id in ``pos`` order."""
    return take_until(mark_known(candidates, stored, key=key), F.col("known"), scope).drop("known")


def page_rank(listing: DataFrame) -> DataFrame:
    """Add ``_rank``, the 0-based position of each page number among its listing's, and ``_block``.

    Two URLs of one page number share a rank.

    Pages are grouped into blocks of ``PAGE_BLOCK`` consecutive page numbers:
    a window numbers the pages of one block (at most ``PAGE_BLOCK`` rows), and
    each block is offset by the page count of the listing's earlier blocks
    (one small row per block). The blocks follow the page numbers, not how
    the rows happen to be split, so every evaluation gives the same ranks and
    nothing needs to be saved first.
    """
    blocked = listing.withColumn("_block", F.floor(F.col("page") / F.lit(PAGE_BLOCK)).cast("bigint"))
    counts = blocked.groupBy("listing", "_block").agg(F.count_distinct("page").alias("_n"))
    earlier = Window.partitionBy("listing").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("listing", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local = F.dense_rank().over(Window.partitionBy("listing", "_block").orderBy("page")) - 1
    ranked = blocked.withColumn("_local", local).join(offsets, ["listing", "_block"])
    return ranked.withColumn("_rank", (F.col("_off") + F.col("_local")).cast("bigint")).drop("_local", "_off")


def stop_at_empty_page(listing: DataFrame) -> DataFrame:
    """Listing pages before the first empty page of each run of consecutive pages.

    Input rows are pages with at least ``listing, page, n_ids, failed``; other
    columns pass through. A failed page does not end a run. A run is found as
    ``page - rank`` (constant along consecutive pages, see ``page_rank``) and
    its first empty page is a map-side combined minimum. The stop is joined
    back per (run, block), so no join key carries more than one block of a
    long run.
    """
    runs = page_rank(listing).withColumn("_run", F.col("page") - F.col("_rank"))
    empty = F.when((F.col("n_ids") == 0) & ~F.col("failed"), F.col("page"))
    stops = runs.groupBy("listing", "_run").agg(F.min(empty).alias("_stop"))
    per_block = runs.select("listing", "_run", "_block").distinct().join(stops, ["listing", "_run"])
    kept = runs.join(per_block, ["listing", "_run", "_block"]).filter(
        F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))
    )
    return kept.drop("_rank", "_run", "_stop", "_block")
