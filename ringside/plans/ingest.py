"""Turning captured pages into new rows of the four stored tables.

Each stage follows the crawl's steps as set operations:

1. list candidates from the listing pages the crawl would visit (pages before
   the first empty one of each run);
2. drop ids already stored (or stop at the first stored id on each page);
3. build each candidate's page URL and look up its latest good capture;
4. parse only those pages, validate them, and split the result into new rows
   and rejects with a reason.

Known ids are removed before any page is parsed, because no filter passes
through the Python parsing stage by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.operators import entities as E
from ringside.operators.pages import as_source, lookup, lookup_errors
from ringside.sources.tables import fresh_folder
from ringside.operators.frontier import LETTERS, skip_known, stop_at_empty_page, take_until_known


@dataclass
class StageResult:
    """The checked candidates of one stage and what is read from them.

    ``checked`` holds one row per candidate id with its extracted fields and
    ``reason``, NULL when the candidate loads. ``rows``, ``rejects`` and, for
    fighters, ``edges`` are all read from it, so save it once with ``saved``
    before writing more than one of them: the pages are then parsed once.
    ``slots`` are the card places of fight candidates (``id, event, weight``).
    """

    checked: DataFrame
    kind: str
    slots: DataFrame | None = None

    def saved(self, save) -> "StageResult":
        return StageResult(save(self.checked), self.kind, self.slots)

    @property
    def good(self) -> DataFrame:
        return self.checked.filter(F.col("reason").isNull())

    @property
    def rows(self) -> DataFrame:
        if self.kind == E.EVENT:
            return self.good.select(*E.EVENT_COLUMNS)
        if self.kind == E.FIGHT:
            details = self.good.select(*[c for c in E.FIGHT_COLUMNS if c not in ("event", "weight")])
            return self.slots.join(details, "id").select(*E.FIGHT_COLUMNS)
        return self.good.select(*E.FIGHTER_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        return self.checked.filter(F.col("reason").isNotNull()).select("id", "reason")

    @property
    def edges(self) -> DataFrame | None:
        if self.kind != E.FIGHTER:
            return None
        return E.fighter_history_from(self.good).select(*E.EDGE_COLUMNS)


def entity_urls(ids: DataFrame, page_kinds: DataFrame, kind: str, id_col: str = "id") -> DataFrame:
    """``ids`` plus ``url``, the page URL built from the kind's path template."""
    template = page_kinds.filter(F.col("kind") == kind).select("kind", "base_url", "path")
    joined = ids.withColumn("_kind", F.lit(kind)).join(F.broadcast(template), F.col("_kind") == F.col("kind"))
    url = F.concat("base_url", F.replace(F.col("path"), F.lit("{id}"), F.col(id_col)))
    return joined.select(*ids.columns, url.alias("url"))


def entity_url_table(ids_by_kind: DataFrame, page_kinds: DataFrame) -> DataFrame:
    """``kind, id, url`` for rows of ``kind, id``, joined to the templates on kind."""
    templates = page_kinds.select("kind", "base_url", "path")
    joined = ids_by_kind.join(F.broadcast(templates), "kind")
    return joined.select("kind", "id", F.concat("base_url", F.replace("path", F.lit("{id}"), "id")).alias("url"))


# ----------------------------------------------------------- listing pages


def event_listing_rows(pages: DataFrame) -> DataFrame:
    """Event-listing pages as ``listing, page, url, ids, error, n_ids, failed``."""
    listed = E.event_listing_pages(pages).filter(F.col("page").isNotNull())
    return listed.select(
        F.lit("events").alias("listing"), "page", "url", "ids", "error",
        F.size("ids").cast("bigint").alias("n_ids"), F.col("error").isNotNull().alias("failed"),
    )


def fighter_listing_rows(pages: DataFrame) -> DataFrame:
    """Fighter-listing pages as ``listing, letter, page, url, ids, error, n_ids, failed``."""
    listed = E.fighter_listing_pages(pages).filter(F.col("page").isNotNull())
    return listed.select(
        F.col("letter").alias("listing"), "letter", "page", "url", "ids", "error",
        F.size("ids").cast("bigint").alias("n_ids"), F.col("error").isNotNull().alias("failed"),
    )


def visited(listing_rows: DataFrame) -> DataFrame:
    """Listing pages the crawl visits: before the first empty page of each run.

    The parsed listing pages are read several times to find the runs, so they
    are written once to a new folder under the work root and read back; the
    pages are then parsed once.
    """
    spark = listing_rows.sparkSession
    path = fresh_folder(spark, "listing-pages")
    listing_rows.write.parquet(path)
    return stop_at_empty_page(spark.read.parquet(path))


def listed_ids(kept: DataFrame, *scope) -> DataFrame:
    """``scope..., pos, id`` for every id on the kept pages, in page order."""
    return kept.select(*scope, F.posexplode("ids").alias("pos", "id")).withColumn("pos", F.col("pos").cast("bigint"))


def candidates(listed: DataFrame, stored: DataFrame, known: str, scope: list) -> DataFrame:
    """Listed ids to load. ``known``: 'skip' drops stored ids anywhere, 'stop'
    keeps each list only up to its first stored id, 'replace' and 'append'
    keep every id."""
    if known == "skip":
        return skip_known(listed, stored)
    if known == "stop":
        return take_until_known(listed, stored, scope)
    if known in ("replace", "append"):
        return listed
    raise ValueError(f"unknown known-id mode {known!r}")


# ------------------------------------------------------------ page fetching


def fetch(ids: DataFrame, pages, page_kinds: DataFrame, kind: str) -> DataFrame:
    """``id, url, lookup_error`` and the parsed picks of each distinct requested id of one kind.

    ``pages`` is the page table or a page source. ``lookup_error`` is
    'unavailable' when the page was captured but never well, 'absent' when
    it was never captured. Only the requested pages are parsed.
    """
    urls = entity_urls(ids.select("id").distinct(), page_kinds, kind)
    return lookup(urls, pages, kind, E.PICKS_OF[kind])


def fetch_status(ids: DataFrame, pages, page_kinds: DataFrame, kind: str) -> DataFrame:
    """``id, url, lookup_error`` without parsing, for records parsed earlier."""
    urls = entity_urls(ids.select("id").distinct(), page_kinds, kind)
    return lookup_errors(urls, pages, kind)


def _with_reason(records: DataFrame) -> DataFrame:
    return records.withColumn("reason", F.coalesce("lookup_error", "error"))


def _checked(fetched: DataFrame, records: DataFrame) -> DataFrame:
    """Fetched ids joined to records parsed earlier, with ``reason`` the first failure."""
    joined = fetched.select("id", "url", "lookup_error").join(records.drop("id"), "url", "left")
    return _with_reason(joined)


# ------------------------------------------------------------------ events


def event_records(pages) -> DataFrame:
    """Details and card of the latest good capture of every event page, each parsed once."""
    return E.event_records_from(E.parse_event_pages(pages))


def new_events(pages, card_store, page_kinds, known: str = "skip", event_recs: DataFrame | None = None, listings: DataFrame | None = None, wanted: DataFrame | None = None) -> StageResult:
    """Events listed on visited pages that are not stored yet and whose page passes.

    A page passes when title, date and location are present and its card is
    not empty. A repeated listing entry gives one row. ``event_recs``, records
    of already parsed event pages, saves parsing the candidates again, and
    ``listings``, the visited listing pages, parsing those. ``wanted``, if given,
    holds the ids to load instead.
    """
    pages = as_source(pages)
    if wanted is None:
        listed = listed_ids(visited(event_listing_rows(pages)) if listings is None else listings, "url")
        wanted = candidates(listed, card_store, known, ["url"])
    if event_recs is None:
        fetched = fetch(wanted, pages, page_kinds, E.EVENT)
        checked = _with_reason(E.event_records_from(fetched, keep=("lookup_error",)))
    else:
        checked = _checked(fetch_status(wanted, pages, page_kinds, E.EVENT), event_recs)
    return StageResult(checked, E.EVENT)


# ------------------------------------------------------------------ fights


def card_table(records: DataFrame) -> DataFrame:
    """``event, pos, fight, weight`` of every event record whose card passes."""
    ok = records.filter(F.col("card_error").isNull())
    return ok.select(F.col("id").alias("event"), F.posexplode("card").alias("pos", "e")).select(
        "event", F.col("pos").cast("bigint").alias("pos"), "e.fight", "e.weight"
    )


def fight_records(pages) -> DataFrame:
    """``url, id, title, method, red_id, blue_id, round, time, error`` of every latest fight page."""
    return E.fight_details_from(E.parse_fight_pages(pages), keep=("url",))


def new_fights(pages, fight_store, page_kinds, event_recs: DataFrame, known: str = "skip") -> StageResult:
    """Fights on the cards of all passing event pages that are not stored yet.

    Cards of stored events are read too, so a fight missed earlier is picked
    up. Each row carries its event and the weight class at its first place on
    that card; a fight on two cards gives one row per card.
    """
    entries = card_table(event_recs).withColumnRenamed("fight", "id")
    wanted = candidates(entries, fight_store, known, ["event"])
    fetched = fetch(wanted, pages, page_kinds, E.FIGHT)
    checked = _with_reason(E.fight_details_from(fetched, keep=("url", "lookup_error")))
    slots = wanted.groupBy("id", "event").agg(F.min_by("weight", "pos").alias("weight"))
    return StageResult(checked, E.FIGHT, slots)


# ---------------------------------------------------------------- fighters


def fighter_records(pages) -> DataFrame:
    """Profile columns, ``error`` and ``history`` of every latest fighter page, each parsed once."""
    return E.fighter_records_from(E.parse_fighter_pages(pages), keep=("url",))


def listed_fighters(pages: DataFrame) -> DataFrame:
    """``letter, page, url, pos, id`` on the visited fighter-listing pages, letters a-z."""
    listings = fighter_listing_rows(pages).filter(F.col("letter").isin(list(LETTERS)))
    return listed_ids(visited(listings), "letter", "page", "url")


def new_fighters(pages, fighter_store, page_kinds, known: str = "skip", listed: DataFrame | None = None) -> StageResult:
    """Fighters listed on visited pages that are not stored yet, with their edges.

    A fighter whose history one bad row voided is still loaded, with no edges.
    ``listed``, the ids on visited listing pages, saves finding them again.
    """
    pages = as_source(pages)
    wanted = candidates(listed_fighters(pages) if listed is None else listed, fighter_store, known, ["url"])
    fetched = fetch(wanted, pages, page_kinds, E.FIGHTER)
    return StageResult(_with_reason(E.fighter_records_from(fetched, keep=("url", "lookup_error"))), E.FIGHTER)


def all_fighter_records(pages) -> DataFrame:
    """Records of every latest good fighter capture."""
    return fighter_records(pages)


def stance_summary(records: DataFrame) -> DataFrame:
    """``stance, fighters, bouts, wins`` over fighters whose profile passed.

    NULL and '' stances form one group shown as ''. Bouts and wins come from
    the history array of each fighter, so no join is needed.
    """
    ok = records.filter(F.col("error").isNull())
    history = F.coalesce(F.col("history"), F.array())
    per_fighter = ok.select(
        F.coalesce("stance", F.lit("")).alias("stance"),
        F.size(history).alias("n"),
        F.size(F.filter(history, lambda e: e["result"] == "win")).alias("w"),
    )
    return per_fighter.groupBy("stance").agg(
        F.count(F.lit(1)).alias("fighters"),
        F.sum("n").cast("bigint").alias("bouts"),
        F.sum("w").cast("bigint").alias("wins"),
    )


# Results of a history row, as the fighter page writes them, and the record count each one adds to.
RECORD_RESULTS = (("win", "win"), ("loss", "loss"), ("draw", "draw"), ("nc", "no_contest"))


def record_check(records: DataFrame) -> DataFrame:
    """Whether each fighter page's record agrees with the results in its own history.

    Over pages whose profile passed and whose history was not voided: the
    four record counts as written, the same counts taken from the history
    rows (``history_win`` ...), and ``agrees``, true only when all four are
    equal. A count that is not a number never agrees. Counting runs over each
    page's own history array, so no join or shuffle is needed.
    """
    ok = records.filter(F.col("error").isNull() & F.col("history").isNotNull())
    def count_of(result: str):
        return F.size(F.filter("history", lambda e: e["result"] == result)).cast("bigint")

    counted = [count_of(result).alias(f"history_{column}") for result, column in RECORD_RESULTS]
    equal = [
        F.coalesce(F.expr(f"try_cast({column} AS bigint)") == F.col(f"history_{column}"), F.lit(False))
        for _, column in RECORD_RESULTS
    ]
    agrees = equal[0]
    for e in equal[1:]:
        agrees = agrees & e
    return ok.select("id", *[c for _, c in RECORD_RESULTS], *counted).withColumn("agrees", agrees)


def fight_stage_report(event_recs: DataFrame, result: StageResult, fight_store: DataFrame) -> DataFrame:
    """Per event whose card passes: what the fight stage did with its card.

    ``event, card_entries, stored, candidates, loaded, rejected, reasons``:
    card places, places whose fight was already stored, places left to load,
    and of those how many loaded or were rejected, with ``reasons`` counting
    rejects per reason. ``result`` is the fight stage run over the same
    records (saved, so pages are not parsed again). Cards are bounded, so
    every grouping here is per event or per (event, reason).
    """
    entries = card_table(event_recs).select("event", F.col("fight").alias("id"))
    keys = fight_store.select(F.col("id").alias("_stored")).distinct()
    outcome = result.checked.select("id", "reason").distinct()
    marked = (
        entries.join(keys, entries["id"] == keys["_stored"], "left")
        .join(outcome, "id", "left")
        .withColumn("is_stored", F.col("_stored").isNotNull())
    )
    pending = ~F.col("is_stored")
    totals = marked.groupBy("event").agg(
        F.count(F.lit(1)).alias("card_entries"),
        F.count(F.when(F.col("is_stored"), 1)).alias("stored"),
        F.count(F.when(pending, 1)).alias("candidates"),
        F.count(F.when(pending & F.col("reason").isNull(), 1)).alias("loaded"),
        F.count(F.when(pending & F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    per_reason = (
        marked.filter(pending & F.col("reason").isNotNull())
        .groupBy("event", "reason").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("event").agg(F.map_from_entries(F.collect_list(F.struct("reason", "n"))).alias("reasons"))
    )
    empty = F.create_map().cast("map<string,bigint>")
    return totals.join(per_reason, "event", "left").withColumn("reasons", F.coalesce("reasons", empty))
