"""Ingest jobs that load new entities and write the updated tables.

Every job writes to new folders under the work root and never over a table it
reads. Progress of ``ingest_all`` is staged stage by stage; the four final
tables are published as header CSV only after all stages succeeded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringside.functions.text import month_day_year
from ringside.operators import entities as E
from ringside.operators.frontier import take_until
from ringside.operators.ordering import number_rows
from ringside.operators.tables import first_per_key, replace_by_key
from ringside.plans import ingest as I
from ringside.sources.csv import read_csv, write_csv
from ringside.sources.tables import finished_folders, fresh_folder, path_exists, read_pages, read_table, scan_or_empty, written_files

# Column names of the published CSV tables, in order, as the crawl has always written them.
CSV_HEADERS = {
    "events": ("id", "title", "date", "location"),
    "fights": ("id", "event", "title", "method", "red_id", "blue_id", "round", "time", "weight"),
    "fighters": (
        "id", "name", "win", "loss", "draw", "no contest", "height", "weight", "reach", "stance", "dob",
        "slpm", "str. acc.", "sapm", "str. def", "td avg.", "td acc.", "td def.", "sub. avg.",
    ),
    "fighter_fights": ("fight", "fighter", "opponent", "result"),
}
TABLE_COLUMNS = {
    "events": E.EVENT_COLUMNS,
    "fights": E.FIGHT_COLUMNS,
    "fighters": E.FIGHTER_COLUMNS,
    "fighter_fights": E.EDGE_COLUMNS,
}
STORE_OF = {"events": "card_store", "fights": "fight_store", "fighters": "fighter_store", "fighter_fights": "bout_store"}
REPORT = "run_report"
COUNTS = "table_name string, stored bigint, added bigint, rejected bigint, total bigint"
STAGES = ("events", "fights", "fighters")
NEW_ROW_ORDER = {"events": ("id",), "fights": ("event", "id"), "fighters": ("id",), "fighter_fights": ("fighter", "fight", "opponent")}


def save(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, cutting its lineage."""
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def appended(stored: DataFrame, new: DataFrame, columns, order) -> DataFrame:
    """The stored table with the new rows after it, which continue ``line_no``; ``is_new`` marks them."""
    base = stored.agg(F.max("line_no")).first()[0]
    base = 0 if base is None else base + 1
    numbered = number_rows(new.select(*columns), [F.col(c) for c in order], "_pos")
    tail = numbered.select(*columns, (F.lit(base) + F.col("_pos")).cast("bigint").alias("line_no"))
    mark = lambda rows, new: rows.withColumn("is_new", F.lit(new))
    return mark(stored.select(*columns, "line_no"), False).unionByName(mark(tail, True))


def save_appended(spark: SparkSession, stored: DataFrame, new: DataFrame, name: str, purpose: str) -> DataFrame:
    """Write the stored table ``name`` with its new rows after it to a new folder."""
    return save(appended(stored, new, TABLE_COLUMNS[name], NEW_ROW_ORDER[name]).drop("is_new"), spark, purpose)


def _stores(spark, root):
    return {name: read_table(spark, root, store) for name, store in STORE_OF.items()}


def _kinds(spark, root):
    return read_table(spark, root, "page_kinds")


# ------------------------------------------------------------ single stages


def ingest_events(spark: SparkSession, root: str, known: str = "skip") -> DataFrame:
    """New events from the listing and event pages, appended to the stored events.

    Rejected candidates (missing or failing pages) are quarantined with a
    reason; the updated events table is written to a new folder. Returns the
    new events only.
    """
    stored = read_table(spark, root, "card_store")
    result = I.new_events(read_pages(spark, root), stored, _kinds(spark, root), known)
    result = result.saved(lambda df: save(df, spark, "checked-events"))
    new = save(result.rows, spark, "new-events")
    save(result.rejects, spark, "rejected-events")
    save_appended(spark, stored, new, "events", "events")
    return new


def ingest_events_until_known(spark: SparkSession, root: str) -> DataFrame:
    """Event ingest that stops on each listing page at its first stored id."""
    return ingest_events(spark, root, known="stop")


def ingest_fights(spark: SparkSession, root: str, known: str = "skip") -> DataFrame:
    """New fights from the cards of all event pages, each with its event and weight class."""
    pages = read_pages(spark, root)
    stored = read_table(spark, root, "fight_store")
    records = save(I.event_records(pages), spark, "event-records")
    result = I.new_fights(pages, stored, _kinds(spark, root), records, known)
    result = result.saved(lambda df: save(df, spark, "checked-fights"))
    new = save(result.rows, spark, "new-fights")
    save(result.rejects, spark, "rejected-fights")
    save_appended(spark, stored, new, "fights", "fights")
    return new


def ingest_fighters(spark: SparkSession, root: str, known: str = "skip") -> DataFrame:
    """New fighters from listings a-z and their pages; histories go to the edge table."""
    pages = read_pages(spark, root)
    fighters, edges = read_table(spark, root, "fighter_store"), read_table(spark, root, "bout_store")
    result = I.new_fighters(pages, fighters, _kinds(spark, root), known)
    result = result.saved(lambda df: save(df, spark, "checked-fighters"))
    new = save(result.rows, spark, "new-fighters")
    new_edges = save(result.edges, spark, "new-fighter-fights")
    save(result.rejects, spark, "rejected-fighters")
    save_appended(spark, fighters, new, "fighters", "fighters")
    save_appended(spark, edges, new_edges, "fighter_fights", "fighter-fights")
    return new


def fights_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Per event with a passing card: card places, places already stored, and of the
    rest how many fights loaded or were rejected, rejects counted per reason."""
    pages = read_pages(spark, root)
    stored = read_table(spark, root, "fight_store")
    records = save(I.event_records(pages), spark, "event-records")
    result = I.new_fights(pages, stored, _kinds(spark, root), records)
    result = result.saved(lambda df: save(df, spark, "checked-fights"))
    return I.fight_stage_report(records, result, stored)


# -------------------------------------------------------------- whole run


@dataclass
class Run:
    """What one run makes of the stored tables, before anything is published.

    ``table`` gives a finished table by name, in ``line_no`` order; ``new`` holds
    the rows each gained and ``rejected`` the number of rejected pages per stage.
    ``replaces`` tells whether new rows took the place of stored ones.
    """

    stored: dict
    table: Callable[[str], DataFrame]
    new: dict
    rejected: dict
    replaces: bool = False

    @property
    def tables(self) -> dict:
        return {name: self.table(name) for name in self.stored}


def published_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of a published table as text, under the stored tables' column names.

    A table that was never published is empty. A folder whose run broke off
    before its report was written is an error, not a table.
    """
    if path_exists(spark, folder) and not path_exists(spark, f"{folder}/{REPORT}/_SUCCESS"):
        raise RuntimeError(f"{folder} was not completely published")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_HEADERS[name]])
    return scan_or_empty(spark, f"{folder}/{name}", schema, fmt="csv").toDF(*TABLE_COLUMNS[name])


def published_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A published table with ``line_no``, its rows' places in the files.

    The run's report lists the files in order, whatever their names, and each is
    read by one task from its start. The list has one short entry per file.
    """
    file = F.element_at(F.split(F.input_file_name(), "/"), -1).alias("_file")
    rows = published_rows(spark, folder, name).select("*", file, F.monotonically_increasing_id().alias("_row"))
    report = scan_or_empty(spark, f"{folder}/{REPORT}", T.StructType.fromDDL(f"{COUNTS}, files array<string>"))
    files = report.filter(F.col("table_name") == name).select(F.posexplode("files").alias("_place", "_file"))
    return number_rows(rows.join(F.broadcast(files), "_file"), ["_place", "_row"], "line_no").drop("_file", "_place", "_row")


def prepended(stored: DataFrame, new: DataFrame, columns) -> DataFrame:
    """The stored table with the new rows before it, the last one taken first.

    ``taken`` is the order in which the new rows were taken; each was placed
    before everything the table then held. ``is_new`` marks them.
    """
    taken = new.schema["taken"].dataType
    old = stored.select(*columns, F.lit(None).cast(taken).alias("taken"), F.col("line_no").alias("_old"), F.lit(False).alias("is_new"))
    fresh = new.select(*columns, "taken", F.lit(None).cast("bigint").alias("_old"), F.lit(True).alias("is_new"))
    order = [F.desc("is_new"), F.desc("taken"), F.asc("_old")]
    return number_rows(fresh.unionByName(old), order, "line_no").drop("taken", "_old")


def _replaced(name: str, stored: DataFrame, new: dict) -> DataFrame:
    """What stays of a stored table when the new rows replace all rows of their ids.

    Edges go with their fighter, also when its fresh history has none; other
    fighters' edges all stay. Elsewhere the first row of each id stays.
    """
    if name == "fighter_fights":
        return stored.join(new["fighters"].select(F.col("id").alias("fighter")).distinct(), "fighter", "left_anti")
    return first_per_key(stored).join(new[name].select("id").distinct(), "id", "left_anti")


class Progress:
    """The finished steps of a run, each saved once under the run's folder.

    A step that broke off leaves files without a commit marker; they are never
    read, and the step is done again beside them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.start = spark, folder, 1

    def finished(self, name: str) -> str | None:
        """The folder in which a step was completed."""
        return next(iter(finished_folders(self.spark, f"{self.folder}/{name}")), None)

    def step(self, name: str, make) -> DataFrame:
        """What ``make()`` gives, or gave when an earlier start completed this step."""
        done = self.finished(name)
        if done is None:
            done = f"{self.folder}/{name}/{uuid4().hex}"
            make().write.parquet(done)
        return self.spark.read.parquet(done)

    def begin(self, pages: DataFrame) -> DataFrame:
        """Count a start, and return the pages that had landed when the run first started."""
        first = self.step("pages", lambda: pages.agg(F.max("landed_at").alias("landed_at"))).first()["landed_at"]
        self.start = 1 + len(finished_folders(self.spark, f"{self.folder}/starts"))
        self.spark.range(1).write.parquet(f"{self.folder}/starts/{uuid4().hex}")
        return pages.filter(F.col("landed_at") <= F.lit(first))


def build_run(
    spark: SparkSession, pages: DataFrame, kinds: DataFrame, stored: dict, stages=STAGES,
    known: str = "skip", on_error: str = "reject", place: str = "append", progress: Progress | None = None,
) -> Run:
    """Run the chosen stages and build the finished tables (see ``run_ingest``).

    Stages that ``progress`` holds are read from it instead. New rows carry
    ``start``, the start of the run that loaded them.
    """
    if place not in ("append", "prepend"):
        raise ValueError(f"unknown place {place!r}")
    progress = progress or Progress(spark, fresh_folder(spark, "ingest-stage"))
    step, new, rejected = progress.step, {}, {}

    def checked(name, kind, make):
        make = cache(make)
        slots = step("card_places", lambda: make().slots) if kind == E.FIGHT else None
        result = I.StageResult(step(f"{name}_checked", lambda: make().checked), kind, slots)
        rejected[name] = step(f"{name}_rejected", lambda: result.rejects).count()
        return result

    def first_places(listed, *scope):
        """Where each id is listed first; the URL settles pages of one number."""
        return listed.groupBy("id").agg(F.min(F.struct(*scope, "pos", "url")).alias("taken"))

    @cache
    def table(name):
        """The finished table; stages that did not run leave it as it is stored."""
        if name not in new:
            return stored[name]
        base = _replaced(name, stored[name], new) if known == "replace" else stored[name]
        if place == "prepend":
            return prepended(base, new[name], TABLE_COLUMNS[name])
        return appended(base, new[name], TABLE_COLUMNS[name], NEW_ROW_ORDER[name])

    def finish(name, rows, places, key):
        """Save a stage's new rows. Only prepending needs to know the order in which they were taken."""
        ordered = lambda: rows if place == "append" else rows.join(places(), key)
        new[name] = step(name, lambda: ordered().withColumn("start", F.lit(progress.start)))

    if "events" in stages or "fights" in stages:
        records = step("event_records", lambda: I.event_records(pages))
    if "events" in stages:
        listings = step("event_listings", lambda: I.visited(I.event_listing_rows(pages)))
        result = checked("events", E.EVENT, lambda: I.new_events(pages, stored["events"], kinds, known, event_recs=records, listings=listings))
        finish("events", result.rows, lambda: first_places(I.listed_ids(listings, "page", "url"), "page"), "id")
    if "fights" in stages:
        result = checked("fights", E.FIGHT, lambda: I.new_fights(pages, stored["fights"], kinds, records, known))

        def card_order():
            order = table("events").groupBy(F.col("id").alias("event")).agg(F.min("line_no").alias("at"))
            cards = I.card_table(records).groupBy("event", F.col("fight").alias("id")).agg(F.min("pos").alias("pos"))
            # Cards of events that the table lacks come last, by event id.
            taken = F.struct(F.col("at").isNull().alias("unknown"), "at", F.col("event").alias("card"), "pos")
            return cards.join(order, "event", "left").select("event", "id", taken.alias("taken"))

        finish("fights", result.rows, card_order, ["event", "id"])
    if "fighters" in stages:
        listed = step("listed_fighters", lambda: I.listed_fighters(pages))
        result = checked("fighters", E.FIGHTER, lambda: I.new_fighters(pages, stored["fighters"], kinds, known, listed=listed))
        finish("fighters", result.rows, lambda: first_places(listed, "letter", "page"), "id")
        history = E.fighter_history_from(result.good)

        def history_order():
            order = table("fighters").groupBy(F.col("id").alias("fighter")).agg(F.min("line_no").alias("at"))
            return history.join(order, "fighter").select("fighter", "pos", F.struct("at", "pos").alias("taken"))

        finish("fighter_fights", history, history_order, ["fighter", "pos"])

    if on_error == "fail" and any(rejected.values()):
        bad = ", ".join(f"{n}: {c}" for n, c in rejected.items() if c)
        raise RuntimeError(f"rejected pages ({bad}); nothing was published, staged rows are in {progress.folder}")
    return Run(stored, table, new, rejected, known == "replace")


def publish(spark: SparkSession, run: Run, out: str) -> DataFrame:
    """Write the finished tables as header CSV under ``out``, then the report that makes them valid.

    Rows are counted while they are written. The report also lists each table's files in order.
    """
    rows = []
    for name, table in run.tables.items():
        total, added = export_table(table, name, f"{out}/{name}")
        stored = run.stored[name].count() if run.replaces else total - added
        rows.append((name, stored, added, run.rejected.get(name, 0), total, written_files(spark, f"{out}/{name}")))
    report = spark.createDataFrame(rows, f"{COUNTS}, files array<string>")
    report.coalesce(1).write.parquet(f"{out}/{REPORT}")
    return report.drop("files")


def run_ingest(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    stages=STAGES,
    known: str = "skip",
    on_error: str = "reject",
    place: str = "append",
    stored: str | None = None,
    landed_before: str | None = None,
) -> DataFrame:
    """Run the chosen stages and publish the four tables as header CSV under ``out``, a new folder.

    ``stored`` is the folder that an earlier run published, or one that does
    not exist yet; without it the run starts from the tables under ``root``.
    ``known='replace'`` loads stored ids again and replaces their rows.
    ``place='prepend'`` puts each new row before everything its table holds.
    ``landed_before`` leaves out captures that landed at that time or later.

    Each stage's new rows and rejects are staged as Parquet as soon as the
    stage ends; the final tables are written after every stage succeeded, and
    their report last: only a folder with a report counts as published. With
    ``on_error='fail'`` any rejected page fails the run before anything is
    published. Edges are saved with the fighters whatever other stages run.
    Returns ``table_name, stored, added, rejected, total``.
    """
    pages = read_pages(spark, root)
    if landed_before is not None:
        pages = pages.filter(F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz"))
    tables = _stores(spark, root) if stored is None else {n: published_table(spark, stored, n) for n in STORE_OF}
    run = build_run(spark, pages, _kinds(spark, root), tables, stages, known, on_error, place)
    return publish(spark, run, out or fresh_folder(spark, "published"))


def ingest_all(spark: SparkSession, root: str) -> DataFrame:
    """All three stages with the default options; how many rows each table gained."""
    return run_ingest(spark, root)


def continue_run(spark: SparkSession, root: str, folder: str, until: str = STAGES[-1], landed_before: str | None = None) -> str | None:
    """Start the run kept in ``folder``, or go on with it where an earlier start broke off.

    Finished stages are not done again, and pages that landed after the first
    start do not count. ``until`` ends this start after a stage. Once all stages
    are done, the four tables are published in a new folder under ``folder``,
    which is returned; a finished run just returns it again.
    """
    progress = Progress(spark, folder)
    finished = lambda: next(iter(finished_folders(spark, f"{folder}/published", REPORT)), None)
    if finished():
        return finished()
    pages = read_pages(spark, root)
    if landed_before is not None:
        pages = pages.filter(F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz"))
    stages = STAGES[: STAGES.index(until) + 1]
    run = build_run(spark, progress.begin(pages), _kinds(spark, root), _stores(spark, root), stages, progress=progress)
    if stages != STAGES:
        return None
    publish(spark, run, f"{folder}/published/{uuid4().hex}")
    return finished()


def resumed_run(spark: SparkSession, root: str, breaks_after: str = "fights", landed_before: str = "2026-11-15") -> DataFrame:
    """A run that breaks off after a stage and is started again once more pages have landed.

    Per table and id in the published tables: its rows, and the start that loaded
    those it gained, NULL if it gained none.
    """
    folder = fresh_folder(spark, "resumed-run")
    continue_run(spark, root, folder, breaks_after, landed_before)
    published, progress = continue_run(spark, root, folder), Progress(spark, folder)
    parts = []
    for name in STORE_OF:
        rows = _entities(published_rows(spark, published, name), name).groupBy("_id").agg(F.count(F.lit(1)).alias("n_rows"))
        gained = _entities(spark.read.parquet(progress.finished(name)), name).groupBy("_id").agg(F.max("start").cast("bigint").alias("attempt"))
        parts.append(rows.join(gained, "_id", "left").select(F.lit(name).alias("table_name"), F.col("_id").alias("id"), "n_rows", "attempt"))
    return reduce(DataFrame.unionByName, parts)


def _entities(table: DataFrame, name: str) -> DataFrame:
    """A table's rows under the id they belong to: their own, or an edge's fighter."""
    return table.withColumn("_id", F.col("fighter" if name == "fighter_fights" else "id"))


def prepend_run(spark: SparkSession, root: str) -> DataFrame:
    """A whole run that puts new rows first: the place of every row in the four published tables."""
    run = build_run(spark, read_pages(spark, root), _kinds(spark, root), _stores(spark, root), place="prepend")
    publish(spark, run, fresh_folder(spark, "published"))
    owners = {"fights": ("id", F.col("event")), "fighter_fights": ("fight", F.col("fighter"))}
    parts = []
    for name, table in run.tables.items():
        key, owner = owners.get(name, ("id", F.lit(None).cast("string")))
        parts.append(table.select(
            F.lit(name).alias("table_name"), F.col("line_no").alias("position"), F.col(key).alias("id"),
            owner.alias("owner"), "is_new",
        ))
    return reduce(DataFrame.unionByName, parts)


def table_changes(name: str, before: DataFrame, after: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Per id of one table: ``table_name, id, n_rows`` after a run and ``change``.

    'kept' if the id is not in ``refreshed``, 'added' or 'removed' if it had or
    has no row, else 'same' or 'changed' by its distinct rows, NULL equal to ''.
    Equal rows of both sides are counted together, so no id's rows are collected.
    """
    columns = TABLE_COLUMNS[name]

    def side(table, old: int):
        values = [F.coalesce(c, F.lit("")).alias(f"_{c}") for c in columns]
        return _entities(table, name).select(F.col("_id").alias("id"), *values, F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    rows = side(before, 1).unionByName(side(after, 0)).groupBy("id", *[f"_{c}" for c in columns])
    counts = rows.agg(F.sum("old").alias("old"), F.sum("new").alias("new")).groupBy("id").agg(
        F.sum("old").alias("old"), F.sum("new").alias("n_rows"),
        F.max((F.col("old") > 0) != (F.col("new") > 0)).alias("differs"),
    )
    keys = refreshed.select("id").distinct().withColumn("fresh", F.lit(True))
    change = (
        F.when(F.col("fresh").isNull(), "kept").when(F.col("old") == 0, "added").when(F.col("n_rows") == 0, "removed")
        .when(F.col("differs"), "changed").otherwise("same")
    )
    return counts.join(keys, "id", "left").select(F.lit(name).alias("table_name"), "id", "n_rows", change.alias("change"))


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """A whole run that loads every listed entity again, and what it changed per table and id."""
    run = build_run(spark, read_pages(spark, root), _kinds(spark, root), _stores(spark, root), known="replace")
    publish(spark, run, fresh_folder(spark, "published"))
    refreshed = run.new | {"fighter_fights": run.new["fighters"]}
    return reduce(DataFrame.unionByName, [
        table_changes(name, run.stored[name], table, refreshed[name]) for name, table in run.tables.items()
    ])


def before_2025(date: Column) -> Column:
    """Whether a date as events show it lies before 2025; an unreadable one does not."""
    return month_day_year(date) < F.lit("2025-01-01").cast("date")


def refresh_recent(spark: SparkSession, root: str, stop: Column | None = None) -> DataFrame:
    """Load recent events and the fights on their cards again, and what that changed per table and id.

    On each listing page, events are taken up to the first that meets ``stop``, any
    condition on ``id`` and the columns of the event's first stored row, which are
    NULL for an event that is not stored. By default it is a date before 2025.
    The fresh rows replace all rows of their ids; both updated tables are written
    to new folders, and so are the pages that failed, with the reason.
    """
    pages, kinds, stored = read_pages(spark, root), _kinds(spark, root), _stores(spark, root)
    records = save(I.event_records(pages), spark, "event-records")
    listed = I.listed_ids(I.visited(I.event_listing_rows(pages)), "url")
    known = first_per_key(stored["events"]).drop("line_no")
    taken = take_until(listed.join(known, "id", "left"), before_2025(F.col("date")) if stop is None else stop, ["url"])
    events = I.new_events(pages, stored["events"], kinds, event_recs=records, wanted=taken.select("id"))
    events = events.saved(lambda df: save(df, spark, "checked-recent-events"))
    own_cards = records.join(events.good.select("id").distinct(), "id", "left_semi")
    fights = I.new_fights(pages, stored["fights"], kinds, own_cards, "replace")
    fights = fights.saved(lambda df: save(df, spark, "checked-recent-fights"))
    changes = []
    for name, result in (("events", events), ("fights", fights)):
        save(result.rejects, spark, f"rejected-recent-{name}")
        new = save(result.rows, spark, f"recent-{name}")
        kept = _replaced(name, stored[name], {name: new})
        table = save_appended(spark, kept, new, name, f"refreshed-{name}")
        changes.append(table_changes(name, stored[name], table, new))
    return reduce(DataFrame.unionByName, changes)


def successive_runs(spark: SparkSession, root: str, landed_before=("2026-10-15", "2026-12-01", None)) -> DataFrame:
    """Runs that each start from the tables the one before published, the first from none.

    Run ``n`` sees the captures that landed before the ``n``-th time. Returns
    per table and id in the last tables its rows and the run that added it.
    """
    folder, seen = fresh_folder(spark, "not-yet-published"), []
    for number, time in enumerate(landed_before, start=1):
        out = fresh_folder(spark, "published")
        run_ingest(spark, root, out, stored=folder, landed_before=time)
        folder = out
        for name in STORE_OF:
            counts = _entities(published_rows(spark, folder, name), name).groupBy(F.col("_id").alias("id")).count()
            seen.append(counts.select(F.lit(name).alias("table_name"), "id", F.lit(number).cast("bigint").alias("run"), "count"))
    return reduce(DataFrame.unionByName, seen).groupBy("table_name", "id").agg(
        F.min("run").alias("run"), F.max_by("count", "run").alias("n_rows")
    )


# ------------------------------------------------------------------ export

EXPORTED_EDGES_SQL = """
SELECT nullif(fight, '') AS fight, nullif(fighter, '') AS fighter,
       nullif(opponent, '') AS opponent, nullif(result, '') AS result
FROM bout_store
"""


def export_table(stored: DataFrame, name: str, path: str) -> tuple[int, int]:
    """Write a stored table as the crawl publishes it: header CSV in saved (``line_no``) order.

    The header is the crawl's own; ``line_no`` itself is not written. The
    sort is range-partitioned, so the part files follow each other in order.
    Returns how many rows were written, and how many of them ``is_new`` marks.
    """
    counts = Observation()
    is_new = F.col("is_new") if "is_new" in stored.columns else F.lit(False)
    total, added = F.count(F.lit(1)).alias("total"), F.count_if(is_new).alias("added")
    # Above the sort, which reads its input twice, each row is counted once.
    ordered = stored.orderBy("line_no").observe(counts, total, added)
    write_csv(ordered.select(*TABLE_COLUMNS[name]), path, CSV_HEADERS[name])
    return counts.get.get("total", 0), counts.get.get("added", 0)


def exported_edges(spark: SparkSession, root: str) -> DataFrame:
    """The stored edge table exported as header CSV to a new folder, read back as text.

    Reading back checks the exchange format: every row returns, values
    unchanged, empty text as NULL.
    """
    path = fresh_folder(spark, "fighter_fights-csv")
    export_table(read_table(spark, root, "bout_store"), "fighter_fights", path)
    return read_csv(spark, path)


# ------------------------------------------------------------------ upserts


def refresh_fighters(spark: SparkSession, root: str) -> DataFrame:
    """Upsert fighters from their latest profile pages, edges replaced per fighter.

    Every listed fighter whose page passes replaces all stored rows of its id,
    and its fresh history replaces all its stored edges. Stored fighters
    without a good fresh page keep their first stored row and their edges.
    Both tables are written to new folders.
    """
    pages = read_pages(spark, root)
    fighters, edges = read_table(spark, root, "fighter_store"), read_table(spark, root, "bout_store")
    result = I.new_fighters(pages, fighters, _kinds(spark, root), known="replace")
    result = result.saved(lambda df: save(df, spark, "checked-fresh-fighters"))
    fresh = save(result.rows, spark, "fresh-fighters")
    fresh_edges = result.edges

    table = save(replace_by_key(fighters.select(*E.FIGHTER_COLUMNS, "line_no"), fresh), spark, "refreshed-fighters")
    kept_edges = edges.join(fresh.select(F.col("id").alias("fighter")), "fighter", "left_anti").select(*E.EDGE_COLUMNS)
    save(kept_edges.unionByName(fresh_edges.select(*E.EDGE_COLUMNS)), spark, "refreshed-fighter-fights")
    return table


# ----------------------------------------------------------------- reports


def listing_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per visited event-listing page: ids listed, ids new, and new ids that load."""
    pages = read_pages(spark, root)
    stored = read_table(spark, root, "card_store")
    kept = save(I.visited(I.event_listing_rows(pages)), spark, "visited-event-pages")
    listed = I.listed_ids(kept.select("page", "ids"), "page")
    keys = stored.select(F.col("id").alias("_sid")).distinct()
    flagged = listed.join(keys, listed["id"] == keys["_sid"], "left").withColumn("new", F.col("_sid").isNull())
    checked = I.new_events(pages, stored, _kinds(spark, root), "skip", listings=kept).checked
    loaded = checked.filter(F.col("reason").isNull()).select("id", F.lit(True).alias("loads"))
    marked = flagged.join(loaded, "id", "left")
    per_page = marked.groupBy("page").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(F.col("new"), 1)).alias("n_new"),
        F.count_distinct(F.when(F.col("new") & F.col("loads"), F.col("id"))).alias("n_loaded"),
    )
    zero = F.lit(0).cast("bigint")
    return kept.select("page").join(per_page, "page", "left").select(
        "page",
        F.coalesce("n_ids", zero).alias("n_ids"),
        F.coalesce("n_new", zero).alias("n_new"),
        F.coalesce("n_loaded", zero).alias("n_loaded"),
    )


def checked_fight_pages(spark: SparkSession, root: str, mode: str = "reject") -> DataFrame:
    """Fight pages split into good and rejected ones, or a failed job if any page is bad.

    In 'reject' mode the rejected pages and their reasons are also written to
    their own folder. Only the bad page itself is rejected.
    """
    if mode not in ("reject", "fail"):
        raise ValueError(f"unknown error mode {mode!r}")
    checked = save(E.fight_details(read_pages(spark, root)), spark, "fight-details")
    if mode == "fail" and (bad := checked.filter(F.col("error").isNotNull()).first()):
        raise RuntimeError(f"bad fight page {bad['id']}: {bad['error']}")
    save(checked.filter(F.col("error").isNotNull()).select("id", F.col("error").alias("reason")), spark, "rejected-fight-pages")
    return checked.select(
        "id",
        F.when(F.col("error").isNull(), F.lit("good")).otherwise(F.lit("rejected")).alias("outcome"),
        F.col("error").alias("reason"),
    )
