"""Jobs over all captures: how profiles changed, and which linked pages are still missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringside.operators import entities as E
from ringside.operators.captures import is_good
from ringside.operators.extract import parse_pages
from ringside.operators.pages import slim_captures
from ringside.plans import ingest as I
from ringside.sources.tables import fresh_folder, read_pages, read_table

PROFILE = tuple(c for c in E.FIGHTER_COLUMNS if c != "id")


def _runs(rows: DataFrame, group: list) -> DataFrame:
    """Neighbouring rows of a group with equal ``profile``, merged to one row each.

    Rows hold ``since`` (time and page of their first capture), ``profile``
    and ``n`` captures; ``run`` numbers the merged rows of a group from 0.
    """
    order = Window.partitionBy(*group).orderBy("since")
    changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(order))
    marked = rows.withColumn("new", changed.cast("int")).withColumn("run", F.sum("new").over(order) - 1)
    return marked.groupBy(*group, "run").agg(
        F.min("since").alias("since"), F.first("profile").alias("profile"), F.sum("n").alias("n")
    )


def profile_versions(captures: DataFrame) -> DataFrame:
    """``id, version, valid_from, valid_to, n_captures`` and the profile, from parsed fighter captures.

    ``captures`` has the profile columns, ``fetched_at`` and ``page_id``, one
    row per good capture. Equal neighbours are merged within each day first,
    so a fighter captured very often enters the comparison across days with
    few rows.
    """
    rows = captures.select(
        "id", F.to_date("fetched_at").alias("day"), F.struct("fetched_at", "page_id").alias("since"),
        F.struct(*PROFILE).alias("profile"), F.lit(1).cast("bigint").alias("n"),
    )
    versions = _runs(_runs(rows, ["id", "day"]).drop("run", "day"), ["id"])
    following = F.lead("since.fetched_at").over(Window.partitionBy("id").orderBy("run"))
    return versions.select(
        "id", F.col("run").cast("bigint").alias("version"), F.col("since.fetched_at").alias("valid_from"),
        following.alias("valid_to"), F.col("n").alias("n_captures"), "profile.*",
    )


def fighter_versions(spark: SparkSession, root: str) -> DataFrame:
    """Which profile values held from when to when, over all good captures of each fighter.

    Captures whose page fails are skipped; they neither end nor split a version.
    """
    pages = read_pages(spark, root)
    good = pages.filter((F.col("kind") == E.FIGHTER) & is_good())
    keep = ("url", "fetched_at", "page_id")
    records = E.fighter_records_from(parse_pages(good, E.FIGHTER_PICKS, keep=keep), keep=keep)
    return profile_versions(records.filter(F.col("error").isNull()))


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct ``kind, id, source``: the entities that the latest good capture of each page links to."""

    def links(records: DataFrame, kind: str, ids) -> DataFrame:
        return records.select(F.lit(kind).alias("kind"), F.explode(ids).alias("id"), F.col("url").alias("source"))

    def tagged(kind: str, ids):
        return F.transform(ids, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("id")))

    def passing(records: DataFrame, error: str = "error") -> DataFrame:
        return records.filter(F.col(error).isNull())

    found = [
        links(passing(E.event_listing_pages(pages)), E.EVENT, "ids"),
        links(passing(E.fighter_listing_pages(pages)), E.FIGHTER, "ids"),
        links(passing(I.event_records(pages), "card_error"), E.FIGHT, "card.fight"),
        links(passing(I.fight_records(pages)), E.FIGHTER, F.array("red_id", "blue_id")),
        # A history links to two kinds; one array of both keeps its pages parsed once.
        passing(I.fighter_records(pages)).filter(F.col("history").isNotNull()).select(
            F.explode(F.concat(tagged(E.FIGHT, "history.fight"), tagged(E.FIGHTER, "history.opponent"))).alias("to"),
            F.col("url").alias("source"),
        ).select("to.kind", "to.id", "source"),
    ]
    return reduce(DataFrame.unionByName, found).filter(F.col("id").isNotNull()).distinct()


def missing_pages(pages: DataFrame, page_kinds: DataFrame) -> DataFrame:
    """``kind, id, url, state, n_links`` of linked entities whose own page has no good capture.

    ``state`` is 'unavailable' if the page was captured but never well, and
    'absent' if it never was.
    """
    counted = page_links(pages).groupBy("kind", "id").agg(F.count(F.lit(1)).alias("n_links"))
    path = fresh_folder(pages.sparkSession, "page-links")
    counted.write.parquet(path)
    counted = pages.sparkSession.read.parquet(path)
    linked = I.entity_url_table(counted.select("kind", "id"), page_kinds).join(counted, ["kind", "id"])
    captured = slim_captures(pages).groupBy("url").agg(F.max(F.coalesce("good", F.lit(False))).alias("good"))
    state = F.when(F.col("good").isNull(), "absent").otherwise("unavailable")
    missing = linked.join(captured, "url", "left").filter(F.col("good").isNull() | ~F.col("good"))
    return missing.select("kind", "id", "url", state.alias("state"), "n_links")


def fetch_backlog(spark: SparkSession, root: str) -> DataFrame:
    """What to fetch next: events, fights and fighters that stored pages link to but whose page is missing."""
    return missing_pages(read_pages(spark, root), read_table(spark, root, "page_kinds"))
