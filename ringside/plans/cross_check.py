"""Where the captured pages contradict each other about a fight."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import entities as E
from ringside.plans.results import mirrored
from ringside.sources.tables import fresh_folder, read_pages


def compare_fights(cards: DataFrame, details: DataFrame, histories: DataFrame) -> DataFrame:
    """Each fight id as event cards, its own page and the fighters' histories tell it.

    ``n_cards`` and ``n_histories`` count the events and fighters that list it;
    ``page`` is 'good', 'bad' or 'missing'. ``fighters_agree``: the page names the
    same fighters as the histories. ``results_agree``: no fighter gets two
    different results. Both are NULL where there is nothing to compare.

    What is said of a fighter in a fight is brought together first, and then the
    fighters of a fight, so no fight's rows are ever collected.
    """
    empty = {"event": "string", "fighter": "string", "good": "boolean", "person": "string", "on_page": "boolean", "in_history": "boolean", "result": "string"}

    def said(rows: DataFrame, fight: str, **values) -> DataFrame:
        return rows.select(F.col(fight).alias("id"), *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in empty.items()])

    yes, good = F.lit(True), F.col("error").isNull()
    of_page = details.filter(good).select("id", F.explode(F.array("red_id", "blue_id")).alias("person"))
    facts = [
        said(cards, "fight", event=F.col("event")),
        said(details, "id", good=good),
        said(of_page, "id", person=F.col("person"), on_page=yes),
        said(histories, "fight", fighter=F.col("fighter"), person=F.col("fighter"), in_history=yes, result=F.col("result")),
        said(histories, "fight", person=F.col("opponent"), in_history=yes, result=mirrored(F.col("result"))),
    ]
    rows = reduce(DataFrame.unionByName, facts).filter(F.col("id").isNotNull())
    once = rows.groupBy("id", "event", "person").agg(
        F.max("fighter").alias("fighter"), F.max("good").alias("good"), F.max("on_page").alias("on_page"),
        F.max("in_history").alias("in_history"), F.min("result").alias("least"), F.max("result").alias("greatest"),
    )
    named = F.col("person").isNotNull()
    same = F.col("on_page").isNotNull() == F.col("in_history").isNotNull()
    # One row per event and one per fighter are left, so plain counts are counts of different ones.
    found = once.groupBy("id").agg(
        F.count("event").alias("n_cards"), F.max("good").alias("good"), F.count("fighter").alias("n_histories"),
        F.bool_and(F.when(named, same)).alias("fighters"),
        F.bool_and(F.when(named, F.coalesce(F.col("least") == F.col("greatest"), F.lit(True)))).alias("results"),
    )
    told = F.col("n_histories") > 0
    page = F.when(F.col("good"), "good").when(~F.col("good"), "bad").otherwise("missing")
    return found.select(
        "id", "n_cards", page.alias("page"), "n_histories",
        F.when(told & F.col("good"), F.col("fighters")).alias("fighters_agree"), F.when(told, F.col("results")).alias("results_agree"),
    )


def fight_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """Every fight that any captured page names, and whether the pages agree about it."""
    pages = read_pages(spark, root)
    saved = []
    for purpose, rows in (("cards", E.event_card(pages)), ("details", E.fight_details(pages)), ("histories", E.fighter_history(pages))):
        path = fresh_folder(spark, f"compared-{purpose}")
        rows.write.parquet(path)
        saved.append(spark.read.parquet(path))
    return compare_fights(*saved)
