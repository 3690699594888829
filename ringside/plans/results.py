"""What the stored fight results say: records and common opponents before each fight, and a ranking of fighters.

All start from single results: an edge of the stored edge table gives its
fighter a result in a fight and the opponent the mirrored one. Results that are
repeated, or seen from both sides, count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringside.functions.text import month_day_year
from ringside.operators.tables import first_per_key
from ringside.sources.tables import fresh_folder, read_table

DAMPING = 0.85
TOLERANCE = 1e-11
ROUNDS_PER_TABLE = 12


def mirrored(result: Column) -> Column:
    return F.when(result == "win", "loss").when(result == "loss", "win").otherwise(result)


def fight_results(edges: DataFrame) -> DataFrame:
    """Each distinct ``fight, fighter, result``, opponents included; NULL results are none."""
    sides = F.array(
        F.struct("fighter", "result"),
        F.struct(F.col("opponent").alias("fighter"), mirrored(F.col("result")).alias("result")),
    )
    rows = edges.filter(F.col("result").isNotNull()).select("fight", F.explode(sides).alias("side"))
    return rows.select("fight", "side.fighter", "side.result").filter(F.col("fighter").isNotNull()).distinct()


# ------------------------------------------------------ records before fights

DATED_FIGHTS_SQL = """
WITH fights AS (
    SELECT id, event, red_id, blue_id FROM fight_store
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
), cards AS (
    SELECT id AS event, coalesce(TRY_CAST(try_strptime(trim(date), '%B %d, %Y') AS DATE),
                                 TRY_CAST(try_strptime(trim(date), '%b %d, %Y') AS DATE)) AS date
    FROM card_store QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
), dated AS (
    SELECT f.id, c.date, f.red_id, f.blue_id FROM fights f LEFT JOIN cards c USING (event)
)"""

PREFIGHT_RECORDS_SQL = DATED_FIGHTS_SQL + """, results AS (
    SELECT fight, fighter, result FROM bout_store WHERE result IS NOT NULL
    UNION
    SELECT fight, opponent, CASE result WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE result END
    FROM bout_store WHERE result IS NOT NULL
), past AS (
    SELECT r.fighter, r.fight, r.result, d.date FROM results r JOIN dated d ON d.id = r.fight WHERE d.date IS NOT NULL
), corner AS (
    SELECT k.fighter, k.date,
        count(*) FILTER (p.result = 'win') AS wins, count(*) FILTER (p.result = 'loss') AS losses,
        k.date - max(p.date) AS days_off
    FROM (SELECT red_id AS fighter, date FROM dated UNION SELECT blue_id, date FROM dated) k
    LEFT JOIN past p ON p.fighter = k.fighter AND p.date < k.date
    WHERE k.fighter IS NOT NULL AND k.date IS NOT NULL
    GROUP BY k.fighter, k.date
), winners AS (
    SELECT fight, min(fighter) AS winner FROM results WHERE result = 'win'
    GROUP BY fight HAVING count(DISTINCT fighter) = 1
)
SELECT d.id, d.date, d.red_id, d.blue_id, w.winner,
    r.wins AS red_wins, r.losses AS red_losses, r.days_off AS red_days_off,
    b.wins AS blue_wins, b.losses AS blue_losses, b.days_off AS blue_days_off
FROM dated d
LEFT JOIN winners w ON w.fight = d.id
LEFT JOIN corner r ON r.fighter = d.red_id AND r.date = d.date
LEFT JOIN corner b ON b.fighter = d.blue_id AND b.date = d.date
"""


def records_by_day(corners: DataFrame, past: DataFrame) -> DataFrame:
    """``fighter, date, wins, losses, days_off`` before each day on which a fighter stands in a corner.

    Results are first added up per fighter and day, so the running totals of a
    fighter hold one row per day at most, however many fights there are.
    """
    zero = F.lit(0).cast("bigint")
    fought = past.groupBy("fighter", "date").agg(
        F.count(F.when(F.col("result") == "win", 1)).alias("w"),
        F.count(F.when(F.col("result") == "loss", 1)).alias("l"),
        F.first("date").alias("day"),
    )
    asked = corners.select("fighter", "date", zero.alias("w"), zero.alias("l"), F.lit(None).cast("date").alias("day"))
    days = fought.unionByName(asked).groupBy("fighter", "date").agg(
        F.sum("w").alias("w"), F.sum("l").alias("l"), F.max("day").alias("day")
    )
    before = Window.partitionBy("fighter").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "fighter", "date",
        F.coalesce(F.sum("w").over(before), zero).alias("wins"),
        F.coalesce(F.sum("l").over(before), zero).alias("losses"),
        F.date_diff("date", F.max("day").over(before)).cast("bigint").alias("days_off"),
    )


def dated_fights(spark: SparkSession, root: str) -> DataFrame:
    """``id, date, red_id, blue_id`` of every stored fight; the date is its event's, NULL if that is unknown."""
    cards = first_per_key(read_table(spark, root, "card_store"))
    dates = cards.select(F.col("id").alias("event"), month_day_year("date").alias("date"))
    fights = first_per_key(read_table(spark, root, "fight_store")).join(dates, "event", "left")
    return fights.select("id", "date", "red_id", "blue_id")


def prefight_records(spark: SparkSession, root: str) -> DataFrame:
    """Per stored fight its date and winner, and the wins, losses and days off each corner brought into it.

    Only fights of strictly earlier days count. A fight that two fighters
    have won has no winner; without a date or a corner's id, that corner's
    values are NULL.
    """
    fights = dated_fights(spark, root)
    results = fight_results(read_table(spark, root, "bout_store"))

    dated = fights.filter(F.col("date").isNotNull())
    past = results.join(dated.select(F.col("id").alias("fight"), "date"), "fight")
    corners = dated.select(F.explode(F.array("red_id", "blue_id")).alias("fighter"), "date")
    records = records_by_day(corners.filter(F.col("fighter").isNotNull()), past)

    won = results.filter(F.col("result") == "win").groupBy(F.col("fight").alias("id")).agg(
        F.min("fighter").alias("least"), F.max("fighter").alias("greatest")
    )
    won = won.select("id", F.when(F.col("least") == F.col("greatest"), F.col("least")).alias("winner"))
    out = fights.join(won, "id", "left")
    for side in ("red", "blue"):
        renamed = {c: f"{side}_{c}" for c in ("wins", "losses", "days_off")} | {"fighter": f"{side}_id"}
        out = out.join(records.withColumnsRenamed(renamed), [f"{side}_id", "date"], "left")
    return out.select(
        "id", "date", "red_id", "blue_id", "winner",
        "red_wins", "red_losses", "red_days_off", "blue_wins", "blue_losses", "blue_days_off",
    )


# ---------------------------------------------------------- common opponents

COMMON_OPPONENTS_SQL = DATED_FIGHTS_SQL + """, sides AS (
    SELECT fight, fighter AS own, opponent AS other, result FROM bout_store
    UNION
    SELECT fight, opponent, fighter, CASE result WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE result END FROM bout_store
), met AS (
    SELECT s.*, d.date FROM sides s JOIN dated d ON d.id = s.fight
)
SELECT d.id, r.other AS opponent, d.red_id, d.blue_id,
    count(DISTINCT r.fight) FILTER (r.result = 'win') AS red_wins, count(DISTINCT r.fight) FILTER (r.result = 'loss') AS red_losses,
    count(DISTINCT b.fight) FILTER (b.result = 'win') AS blue_wins, count(DISTINCT b.fight) FILTER (b.result = 'loss') AS blue_losses
FROM dated d
JOIN met r ON r.own = d.red_id AND r.date < d.date
JOIN met b ON b.own = d.blue_id AND b.other = r.other AND b.date < d.date
WHERE d.red_id <> d.blue_id AND r.other NOT IN (d.red_id, d.blue_id)
GROUP BY d.id, r.other, d.red_id, d.blue_id
"""


def meetings(edges: DataFrame, fights: DataFrame) -> DataFrame:
    """``own, other, first, days``: whom each fighter met, when first, and its wins and losses on each such day.

    Repeated edges and the two sides of one meeting count once per fight. A pair
    has one entry per calendar day at most, which bounds the list.
    """
    sides = F.array(
        F.struct(F.col("fighter").alias("own"), F.col("opponent").alias("other"), "result"),
        F.struct(F.col("opponent").alias("own"), F.col("fighter").alias("other"), mirrored(F.col("result")).alias("result")),
    )
    rows = edges.select("fight", F.explode(sides).alias("side")).select("fight", "side.*").dropna(subset=["own", "other"])
    once = lambda result: F.max(F.when(F.col("result") == result, 1).otherwise(0))
    per_fight = rows.groupBy("fight", "own", "other").agg(once("win").alias("wins"), once("loss").alias("losses"))
    dated = per_fight.join(fights.select(F.col("id").alias("fight"), "date").dropna(), "fight")
    per_day = dated.groupBy("own", "other", "date").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    return per_day.groupBy("own", "other").agg(
        F.min("date").alias("first"), F.collect_list(F.struct("date", "wins", "losses")).alias("days")
    )


def common_opponents(spark: SparkSession, root: str) -> DataFrame:
    """Per stored fight and fighter whom both corners had met on earlier days: each corner's wins and losses against it.

    Of the two corners, the one that met fewer fighters lists them, and each is
    looked up among those of the other. So a fighter with very many fights is
    looked up in, not listed once for each of its fights.
    """
    fights = dated_fights(spark, root)
    path = fresh_folder(spark, "meetings")
    meetings(read_table(spark, root, "bout_store"), fights).write.parquet(path)
    met = spark.read.parquet(path)
    known = met.groupBy("own").agg(F.count(F.lit(1)).alias("n"))
    pairs = fights.filter((F.col("red_id") != F.col("blue_id")) & F.col("date").isNotNull())
    for side in ("red", "blue"):
        pairs = pairs.join(known.toDF(f"{side}_id", f"{side}_n"), f"{side}_id")
    red_lists = F.col("red_n") <= F.col("blue_n")
    pairs = pairs.select(
        "id", "date", "red_id", "blue_id", red_lists.alias("red_lists"),
        F.when(red_lists, F.col("red_id")).otherwise(F.col("blue_id")).alias("lister"),
        F.when(red_lists, F.col("blue_id")).otherwise(F.col("red_id")).alias("owner"),
    )
    listed = pairs.join(met.toDF("lister", "opponent", "first", "listed"), "lister")
    listed = listed.filter((F.col("first") < F.col("date")) & (F.col("opponent") != F.col("owner")) & (F.col("opponent") != F.col("lister"))).drop("first")
    both = listed.join(met.toDF("owner", "opponent", "first", "found"), ["owner", "opponent"]).filter(F.col("first") < F.col("date"))

    def total(days, column):
        earlier = F.filter(days, lambda day: day["date"] < F.col("date"))
        return F.aggregate(earlier, F.lit(0).cast("bigint"), lambda n, day: n + day[column]).alias(column)

    red, blue = (F.when(F.col("red_lists") == own, F.col("listed")).otherwise(F.col("found")) for own in (True, False))
    return both.select(
        "id", "opponent", "red_id", "blue_id",
        *[total(days, column).alias(f"{side}_{column}") for side, days in (("red", red), ("blue", blue)) for column in ("wins", "losses")],
    )


# ------------------------------------------------------------------- ranking


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def rank_fighters(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``id, wins, losses, score`` of every fighter and opponent; the scores add up to 1.

    A fighter passes ``damping`` of its score on to those who beat it, in equal
    parts per loss; what unbeaten fighters would pass on, and the rest, is
    shared by all alike. That common share only scales the scores, so they are
    found without it, as ``s = 1 + damping * (what losers pass on)``, and
    divided by their sum. Rounds go on until the last one added less than
    ``tolerance`` of the total; each adds at most ``damping`` of the one
    before, so they end. Every few rounds the scores are written to a table,
    which bounds both the plan and what a lost executor costs.
    """
    sides = edges.filter(F.col("result").isin("win", "loss"))
    is_win = F.col("result") == "win"
    wins = sides.select(
        "fight",
        F.when(is_win, F.col("fighter")).otherwise(F.col("opponent")).alias("winner"),
        F.when(is_win, F.col("opponent")).otherwise(F.col("fighter")).alias("loser"),
    ).dropna(subset=["winner", "loser"]).distinct()
    pairs = _saved(wins.groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("n")), "ranking-pairs")
    won = pairs.groupBy(F.col("winner").alias("id")).agg(F.sum("n").alias("wins"))
    lost = pairs.groupBy(F.col("loser").alias("id")).agg(F.sum("n").alias("losses"))
    ids = edges.select(F.explode(F.array("fighter", "opponent")).alias("id")).filter(F.col("id").isNotNull()).distinct()
    zero = F.lit(0).cast("bigint")
    fighters = _saved(ids.join(won, "id", "left").join(lost, "id", "left").select(
        "id", F.coalesce("wins", zero).alias("wins"), F.coalesce("losses", zero).alias("losses")
    ), "ranking-fighters")

    # Where a score goes in one round: a part to each winner, and all of it to its owner, who keeps it.
    parts = pairs.withColumnRenamed("loser", "id").join(lost, "id").select(
        "id", F.col("winner").alias("to"), (F.lit(damping) * F.col("n") / F.col("losses")).alias("part")
    )
    kept = fighters.select("id", F.col("id").alias("to"), F.lit(None).cast("double").alias("part"))
    moves = _saved(parts.unionByName(kept), "ranking-moves")

    # ``added`` is what the latest round added to the score.
    scores = fighters.select("id", F.lit(1.0).alias("score"), F.lit(1.0).alias("added"))
    while True:
        total = scores.agg(F.sum("score").alias("score"), F.sum("added").alias("added")).first()
        if not total["score"] or total["added"] <= tolerance * total["score"]:
            break
        for _ in range(ROUNDS_PER_TABLE):
            gain = F.coalesce(F.col("part") * F.col("added"), F.lit(0.0))
            own = F.when(F.col("part").isNull(), F.col("score")).otherwise(0.0)
            scores = scores.join(moves, "id").groupBy(F.col("to").alias("id")).agg(
                F.sum(own + gain).alias("score"), F.sum(gain).alias("added")
            )
        scores = _saved(scores, "ranking")
    share = (F.col("score") / F.lit(total["score"])).alias("score")
    return fighters.join(scores, "id").select("id", "wins", "losses", share)


def fighter_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Fighters ranked by whom they beat, over the whole network of stored results."""
    return rank_fighters(read_table(spark, root, "bout_store"))
