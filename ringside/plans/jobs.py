"""Jobs over a crawl root: each reads the tables under ``root`` and returns a DataFrame.

A crawl root holds ``site_pages`` (one row per capture of a page), the tables
an earlier run stored (``card_store``, ``fight_store``, ``fighter_store``,
``bout_store``), queued ``profile_patches`` and the ``page_kinds`` lookup of
URL templates. Every job takes ``(spark, root)``; jobs that write results
write them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.functions.text import (
    clean_text, decimal_number, height_inches, label_to_key, leading_number, merge_attributes, month_day_year, recode_method, whole_number,
)
from ringside.operators import captures as C
from ringside.operators import entities as E
from ringside.operators import extract as X
from ringside.operators import frontier as FR
from ringside.operators import reshape as R
from ringside.operators import tables as T
from ringside.plans import ingest as I
from ringside.sources.keyed_tables import change_keyed_table, create_keyed_table, read_keyed_table
from ringside.sources.tables import fresh_folder, read_pages, read_table

FIGHTER_STORE_COLUMNS = E.FIGHTER_COLUMNS


def _pages(spark, root):
    return read_pages(spark, root)


def _kinds(spark, root):
    return read_table(spark, root, "page_kinds")


# ------------------------------------------------------------- captures


# Each ``*_SQL`` constant states a job's result in plain SQL over the tables of
# a crawl root, registered as views under their names; tests compare the two.

LATEST_CAPTURES_SQL = """
SELECT url, kind, page_id, fetched_at, html, n_captures
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY url) AS n_captures,
        row_number() OVER (
            PARTITION BY url
            ORDER BY (status = 200 AND html IS NOT NULL AND html <> '') DESC, fetched_at DESC, page_id DESC
        ) AS rn
    FROM site_pages
)
WHERE rn = 1 AND status = 200 AND html IS NOT NULL AND html <> ''
"""


def latest_captures(spark: SparkSession, root: str) -> DataFrame:
    """The latest good capture of every URL, with its number of captures."""
    return C.latest_capture(_pages(spark, root))


FAILED_CAPTURES_SQL = """
SELECT url, kind, attempts, last_status, last_fetched_at
FROM (
    SELECT url, kind, status AS last_status, fetched_at AS last_fetched_at,
        count(*) OVER (PARTITION BY url) AS attempts,
        max(CASE WHEN status = 200 AND html IS NOT NULL AND html <> '' THEN 1 ELSE 0 END)
            OVER (PARTITION BY url) AS any_good,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM site_pages
)
WHERE rn = 1 AND any_good = 0
"""


def failed_captures(spark: SparkSession, root: str) -> DataFrame:
    """URLs that must be fetched again: none of their captures succeeded."""
    return C.capture_failures(_pages(spark, root))


FIGHT_PAGE_LOOKUP_SQL = """
WITH requests AS (
    SELECT DISTINCT 'http://stats.example/fight-details/' || id AS url FROM fight_store
),
best AS (
    SELECT url, page_id, html FROM (
        SELECT url, page_id, html,
            row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM site_pages
        WHERE status = 200 AND html IS NOT NULL AND html <> ''
    ) WHERE rn = 1
),
seen AS (SELECT DISTINCT url FROM site_pages)
SELECT r.url, b.page_id, b.html,
    CASE WHEN b.url IS NOT NULL THEN NULL WHEN s.url IS NOT NULL THEN 'unavailable' ELSE 'absent' END AS error
FROM requests r
LEFT JOIN best b ON b.url = r.url
LEFT JOIN seen s ON s.url = r.url
"""


def fight_page_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The page of every stored fight; a missing page is an error, not a gap."""
    ids = read_table(spark, root, "fight_store").select("id").distinct()
    urls = I.entity_urls(ids, _kinds(spark, root), E.FIGHT).select("url")
    return C.page_lookup(urls, _pages(spark, root), [E.FIGHT])


PAGE_IDS_SQL = """
SELECT url,
    CASE WHEN url IS NULL OR url = '' THEN NULL ELSE regexp_extract(rtrim(url, '/'), '[^/]*$') END AS id,
    CASE WHEN url IS NULL OR url = '' THEN 'no url' END AS error
FROM (SELECT DISTINCT url FROM site_pages)
"""


def page_ids(spark: SparkSession, root: str) -> DataFrame:
    """The id at the end of each captured URL."""
    return C.url_ids(_pages(spark, root))


EVENT_LISTING_FRONTIER_SQL = """
WITH numbered AS (
    SELECT CAST(substr(url, length('http://stats.example/statistics/events/completed?page=') + 1) AS BIGINT) AS n
    FROM site_pages
    WHERE starts_with(url, 'http://stats.example/statistics/events/completed?page=')
      AND regexp_matches(substr(url, length('http://stats.example/statistics/events/completed?page=') + 1), '^[0-9]+$')
),
frontier AS (
    SELECT unnest(generate_series(1, (SELECT max(n) FROM numbered))) AS page
),
good AS (
    SELECT DISTINCT url FROM site_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT f.page, 'http://stats.example/statistics/events/completed?page=' || f.page AS url,
    g.url IS NOT NULL AS captured
FROM frontier f
LEFT JOIN good g ON g.url = 'http://stats.example/statistics/events/completed?page=' || f.page
"""


def event_listing_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Event-listing URLs 1..highest captured page, flagged when captured well."""
    return FR.event_page_frontier(_pages(spark, root), _kinds(spark, root))


FIGHTER_LISTING_FRONTIER_SQL = """
WITH letters AS (
    SELECT chr(CAST(97 + i AS INTEGER)) AS letter,
        'http://stats.example/statistics/fighters?char=' || chr(CAST(97 + i AS INTEGER)) || '&page=' AS prefix
    FROM range(26) t(i)
),
numbered AS (
    SELECT l.letter, CAST(substr(p.url, length(l.prefix) + 1) AS BIGINT) AS n
    FROM site_pages p JOIN letters l ON starts_with(p.url, l.prefix)
    WHERE regexp_matches(substr(p.url, length(l.prefix) + 1), '^[0-9]+$')
),
tops AS (
    SELECT l.letter, l.prefix, coalesce(max(n.n), 1) AS m
    FROM letters l LEFT JOIN numbered n ON n.letter = l.letter
    GROUP BY l.letter, l.prefix
),
frontier AS (
    SELECT letter, prefix, unnest(generate_series(1, m)) AS page FROM tops
),
good AS (
    SELECT DISTINCT url FROM site_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT f.letter, f.page, f.prefix || f.page AS url, g.url IS NOT NULL AS captured
FROM frontier f LEFT JOIN good g ON g.url = f.prefix || f.page
"""


def fighter_listing_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Fighter-listing URLs of every letter a-z, pages 1..its highest captured page."""
    return FR.fighter_page_frontier(_pages(spark, root), _kinds(spark, root))


STORED_ENTITY_URLS_SQL = """
WITH ids AS (
    SELECT DISTINCT 'event' AS kind, id FROM card_store
    UNION SELECT DISTINCT 'fight', id FROM fight_store
    UNION SELECT DISTINCT 'fighter', id FROM fighter_store
),
urls AS (
    SELECT i.kind, i.id, k.base_url || replace(k.path, '{id}', i.id) AS url
    FROM ids i JOIN page_kinds k ON k.kind = i.kind
),
good AS (
    SELECT DISTINCT url FROM site_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT u.kind, u.id, u.url, g.url IS NOT NULL AS captured
FROM urls u LEFT JOIN good g ON g.url = u.url
"""


def stored_entity_urls(spark: SparkSession, root: str) -> DataFrame:
    """The page URL of every stored event, fight and fighter, and whether it was captured well."""
    ids = (
        read_table(spark, root, "card_store").select(F.lit("event").alias("kind"), "id")
        .unionByName(read_table(spark, root, "fight_store").select(F.lit("fight").alias("kind"), "id"))
        .unionByName(read_table(spark, root, "fighter_store").select(F.lit("fighter").alias("kind"), "id"))
        .distinct()
    )
    urls = I.entity_url_table(ids, _kinds(spark, root))
    good = _pages(spark, root).filter(C.is_good()).select("url").distinct().withColumn("_good", F.lit(True))
    return urls.join(good, "url", "left").select(
        "kind", "id", "url", F.coalesce("_good", F.lit(False)).alias("captured")
    )


# ---------------------------------------------------- selector extraction


def listing_matches(spark, root, selector="tr.b-statistics__table-row a.b-link") -> DataFrame:
    """Every match of a selector on the listing pages, in document order."""
    pages = C.latest_capture(_pages(spark, root), [E.EVENT_LISTING, E.FIGHTER_LISTING])
    return X.extract_all(pages, selector)


def first_matches(spark, root, selector="h2.b-content__title") -> DataFrame:
    """Text of the first match of a selector on every page."""
    return X.extract_first(C.latest_capture(_pages(spark, root)), selector)


def match_attributes(spark, root, selector="tr.js-fight-details-click", attribute="data-link") -> DataFrame:
    """An attribute of every selector match on event and fighter pages."""
    pages = C.latest_capture(_pages(spark, root), [E.EVENT, E.FIGHTER])
    return X.extract_attribute(pages, selector, attribute)


def match_texts(spark, root, selector=".b-fight-details__fight-title") -> DataFrame:
    """Untrimmed text of the first selector match on fight pages."""
    return X.extract_text(C.latest_capture(_pages(spark, root), [E.FIGHT]), selector)


# -------------------------------------------------------------- entities


def event_listing(spark, root) -> DataFrame:
    return E.event_listing(_pages(spark, root))


def fighter_listing(spark, root) -> DataFrame:
    return E.fighter_listing(_pages(spark, root))


def event_details(spark, root) -> DataFrame:
    return E.event_details(_pages(spark, root))


def event_card(spark, root) -> DataFrame:
    return E.event_card(_pages(spark, root))


def fight_details(spark, root) -> DataFrame:
    return E.fight_details(_pages(spark, root))


def fighter_profile(spark, root) -> DataFrame:
    return E.fighter_profile(_pages(spark, root))


def fighter_history(spark, root) -> DataFrame:
    """Fight histories as edges; fighters whose history was voided are reported.

    The report of voided histories is written under the work folder and its
    path is kept in the session conf ``ringside.last_voided_report``.
    """
    records = I.all_fighter_records(_pages(spark, root))
    staged = fresh_folder(spark, "fighter-records")
    records.write.parquet(staged)
    records = spark.read.parquet(staged)
    report = fresh_folder(spark, "voided-histories")
    E.voided_histories_from(records).write.parquet(report)
    spark.conf.set("ringside.last_voided_report", report)
    return E.fighter_history_from(records)


def stance_bout_summary(spark, root) -> DataFrame:
    """Fighters, bouts and wins per stance, straight from the fighter pages."""
    return I.stance_summary(I.all_fighter_records(_pages(spark, root)))


def record_consistency(spark, root) -> DataFrame:
    """Per passing fighter page, its record counts against the results of its fight history."""
    return I.record_check(I.all_fighter_records(_pages(spark, root)))


# ------------------------------------------------------------- frontiers


def visited_listing_pages(spark, root) -> DataFrame:
    """The listing pages the crawl visits, per listing (events, or one letter)."""
    pages = _pages(spark, root)
    rows = I.event_listing_rows(pages).drop("ids").unionByName(
        I.fighter_listing_rows(pages).drop("ids", "letter")
    )
    return I.visited(rows).select("listing", "page", "n_ids", "failed")


def listed_events_known(spark, root, update: bool = False) -> DataFrame:
    """Each listed event id flagged when it is already stored."""
    listed = E.event_listing(_pages(spark, root)).filter(F.col("error").isNull() & F.col("id").isNotNull())
    flagged = FR.mark_known(listed.select("url", "pos", "id"), read_table(spark, root, "card_store"), update)
    return flagged.select("url", "pos", "id", "known")


def _listed_fighter_ids(spark, root):
    listed = E.fighter_listing(_pages(spark, root))
    return listed.filter(F.col("error").isNull() & F.col("id").isNotNull()).select("letter", "page", "url", "pos", "id")


def unstored_listed_fighters(spark, root) -> DataFrame:
    """Listed fighter ids that are not stored, wherever they stand on the page."""
    kept = FR.skip_known(_listed_fighter_ids(spark, root), read_table(spark, root, "fighter_store"))
    return kept.select("letter", "page", "pos", "id")


def fighters_before_first_known(spark, root) -> DataFrame:
    """Per listing page, the fighter ids before the first stored one."""
    kept = FR.take_until_known(
        _listed_fighter_ids(spark, root), read_table(spark, root, "fighter_store"), ["url"]
    )
    return kept.select("letter", "page", "pos", "id")


# ------------------------------------------------------------ reshaping


def fight_round_time(spark, root) -> DataFrame:
    """Round and time of each fight page from its first three labelled info items."""
    return R.round_time_pivot(E.parse_fight_pages(_pages(spark, root)))


def profile_label_keys(spark, root) -> DataFrame:
    """Each distinct profile label on fighter pages with its key."""
    return R.profile_labels(E.parse_fighter_pages(_pages(spark, root)))


def profile_item_keys(spark, root) -> DataFrame:
    """Profile items with a non-blank key, per fighter page."""
    return R.labelled_items(E.parse_fighter_pages(_pages(spark, root)))


def _card_and_fights(spark, root):
    pages = _pages(spark, root)
    records = I.event_records(pages)
    fights = I.fight_records(pages).filter(F.col("error").isNull()).drop("url", "error")
    return I.card_table(records), fights


def card_fight_pairs(spark, root) -> DataFrame:
    """The n-th passing fight of each event with the n-th weight class of its card."""
    cards, fights = _card_and_fights(spark, root)
    return R.positional_join(cards, fights.select(F.col("id").alias("fight")).distinct(), "event", "pos", "fight", "weight")


def card_fight_details(spark, root) -> DataFrame:
    """Card entries joined to the passing fight pages, stamped with the event id."""
    cards, fights = _card_and_fights(spark, root)
    joined = cards.join(fights, cards["fight"] == fights["id"])
    return joined.select("event", "pos", "id", "title", "method", "red_id", "blue_id", "round", "time")


STORED_CORNERS_SQL = """
SELECT fight,
    arg_min(fighter, line_no) AS red_id,
    CASE WHEN count(*) > 1 THEN arg_max(fighter, line_no) END AS blue_id,
    count(*) AS n
FROM bout_store
GROUP BY fight
"""


def stored_corners(spark, root) -> DataFrame:
    """Corners from the stored edges of each fight, in insertion order."""
    return R.corner_pivot(read_table(spark, root, "bout_store"))


OPPONENTS_FIRST_SEEN_SQL = """
SELECT fighter, opponent, first_line_no,
    row_number() OVER (PARTITION BY fighter ORDER BY first_line_no, opponent) - 1 AS rank
FROM (SELECT fighter, opponent, min(line_no) AS first_line_no FROM bout_store GROUP BY fighter, opponent)
"""


def opponents_first_seen(spark, root) -> DataFrame:
    """Each fighter's distinct opponents in order of first appearance."""
    return R.distinct_first_seen(read_table(spark, root, "bout_store"))


FIRST_EDGES_SQL = """
SELECT fighter, rank, fight, opponent, result, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY fighter ORDER BY line_no) - 1 AS rank FROM bout_store)
WHERE rank < 3
"""


def first_edges(spark, root, n: int = 3) -> DataFrame:
    """The first ``n`` stored edges of each fighter in insertion order."""
    ranked = R.first_n_per_group(read_table(spark, root, "bout_store"), n)
    return ranked.select("fighter", "rank", "fight", "opponent", "result", "line_no")


FIRST_STORED_FIGHTS_SQL = """
SELECT id, event, title, method, red_id, blue_id, round, time, weight, line_no, copies
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY id) AS copies,
        row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
    FROM fight_store
)
WHERE rn = 1
"""


def first_stored_fights(spark, root) -> DataFrame:
    """The first stored row of each fight id, with its number of copies."""
    return T.first_per_key(read_table(spark, root, "fight_store"), "id", "line_no", count="copies")


RECODED_METHODS_SQL = """
SELECT line_no, method AS method_in, CASE WHEN method = 'Other' THEN 'DRAW' ELSE method END AS method_out
FROM fight_store
"""


def recoded_methods(spark, root) -> DataFrame:
    """Stored methods with the site's 'Other' recoded to 'DRAW'."""
    fights = read_table(spark, root, "fight_store")
    return fights.select("line_no", F.col("method").alias("method_in"), recode_method("method").alias("method_out"))


# The character class lists the white space of Python's str.split in RE2 syntax.
CLEANED_NAMES_SQL = r"""
SELECT line_no,
    trim(trim(replace(replace(
        trim(regexp_replace(coalesce(name, ''),
            '[\t-\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
            ' ', 'g'), ' '),
        '(', ''), ')', ''), '"'), '''') AS cleaned
FROM fighter_store
"""


def cleaned_names(spark, root) -> DataFrame:
    """Stored fighter names normalised as extracted text is."""
    return R.clean_column(read_table(spark, root, "fighter_store"), "name")


PIVOT_LABELS = ("name", "height", "weight", "reach", "stance", "dob", "slpm", "str_acc", "td_def", "win", "loss")

PATCH_PIVOT_SQL = """
WITH items AS (
    SELECT fighter_id, seq, patch_id, unnest(map_entries(changes)) AS item FROM profile_patches
),
last AS (
    SELECT fighter_id, item.key AS label, item.value AS value FROM (
        SELECT *, row_number() OVER (PARTITION BY fighter_id, item.key ORDER BY seq DESC, patch_id DESC) AS rn
        FROM items
    ) WHERE rn = 1
),
counts AS (SELECT fighter_id, count(*) AS n_items FROM items GROUP BY fighter_id),
fighters AS (SELECT DISTINCT fighter_id FROM profile_patches)
SELECT f.fighter_id, {columns}, coalesce(c.n_items, 0) AS n_items
FROM fighters f
LEFT JOIN last l ON l.fighter_id = f.fighter_id
LEFT JOIN counts c ON c.fighter_id = f.fighter_id
GROUP BY f.fighter_id, c.n_items
""".format(columns=", ".join(f"max(CASE WHEN l.label = '{c}' THEN l.value END) AS {c}" for c in PIVOT_LABELS))


def patch_pivot(spark, root) -> DataFrame:
    """Queued profile changes as one column per label, the last change winning."""
    return R.attribute_pivot(read_table(spark, root, "profile_patches"), PIVOT_LABELS)


def merged_profiles(spark, root) -> DataFrame:
    """Stored fighter fields, ``line_no`` included, merged with each fighter's last patch; the patch wins but not on id."""
    stored = T.first_per_key(read_table(spark, root, "fighter_store"), "id", "line_no")
    fields = F.create_map(*[x for c in stored.columns for x in (F.lit(c), F.col(c).cast("string"))])
    left = stored.select("id", F.map_filter(fields, lambda k, v: v.isNotNull()).alias("left"))
    patches = read_table(spark, root, "profile_patches")
    last = patches.groupBy("fighter_id").agg(F.max_by("changes", F.struct("seq", "patch_id")).alias("right"))
    joined = left.join(last, left["id"] == last["fighter_id"], "left")
    return joined.select("id", merge_attributes("left", "right").alias("merged"))


# ---------------------------------------------------------- table ops


DEFAULT_SELECTION = ("line_no", "id", "name", "str_acc")
DEFAULT_DROPPED = ("td_avg", "td_acc", "td_def", "sub_avg")

SELECTED_FIGHTER_COLUMNS_SQL = "SELECT line_no, id, name, str_acc FROM fighter_store"

FIGHTERS_WITHOUT_COLUMNS_SQL = "SELECT * EXCLUDE (td_avg, td_acc, td_def, sub_avg) FROM fighter_store"


def selected_fighter_columns(spark, root, names=DEFAULT_SELECTION) -> DataFrame:
    """Stored fighters projected onto the named columns."""
    return T.select_columns(read_table(spark, root, "fighter_store"), names)


def fighters_without_columns(spark, root, names=DEFAULT_DROPPED) -> DataFrame:
    """Stored fighters without the named columns."""
    return T.drop_columns(read_table(spark, root, "fighter_store"), names)


UPDATED_FIGHTER_SQL = """
WITH target AS (SELECT arg_min(id, line_no) AS id FROM fighter_store)
SELECT line_no, f.id, name,
    CASE WHEN f.id = t.id THEN 'Switch' ELSE stance END AS stance,
    CASE WHEN f.id = t.id THEN '--' ELSE reach END AS reach
FROM fighter_store f CROSS JOIN target t
"""


def updated_fighter(spark, root, fighter_id=None, changes=None) -> DataFrame:
    """Stored fighters after setting columns on every row of one id.

    By default the id of the first stored row gets stance 'Switch' and reach '--'.
    """
    fighters = read_table(spark, root, "fighter_store")
    if fighter_id is None:
        fighter_id = fighters.orderBy("line_no").select("id").first()["id"]
    changes = changes or {"stance": "Switch", "reach": "--"}
    updated = T.update_by_key(fighters, fighter_id, changes)
    return updated.select("line_no", "id", "name", "stance", "reach")


_PATCHABLE = [c for c in FIGHTER_STORE_COLUMNS if c != "id"] + ["line_no"]

PATCHED_FIGHTERS_SQL = """
WITH items AS (
    SELECT patch_id, fighter_id, seq, unnest(map_entries(changes)) AS item FROM profile_patches
),
refused AS (
    SELECT patch_id FROM items WHERE item.key NOT IN ({allowed})
    UNION SELECT patch_id FROM profile_patches WHERE fighter_id NOT IN (SELECT id FROM fighter_store)
),
last AS (
    SELECT fighter_id, item.key AS col, item.value AS value FROM (
        SELECT *, row_number() OVER (PARTITION BY fighter_id, item.key ORDER BY seq DESC, patch_id DESC) AS rn
        FROM items WHERE patch_id NOT IN (SELECT patch_id FROM refused)
    ) WHERE rn = 1
),
wide AS (
    SELECT fighter_id, {wide} FROM last GROUP BY fighter_id
)
SELECT f.id, {patched}, f.line_no
FROM fighter_store f LEFT JOIN wide w ON w.fighter_id = f.id
""".format(
    allowed=", ".join(f"'{c}'" for c in _PATCHABLE),
    wide=", ".join(
        f"bool_or(col = '{c}') AS has_{c}, max(CASE WHEN col = '{c}' THEN value END) AS new_{c}"
        for c in FIGHTER_STORE_COLUMNS if c != "id"
    ),
    patched=", ".join(
        f"CASE WHEN w.has_{c} THEN w.new_{c} ELSE f.{c} END AS {c}" for c in FIGHTER_STORE_COLUMNS if c != "id"
    ),
)


def accepted_patches(spark, root, stored: DataFrame) -> DataFrame:
    """The queued patches that can apply to ``stored``; the others are written to a folder of their own, with the reason."""
    checked = T.validate_patches(read_table(spark, root, "profile_patches"), stored)
    staged = fresh_folder(spark, "patch-check")
    checked.write.parquet(staged)
    checked = spark.read.parquet(staged)
    checked.filter(F.col("reason").isNotNull()).write.parquet(fresh_folder(spark, "refused-patches"))
    return checked.filter(F.col("reason").isNull())


def patched_fighters(spark, root) -> DataFrame:
    """Stored fighters after the valid queued patches; refused patches are quarantined.

    Every patch is validated before any is applied. The patched table and the
    refused patches are written to new folders; the patched table is returned.
    """
    stored = read_table(spark, root, "fighter_store")
    patched = T.apply_patches(stored, accepted_patches(spark, root, stored))
    out = fresh_folder(spark, "patched-fighters")
    patched.write.parquet(out)
    return spark.read.parquet(out)


def patched_parts(spark, root) -> DataFrame:
    """Stored fighters after the valid patches, in a keyed table of which only parts with a patched fighter are written again."""
    table = fresh_folder(spark, "keyed-fighters")
    create_keyed_table(read_table(spark, root, "fighter_store"), table)
    accepted = accepted_patches(spark, root, read_keyed_table(spark, table))
    change_keyed_table(spark, table, accepted.select("fighter_id"), lambda rows: T.apply_patches(rows, accepted))
    return read_keyed_table(spark, table)


PATCH_NET_CHANGES_SQL = """
WITH entries AS (
    SELECT fighter_id, seq, patch_id, e.key AS "column", e.value AS value
    FROM (SELECT fighter_id, seq, patch_id, unnest(map_entries(changes)) AS e FROM profile_patches)
)
SELECT fighter_id, "column", value, changes
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY fighter_id, "column" ORDER BY seq DESC, patch_id DESC) AS rn,
        count(*) OVER (PARTITION BY fighter_id, "column") AS changes
    FROM entries
)
WHERE rn = 1
"""


def patch_net_changes(spark, root) -> DataFrame:
    """Per fighter and column, the value the whole queue of patches leaves and how many named it.

    This is the batch update itself, before any check against the stored
    table: reviewers see what a batch would set before it is applied.
    """
    return T.net_changes(read_table(spark, root, "profile_patches"))


EDGE_INTEGRITY_SQL = """
WITH edges AS (SELECT DISTINCT fight, fighter, opponent, result FROM bout_store),
mirrored AS (
    SELECT e.fight, e.fighter, e.opponent, e.result,
        count(m.result) AS n,
        bool_and(coalesce(
            CASE e.result WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' WHEN 'draw' THEN 'draw' WHEN 'nc' THEN 'nc' END
            = m.result, false)) AS agrees
    FROM edges e
    LEFT JOIN edges m ON m.fight = e.fight AND m.fighter = e.opponent AND m.opponent = e.fighter
    GROUP BY ALL
)
SELECT fight, fighter, opponent, result,
    opponent IN (SELECT id FROM fighter_store) AS opponent_stored,
    n > 0 AS mirrored,
    CASE WHEN n > 0 THEN agrees END AS mirror_agrees
FROM mirrored
"""


def edge_integrity(spark, root) -> DataFrame:
    """Stored edges checked against the fighters table and against their mirrored edges."""
    return T.edge_integrity(read_table(spark, root, "bout_store"), read_table(spark, root, "fighter_store"))


TYPED_FIGHTERS_SQL = r"""
SELECT line_no, id, name,
    TRY_CAST(trim(win) AS BIGINT) AS win,
    TRY_CAST(trim(loss) AS BIGINT) AS loss,
    TRY_CAST(trim(draw) AS BIGINT) AS draw,
    TRY_CAST(trim(no_contest) AS BIGINT) AS no_contest,
    TRY_CAST(regexp_extract(trim(height), '^(\d+)'' *(\d+)"?$', 1) AS BIGINT) * 12
        + TRY_CAST(regexp_extract(trim(height), '^(\d+)'' *(\d+)"?$', 2) AS BIGINT) AS height_in,
    TRY_CAST(regexp_extract(trim(weight), '^(\d+) *lbs\.?$', 1) AS BIGINT) AS weight_lbs,
    TRY_CAST(trim(reach) AS DOUBLE) AS reach_in,
    stance,
    coalesce(TRY_CAST(try_strptime(trim(dob), '%b %d, %Y') AS DATE),
             TRY_CAST(try_strptime(trim(dob), '%B %d, %Y') AS DATE)) AS dob,
    TRY_CAST(trim(slpm) AS DOUBLE) AS slpm,
    TRY_CAST(regexp_extract(trim(str_acc), '^(\d+)%$', 1) AS BIGINT) AS str_acc_pct,
    TRY_CAST(trim(sapm) AS DOUBLE) AS sapm,
    TRY_CAST(regexp_extract(trim(str_def), '^(\d+)%$', 1) AS BIGINT) AS str_def_pct,
    TRY_CAST(trim(td_avg) AS DOUBLE) AS td_avg,
    TRY_CAST(regexp_extract(trim(td_acc), '^(\d+)%$', 1) AS BIGINT) AS td_acc_pct,
    TRY_CAST(regexp_extract(trim(td_def), '^(\d+)%$', 1) AS BIGINT) AS td_def_pct,
    TRY_CAST(trim(sub_avg) AS DOUBLE) AS sub_avg
FROM fighter_store
"""


def typed_fighters(spark, root) -> DataFrame:
    """Stored fighters with typed values: counts, inches, pounds, rates, percentages and a birth date.

    Each stored row keeps its ``line_no``; '--' and unreadable text become NULL.
    """
    f = read_table(spark, root, "fighter_store")
    percent = r"^(\d+)%$"
    return f.select(
        "line_no", "id", "name",
        *[whole_number(c).alias(c) for c in ("win", "loss", "draw", "no_contest")],
        height_inches("height").alias("height_in"),
        leading_number("weight", r"^(\d+) *lbs\.?$").alias("weight_lbs"),
        decimal_number("reach").alias("reach_in"),
        "stance",
        month_day_year("dob").alias("dob"),
        decimal_number("slpm").alias("slpm"),
        leading_number("str_acc", percent).alias("str_acc_pct"),
        decimal_number("sapm").alias("sapm"),
        leading_number("str_def", percent).alias("str_def_pct"),
        decimal_number("td_avg").alias("td_avg"),
        leading_number("td_acc", percent).alias("td_acc_pct"),
        leading_number("td_def", percent).alias("td_def_pct"),
        decimal_number("sub_avg").alias("sub_avg"),
    )


def refreshed_events(spark, root, mode: str = "replace") -> DataFrame:
    """Stored events reloaded from fresh pages: replaced by key, or appended as copies."""
    stored = read_table(spark, root, "card_store")
    fresh = E.event_details(_pages(spark, root)).filter(F.col("error").isNull()).select(*E.EVENT_COLUMNS)
    if mode == "replace":
        return T.replace_by_key(stored, fresh)
    if mode == "append":
        return T.append_copies(stored, fresh)
    raise ValueError(f"unknown refresh mode {mode!r}")


# ------------------------------------------------------------- fidelity


def _agreement(table: str, stored: DataFrame, extracted: DataFrame, columns) -> DataFrame:
    joined = stored.alias("s").join(extracted.alias("x"), "id")
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"s.{c}").eqNullSafe(F.col(f"x.{c}")).alias("equal"))
        for c in columns
    ])
    rows = joined.select(F.explode(checks).alias("c")).select("c.column_name", "c.equal")
    return rows.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("compared"), F.count(F.when(F.col("equal"), 1)).alias("equal")
    ).select(F.lit(table).alias("table_name"), "column_name", "compared", "equal",
             F.round(F.col("equal") / F.col("compared"), 4).alias("share_equal"))


def stored_versus_extracted(spark, root) -> DataFrame:
    """How far extraction from stored captures agrees with what the earlier live crawl stored.

    For every entity both stored and captured well, each field extracted now
    is compared with the stored text (first stored row per id): one row per
    table and column with the number compared and the number equal.
    """
    pages = _pages(spark, root)
    events = E.event_details(pages).filter(F.col("error").isNull())
    fights = E.fight_details(pages).filter(F.col("error").isNull())
    fighters = E.fighter_profile(pages).filter(F.col("error").isNull())

    def first(name):
        return T.first_per_key(read_table(spark, root, name), "id", "line_no")

    return (
        _agreement("events", first("card_store"), events, ("title", "date", "location"))
        .unionByName(_agreement("fights", first("fight_store"), fights, ("title", "method", "red_id", "blue_id", "round", "time")))
        .unionByName(_agreement("fighters", first("fighter_store"), fighters, [c for c in E.FIGHTER_COLUMNS if c != "id"]))
    )
