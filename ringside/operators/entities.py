"""Records of the five page kinds, extracted from the latest good captures.

Each kind has a fixed set of picks (what to pull from the page) and a set of
native expressions that turn the raw strings into fields. A page that breaks
the page contract keeps its row with an ``error`` and NULL fields, so callers
can reject it with a reason instead of losing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions.markup import Pick
from ringside.functions.text import clean_text, id_from_url, label_to_key, recode_method, split_record, strip_label
from ringside.operators.captures import latest_capture
from ringside.operators.extract import nonempty_text
from ringside.operators.pages import as_source

EVENT_LISTING = "event_listing"
FIGHTER_LISTING = "fighter_listing"
EVENT = "event"
FIGHT = "fight"
FIGHTER = "fighter"

EVENT_LINKS = (Pick("links", "tr.b-statistics__table-row a.b-link", text=False, attrs=("href",)),)
FIGHTER_LINKS = (
    Pick("links", "tr.b-statistics__table-row td.b-statistics__table-col a.b-link", text=False, attrs=("href",)),
)
EVENT_PICKS = (
    Pick("title", "h2.b-content__title", first=True),
    Pick("date", "li.b-list__box-list-item:nth-child(1)", first=True),
    Pick("location", "li.b-list__box-list-item:nth-child(2)", first=True),
    Pick(
        "rows",
        "tbody.b-fight-details__table-body tr.js-fight-details-click",
        text=False,
        attrs=("data-link",),
        children=(Pick("weight", "td.b-fight-details__table-col.l-page_align_left:nth-of-type(7)", first=True),),
    ),
)
FIGHT_PICKS = (
    Pick(
        "persons",
        ".b-fight-details__person",
        text=False,
        children=(Pick("link", "h3.b-fight-details__person-name a", first=True, text=False, attrs=("href",)),),
    ),
    Pick("title", ".b-fight-details__fight-title", first=True),
    Pick("method", ".b-fight-details__text-item_first", first=True),
    Pick("items", ".b-fight-details__text-item", children=(Pick("label", ".b-fight-details__label", first=True),)),
)
FIGHTER_PICKS = (
    Pick("name", "h2.b-content__title span.b-content__title-highlight", first=True),
    Pick("record", "h2.b-content__title span.b-content__title-record", first=True),
    Pick("items", "div.b-list__info-box ul.b-list__box-list li", children=(Pick("label", "i", first=True),)),
    Pick(
        "rows",
        "table.b-fight-details__table tbody tr.b-fight-details__table-row__hover",
        text=False,
        attrs=("data-link",),
        # The result stands in the first cell, the opponent is the second link of the second.
        children=(Pick("cells", "td", children=(Pick("links", "a", text=False, attrs=("href",), most=2),), most=2),),
    ),
)

# What is pulled from each page kind.
PICKS_OF = {
    EVENT_LISTING: EVENT_LINKS,
    FIGHTER_LISTING: FIGHTER_LINKS,
    EVENT: EVENT_PICKS,
    FIGHT: FIGHT_PICKS,
    FIGHTER: FIGHTER_PICKS,
}

# Profile keys (label_to_key of the page's labels) and the columns they fill.
PROFILE_KEYS = (
    ("height", "height"), ("weight", "weight"), ("reach", "reach"), ("stance", "stance"), ("dob", "dob"),
    ("slpm", "slpm"), ("str. acc.", "str_acc"), ("sapm", "sapm"), ("str. def", "str_def"),
    ("td avg.", "td_avg"), ("td acc.", "td_acc"), ("td def.", "td_def"), ("sub. avg.", "sub_avg"),
)
FIGHTER_COLUMNS = ("id", "name", "win", "loss", "draw", "no_contest") + tuple(c for _, c in PROFILE_KEYS)
EVENT_COLUMNS = ("id", "title", "date", "location")
FIGHT_COLUMNS = ("id", "event", "title", "method", "red_id", "blue_id", "round", "time", "weight")
EDGE_COLUMNS = ("fight", "fighter", "opponent", "result")


def pages_of(pages: DataFrame, kind: str) -> DataFrame:
    """Latest good captures of one page kind (reads only that kind)."""
    return latest_capture(pages, [kind])


def _first_error(*checks) -> Column:
    """The message of the first failing ``(condition, message)`` check, else NULL."""
    expr = None
    for failed, message in checks:
        expr = F.when(failed, F.lit(message)) if expr is None else expr.when(failed, F.lit(message))
    return expr


def _only_if_ok(error: Column, value: Column) -> Column:
    return F.when(error.isNull(), value)


# ---------------------------------------------------------------- listings


def _listing_pages(parsed: DataFrame) -> DataFrame:
    ids = F.transform("links", lambda link: id_from_url(link[ "attr_href"]))
    bad = F.exists("links", lambda link: id_from_url(link["attr_href"]).isNull())
    # A page that could not be read has failed; it is not an empty one.
    error = F.when(F.col("parse_error").isNotNull(), "unreadable page").when(bad, "bad link")
    return parsed.select(
        "url",
        F.regexp_extract("url", r"[?&]page=(\d+)", 1).alias("page_text"),
        F.regexp_extract("url", r"[?&]char=([^&#]*)", 1).alias("letter"),
        F.when(error.isNotNull(), F.array().cast("array<string>")).otherwise(ids).alias("ids"),
        error.alias("error"),
    ).withColumn("page", F.expr("try_cast(page_text as bigint)")).drop("page_text")


def event_listing_pages(pages) -> DataFrame:
    """Per event-listing page: ``url, page, ids`` (in order, repeats kept) and ``error``.

    ``pages`` is the page table or a page source (``ringside.operators.pages``).
    """
    return _listing_pages(as_source(pages).latest(EVENT_LISTING, EVENT_LINKS)).drop("letter")


def fighter_listing_pages(pages) -> DataFrame:
    """Per fighter-listing page: ``url, letter, page, ids`` (distinct, first seen first) and ``error``."""
    listed = _listing_pages(as_source(pages).latest(FIGHTER_LISTING, FIGHTER_LINKS))
    return listed.withColumn("ids", F.array_distinct("ids"))


def explode_listing(listing: DataFrame, *scope) -> DataFrame:
    """One row per listed id; a page without ids keeps one row with ``pos`` and ``id`` NULL."""
    return listing.select(
        *scope, "url", F.posexplode_outer("ids").alias("pos", "id"), "error"
    ).withColumn("pos", F.col("pos").cast("bigint"))


def event_listing(pages: DataFrame) -> DataFrame:
    """``page, url, pos, id, error``: event ids per listing page in order, repeats kept."""
    return explode_listing(event_listing_pages(pages), "page").select("page", "url", "pos", "id", "error")


def fighter_listing(pages: DataFrame) -> DataFrame:
    """``letter, page, url, pos, id, error``: distinct fighter ids per listing page."""
    return explode_listing(fighter_listing_pages(pages), "letter", "page").select(
        "letter", "page", "url", "pos", "id", "error"
    )


# ------------------------------------------------------------------ events


def parse_event_pages(pages) -> DataFrame:
    """Event pages parsed once: ``url, title, date, location, rows``."""
    return as_source(pages).latest(EVENT, EVENT_PICKS)


def detail_columns() -> dict:
    """Columns ``id, title, date, location`` and ``detail_error`` of a parsed event page."""
    title, date, location = (nonempty_text(F.col(c)) for c in ("title", "date", "location"))
    error = _first_error(
        (title.isNull(), "no title"), (date.isNull(), "no date"), (location.isNull(), "no location")
    )
    return {
        "id": id_from_url("url"),
        "title": _only_if_ok(error, clean_text(title)),
        "date": _only_if_ok(error, strip_label(date, "Date:")),
        "location": _only_if_ok(error, strip_label(location, "Location:")),
        "detail_error": error,
    }


def card_columns() -> dict:
    """Columns ``card`` (array of ``fight, weight``) and ``card_error`` of a parsed event page.

    A card without rows is 'empty card'; a row without a fight link or without
    its weight cell is 'bad card row', and the card is then empty. A weight
    cell without text gives ''.
    """
    rows = F.col("rows")
    bad_row = F.exists(rows, lambda r: id_from_url(r["attr_data_link"]).isNull() | r["weight"].isNull())
    error = _first_error((F.size(rows) == 0, "empty card"), (bad_row, "bad card row"))
    card = F.transform(
        rows,
        lambda r: F.struct(
            id_from_url(r["attr_data_link"]).alias("fight"), clean_text(r["weight"]["text"]).alias("weight")
        ),
    )
    empty = F.array().cast("array<struct<fight:string,weight:string>>")
    return {"card": F.when(error.isNull(), card).otherwise(empty), "card_error": error}


def _named(columns: dict, **rename) -> list:
    return [c.alias(rename.get(n, n)) for n, c in columns.items()]


def event_details_from(parsed: DataFrame) -> DataFrame:
    """``id, title, date, location, error``; all three fields are required."""
    return parsed.select(*_named(detail_columns(), detail_error="error"))


def card_entries(parsed: DataFrame) -> DataFrame:
    """Per event page: ``event``, ``card`` and ``error`` (see ``card_columns``)."""
    return parsed.select(id_from_url("url").alias("event"), *_named(card_columns(), card_error="error"))


def event_records_from(parsed: DataFrame, keep=()) -> DataFrame:
    """Details and card of each parsed event page in one pass.

    ``url``, the ``keep`` columns, ``id, title, date, location, card,
    detail_error, card_error`` and ``error``, the first of the two errors.
    """
    details, card = detail_columns(), card_columns()
    return parsed.select(
        "url", *keep, *_named(details), *_named(card),
        F.coalesce(details["detail_error"], card["card_error"]).alias("error"),
    )


def event_card_from(parsed: DataFrame) -> DataFrame:
    """``event, pos, fight, weight, error``: one row per card row, in card order."""
    return card_entries(parsed).select(
        "event", F.posexplode_outer("card").alias("pos", "entry"), "error"
    ).select("event", F.col("pos").cast("bigint").alias("pos"), "entry.fight", "entry.weight", "error")


def event_details(pages: DataFrame) -> DataFrame:
    return event_details_from(parse_event_pages(pages))


def event_card(pages: DataFrame) -> DataFrame:
    return event_card_from(parse_event_pages(pages))


# ------------------------------------------------------------------ fights


def parse_fight_pages(pages) -> DataFrame:
    """Fight pages parsed once: ``url, persons, title, method, items``."""
    return as_source(pages).latest(FIGHT, FIGHT_PICKS)


def info_values(items: Column) -> Column:
    """The first three info items as ``label, value``; the label is cleaned."""
    return F.transform(
        F.slice(items, 1, 3),
        lambda it: F.struct(
            clean_text(it["label"]["text"]).alias("label"),
            strip_label(it["text"], clean_text(it["label"]["text"])).alias("value"),
        ),
    )


def last_labelled(values: Column, label: str) -> Column:
    """Value of the last item labelled exactly ``label``, else ''."""
    hits = F.filter(values, lambda v: v["label"] == label)
    return F.coalesce(F.try_element_at(hits, F.lit(-1))["value"], F.lit(""))


def corners(ids: Column) -> tuple:
    """Red is the first participant, blue the last of the rest (NULL with fewer than two)."""
    return F.get(ids, F.lit(0)), F.when(F.size(ids) > 1, F.try_element_at(ids, F.lit(-1)))


def fight_details_from(parsed: DataFrame, keep=()) -> DataFrame:
    """``id, title, method, red_id, blue_id, round, time, error`` (after the ``keep`` columns).

    What several columns need is worked out first, so that it is worked out once.
    """
    title, method = nonempty_text(F.col("title")), nonempty_text(F.col("method"))
    first_three = F.slice("items", 1, 3)
    read = parsed.select(
        *keep,
        id_from_url("url").alias("id"),
        title.alias("title"),
        method.alias("method"),
        F.transform("persons", lambda p: id_from_url(p["link"]["attr_href"])).alias("person_ids"),
        F.size("items").alias("n_items"),
        F.exists(first_three, lambda it: nonempty_text(it["label"]).isNull()).alias("unlabelled"),
        info_values(F.col("items")).alias("info"),
    )
    error = _first_error(
        (F.col("title").isNull(), "no title"),
        (F.col("method").isNull(), "no method"),
        (F.exists("person_ids", lambda i: i.isNull()), "bad participant"),
        (F.col("n_items") == 0, "no info item"),
        (F.col("unlabelled"), "unlabelled info item"),
    )
    checked, ok = read.withColumn("error", error), F.col("error")
    red, blue = corners(F.col("person_ids"))
    return checked.select(
        *keep,
        "id",
        _only_if_ok(ok, clean_text("title")).alias("title"),
        _only_if_ok(ok, recode_method(strip_label("method", "Method:"))).alias("method"),
        _only_if_ok(ok, red).alias("red_id"),
        _only_if_ok(ok, blue).alias("blue_id"),
        _only_if_ok(ok, last_labelled(F.col("info"), "Round:")).alias("round"),
        _only_if_ok(ok, last_labelled(F.col("info"), "Time:")).alias("time"),
        "error",
    )


def fight_details(pages: DataFrame) -> DataFrame:
    return fight_details_from(parse_fight_pages(pages))


# ---------------------------------------------------------------- fighters


def parse_fighter_pages(pages) -> DataFrame:
    """Fighter pages parsed once: ``url, name, record, items, rows``."""
    return as_source(pages).latest(FIGHTER, FIGHTER_PICKS)


def profile_items(items: Column) -> Column:
    """Profile items as ``key, value``, blank keys dropped, in page order."""
    pairs = F.transform(
        items,
        lambda it: F.struct(
            label_to_key(it["label"]["text"]).alias("key"),
            strip_label(it["text"], clean_text(it["label"]["text"])).alias("value"),
        ),
    )
    return F.filter(pairs, lambda kv: kv["key"] != "")


def history_rows(fighter: Column, rows: Column) -> Column:
    """The history rows as ``fight, fighter, opponent, result, has_result``."""

    def edge(r):
        cells = r["cells"]
        opponent_link = F.get(F.get(cells, F.lit(1))["links"], F.lit(1))
        return F.struct(
            id_from_url(r["attr_data_link"]).alias("fight"),
            fighter.alias("fighter"),
            id_from_url(opponent_link["attr_href"]).alias("opponent"),
            clean_text(F.get(cells, F.lit(0))["text"]).alias("result"),
            nonempty_text(F.get(cells, F.lit(0))).isNotNull().alias("has_result"),
        )

    return F.transform(rows, edge)


def history_edges(edges: Column) -> Column:
    """``history_rows`` as ``fight, fighter, opponent, result``, or NULL if any row is bad."""
    complete = F.forall(
        edges, lambda e: e["fight"].isNotNull() & e["opponent"].isNotNull() & e["has_result"]
    )
    return F.when(
        complete,
        F.transform(edges, lambda e: F.struct(*[e[c].alias(c) for c in EDGE_COLUMNS])),
    )


def first_value(pairs: Column, key: str) -> Column:
    """Value of the first ``key, value`` pair with this key, NULL when there is none."""
    return F.get(pairs["value"], F.array_position(pairs["key"], key).cast("int") - 1)


def fighter_records_from(parsed: DataFrame, keep=()) -> DataFrame:
    """Per fighter page: the profile columns, ``error`` and ``history``.

    ``history`` is the array of edges, empty for a page without history rows
    and NULL when one bad row voided it; it is NULL too when the profile failed.
    What several columns need is worked out first, so that it is worked out once.
    """
    name, record = nonempty_text(F.col("name")), nonempty_text(F.col("record"))
    read = parsed.select(
        *keep,
        id_from_url("url").alias("id"),
        name.alias("name"),
        record.alias("record"),
        F.size("items").alias("n_items"),
        F.exists("items", lambda it: nonempty_text(it["label"]).isNull()).alias("unlabelled"),
        # The last item of a label counts, so they are turned round.
        F.reverse(profile_items(F.col("items"))).alias("pairs"),
        history_rows(id_from_url("url"), F.col("rows")).alias("edges"),
    )
    split = split_record("record")
    error = _first_error(
        (F.col("name").isNull(), "no name"),
        (F.col("record").isNull(), "no record"),
        (split["error"].isNotNull(), "bad record"),
        (F.col("n_items") == 0, "no profile item"),
        (F.col("unlabelled"), "unlabelled profile item"),
    )
    checked, ok = read.withColumn("error", error), F.col("error")
    return checked.select(
        *keep,
        "id",
        _only_if_ok(ok, clean_text("name")).alias("name"),
        *[_only_if_ok(ok, split[c]).alias(c) for c in ("win", "loss", "draw", "no_contest")],
        *[_only_if_ok(ok, first_value(F.col("pairs"), key)).alias(column) for key, column in PROFILE_KEYS],
        "error",
        _only_if_ok(ok, history_edges(F.col("edges"))).alias("history"),
    )


def fighter_records(pages: DataFrame) -> DataFrame:
    return fighter_records_from(parse_fighter_pages(pages))


def fighter_profile_from(records: DataFrame) -> DataFrame:
    return records.select(*FIGHTER_COLUMNS, "error")


def fighter_history_from(records: DataFrame) -> DataFrame:
    """``fight, fighter, opponent, result, pos`` of fighters whose profile passed.

    Others have no history. Their one empty row is dropped afterwards: a condition
    on ``history`` itself would make Spark work it out once more.
    """
    edges = records.select(F.posexplode_outer("history").alias("pos", "edge")).filter(F.col("pos").isNotNull())
    return edges.select(
        *[F.col("edge")[c].alias(c) for c in EDGE_COLUMNS], F.col("pos").cast("bigint").alias("pos")
    )


def voided_histories_from(records: DataFrame) -> DataFrame:
    """Fighters whose profile passed but whose history one bad row voided."""
    return records.filter(F.col("error").isNull() & F.col("history").isNull()).select(
        F.col("id").alias("fighter"), F.lit("bad history row").alias("reason")
    )


def fighter_profile(pages: DataFrame) -> DataFrame:
    return fighter_profile_from(fighter_records(pages))


def fighter_history(pages: DataFrame) -> DataFrame:
    return fighter_history_from(fighter_records(pages))
