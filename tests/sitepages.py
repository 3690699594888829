"""Made-up pages of the statistics site, rendered for round-trip tests.

Every name, id and value here is invented for the tests. The layout follows
the site's page kinds closely enough for the extractors: the same element
names and classes, plus the noise real pages carry (scripts, comments,
entities, decoy cells).
"""

from __future__ import annotations

import datetime as dt
import html as _html

ROOT = "http://stats.example/"
HEAD = (
    '<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"><title>t</title>'
    '<script>var cfg = {"lazy": true}; if (a < b) { x = "</p>"; }</script>'
    "<style>.b-link{color:#111}</style></head><body>\n<!-- rendered for a test -->\n"
    '<section class="b-statistics__section_details">\n'
)
TAIL = "</section>\n<footer><p>&copy; 2026 &middot; terms &amp; privacy</p></footer>\n</body></html>\n"


def esc(text: str) -> str:
    return _html.escape(text, quote=True)


def event_url(event_id):
    return f"{ROOT}event-details/{event_id}"


def fight_url(fight_id):
    return f"{ROOT}fight-details/{fight_id}"


def fighter_url(fighter_id):
    return f"{ROOT}fighter-details/{fighter_id}"


def event_listing_url(page):
    return f"{ROOT}statistics/events/completed?page={page}"


def fighter_listing_url(letter, page):
    return f"{ROOT}statistics/fighters?char={letter}&page={page}"


def listing_page(links) -> str:
    """A listing table; each link is an href string, or None for a link without href."""
    rows = []
    for href in links:
        attr = "" if href is None else f' href="{esc(href)}"'
        rows.append(
            '<tr class="b-statistics__table-row"><td class="b-statistics__table-col">'
            f'<i class="b-statistics__table-content"><a{attr} class="b-link b-link_style_black">x</a></i></td></tr>'
        )
    if not rows:
        rows.append('<tr class="b-statistics__table-row"><td class="b-statistics__table-col" colspan="2"></td></tr>')
    return HEAD + '<table class="b-statistics__table-events"><tbody>\n' + "\n".join(rows) + "\n</tbody></table>\n" + TAIL


def fighter_listing_page(ids) -> str:
    rows = []
    for fid in ids:
        rows.append(
            '<tr class="b-statistics__table-row">'
            f'<td class="b-statistics__table-col"><a href="{fighter_url(fid)}" class="b-link">first</a></td>'
            f'<td class="b-statistics__table-col"><a href="{fighter_url(fid)}" class="b-link">last</a></td></tr>'
        )
    if not rows:
        rows.append('<tr class="b-statistics__table-row"><td class="b-statistics__table-col"></td></tr>')
    return HEAD + '<table class="b-statistics__table"><tbody>\n' + "\n".join(rows) + "\n</tbody></table>\n" + TAIL


def event_page(title, date, location, card) -> str:
    """``card``: ``(fight_id, weight)`` pairs in card order."""
    rows = []
    for fight_id, weight in card:
        rows.append(
            '<tr class="b-fight-details__table-row b-fight-details__table-row__hover js-fight-details-click" '
            f'data-link="{fight_url(fight_id)}">'
            + '<td class="b-fight-details__table-col"><p>win</p></td>'
            + '<td class="b-fight-details__table-col l-page_align_left"><p>a</p><p>b</p></td>'
            + "".join('<td class="b-fight-details__table-col"><p>0</p></td>' for _ in range(4))
            + f'<td class="b-fight-details__table-col l-page_align_left"><p>\n  {esc(weight)}\n </p></td>'
            + '<td class="b-fight-details__table-col l-page_align_left"><p>KO/TKO</p></td>'
            + '<td class="b-fight-details__table-col"><p>1</p></td></tr>'
        )
    return (
        HEAD
        + f'<h2 class="b-content__title"><span class="b-content__title-highlight"> {esc(title)} </span></h2>\n'
        + '<div class="b-list__info-box"><ul class="b-list__box-list">\n'
        + f'<li class="b-list__box-list-item"><i class="b-list__box-item-title">Date:</i>\n  {esc(date)}\n</li>\n'
        + f'<li class="b-list__box-list-item"><i class="b-list__box-item-title">Location:</i>\n  {esc(location)}\n</li>\n'
        + "</ul></div>\n"
        + '<table class="b-fight-details__table"><tbody class="b-fight-details__table-body">\n'
        + "\n".join(rows)
        + "\n</tbody></table>\n"
        + TAIL
    )


def fight_page(event_id, persons, title, method, items) -> str:
    """``persons``: fighter ids (None for a person without a link); ``items``: ``(label, value)``."""
    people = []
    for fid in persons:
        link = "" if fid is None else f'<a class="b-link" href="{fighter_url(fid)}"> someone </a>'
        people.append(
            '<div class="b-fight-details__person"><i class="b-fight-details__person-status">W</i>'
            f'<div><h3 class="b-fight-details__person-name">{link}</h3></div></div>'
        )
    info = []
    for label, value in items:
        lab = "" if label is None else f'<i class="b-fight-details__label">{esc(label)}</i>'
        info.append(f'<i class="b-fight-details__text-item">\n  {lab}\n  {esc(value)}\n</i>')
    method_html = (
        ""
        if method is None
        else '<i class="b-fight-details__text-item_first"><i class="b-fight-details__label">Method:</i>'
        f"<i> {esc(method)} </i></i>"
    )
    return (
        HEAD
        + f'<h2 class="b-content__title"><a href="{event_url(event_id)}" class="b-link"> e </a></h2>\n'
        + '<div class="b-fight-details__persons">' + "".join(people) + "</div>\n"
        + f'<div class="b-fight-details__fight"><i class="b-fight-details__fight-title"> {esc(title)} </i>\n'
        + '<p class="b-fight-details__text">' + method_html + "\n".join(info) + "</p></div>\n"
        + TAIL
    )


def fighter_page(name, record, items, history) -> str:
    """``items``: ``(label, value)``; ``history``: ``(fight_id, result, opponent_id)``, opponent None for a bad row."""
    lis = "".join(
        f'<li class="b-list__box-list-item"><i class="b-list__box-item-title">{esc(label)}</i>\n  {esc(value)}\n</li>\n'
        for label, value in items
    )
    rows = []
    for fight_id, result, opponent in history:
        second = "" if opponent is None else f'<p><a href="{fighter_url(opponent)}">them</a></p>'
        rows.append(
            f'<tr class="b-fight-details__table-row b-fight-details__table-row__hover" data-link="{fight_url(fight_id)}">'
            f'<td class="b-fight-details__table-col"><p><a class="b-flag"><i>{esc(result)}</i></a></p></td>'
            f'<td class="b-fight-details__table-col"><p><a href="{ROOT}fighter-details/self">me</a></p>{second}</td>'
            '<td class="b-fight-details__table-col"><p>1</p></td></tr>'
        )
    return (
        HEAD
        + '<h2 class="b-content__title">\n'
        + f'  <span class="b-content__title-highlight">\n   {esc(name)}\n  </span>\n'
        + f'  <span class="b-content__title-record">\n   {esc(record)}\n  </span>\n</h2>\n'
        + '<div class="b-list__info-box"><ul class="b-list__box-list">\n' + lis + "</ul></div>\n"
        + '<table class="b-fight-details__table"><tbody>\n'
        + '<tr class="b-fight-details__table-row"><td>head</td></tr>\n'
        + "\n".join(rows)
        + "\n</tbody></table>\n"
        + TAIL
    )


PAGE_SCHEMA = (
    "page_id bigint, url string, kind string, status int, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz, html string"
)
BASE_TIME = dt.datetime(2026, 9, 1)


def page_rows(captures):
    """Rows of a page table from ``(url, kind, status, html)`` or with a fetch hour as fifth item."""
    rows = []
    for i, cap in enumerate(captures):
        url, kind, status, body = cap[:4]
        hour = cap[4] if len(cap) > 4 else i
        fetched = BASE_TIME + dt.timedelta(hours=hour)
        rows.append((i + 1, url, kind, status, fetched, fetched + dt.timedelta(minutes=5), body))
    return rows


def pages_frame(spark, captures):
    return spark.createDataFrame(page_rows(captures), PAGE_SCHEMA)
