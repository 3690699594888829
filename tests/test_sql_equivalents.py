"""Each job with a SQL statement of its result gives the same rows as DuckDB does."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from ringside.plans import crawl as CR
from ringside.plans import jobs as J
from ringside.plans import results as RS

CASES = [
    (J.latest_captures, J.LATEST_CAPTURES_SQL),
    (J.failed_captures, J.FAILED_CAPTURES_SQL),
    (J.fight_page_lookup, J.FIGHT_PAGE_LOOKUP_SQL),
    (J.page_ids, J.PAGE_IDS_SQL),
    (J.event_listing_frontier, J.EVENT_LISTING_FRONTIER_SQL),
    (J.fighter_listing_frontier, J.FIGHTER_LISTING_FRONTIER_SQL),
    (J.stored_entity_urls, J.STORED_ENTITY_URLS_SQL),
    (J.stored_corners, J.STORED_CORNERS_SQL),
    (J.opponents_first_seen, J.OPPONENTS_FIRST_SEEN_SQL),
    (J.first_edges, J.FIRST_EDGES_SQL),
    (J.first_stored_fights, J.FIRST_STORED_FIGHTS_SQL),
    (J.recoded_methods, J.RECODED_METHODS_SQL),
    (J.cleaned_names, J.CLEANED_NAMES_SQL),
    (J.patch_pivot, J.PATCH_PIVOT_SQL),
    (J.selected_fighter_columns, J.SELECTED_FIGHTER_COLUMNS_SQL),
    (J.fighters_without_columns, J.FIGHTERS_WITHOUT_COLUMNS_SQL),
    (J.updated_fighter, J.UPDATED_FIGHTER_SQL),
    (J.patched_fighters, J.PATCHED_FIGHTERS_SQL),
    (J.patched_parts, J.PATCHED_FIGHTERS_SQL),
    (J.patch_net_changes, J.PATCH_NET_CHANGES_SQL),
    (J.edge_integrity, J.EDGE_INTEGRITY_SQL),
    (J.typed_fighters, J.TYPED_FIGHTERS_SQL),
    (CR.exported_edges, CR.EXPORTED_EDGES_SQL),
    (RS.prefight_records, RS.PREFIGHT_RECORDS_SQL),
    (RS.common_opponents, RS.COMMON_OPPONENTS_SQL),
]


def _roots(data_dir):
    roots = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    for candidate in (os.path.join(data_dir, "odd"), odd):
        if os.path.isdir(candidate):
            roots.append(candidate)
            break
    return roots


def _duckdb(root):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, job, sql):
    for root in _roots(data_dir):
        df = job(spark, root)
        result = _duckdb(root).execute(sql)
        assert [d[0] for d in result.description] == df.columns
        assert _sorted(df.collect()) == _sorted(result.fetchall()), root
