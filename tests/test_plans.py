"""Plan shape: filters reach the scan, table jobs stay in the JVM, pages are parsed once."""

from __future__ import annotations

import os

import pytest

from ringside.operators import captures as C
from ringside.operators import tables as T
from ringside.plans import ingest as I
from ringside.plans import jobs as J
from ringside.sources.tables import read_pages, read_table
from ringside.streaming.incremental import stage_results

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def nodes(plan) -> list:
    """All nodes of a physical plan, that under adaptive execution included."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return nodes(plan.initialPlan())
    children = plan.children()
    return [plan] + [node for i in range(children.size()) for node in nodes(children.apply(i))]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_kind_filter_and_columns_reach_the_scan(spark, root):
    plan = plan_of(C.latest_capture(read_pages(spark, root), ["fight"]))
    assert "PushedFilters: [IsNotNull(kind), In(kind, [fight])]" in plan or "EqualTo(kind,fight)" in plan
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "job",
    [J.stored_corners, J.opponents_first_seen, J.first_stored_fights, J.cleaned_names, J.patch_pivot, J.latest_captures],
)
def test_table_jobs_run_without_python(spark, root, job):
    plan = plan_of(job(spark, root))
    assert not any(node in plan for node in PYTHON_NODES)


def test_patches_run_without_python(spark, root):
    stored = read_table(spark, root, "fighter_store")
    checked = T.validate_patches(read_table(spark, root, "profile_patches"), stored)
    plan = plan_of(T.apply_patches(stored, checked))
    assert not any(node in plan for node in PYTHON_NODES)


def test_each_page_kind_is_parsed_once(spark, root):
    pages = read_pages(spark, root)
    result = I.new_fighters(pages, read_table(spark, root, "fighter_store"), read_table(spark, root, "page_kinds"))
    # The fighter listings are parsed once into a saved copy that the run logic
    # reads; the plan itself holds one Python stage: the fighter pages.
    for plan in (plan_of(result.rows), plan_of(result.checked)):
        assert plan.count("MapInArrow") == 1
    assert any("listing-pages" in path for path in result.checked.inputFiles())
    assert plan_of(I.stance_summary(I.all_fighter_records(pages))).count("MapInArrow") == 1


def test_page_bodies_move_by_page_id_only(spark, root):
    pages, kinds = read_pages(spark, root), read_table(spark, root, "page_kinds")
    stores = {name: read_table(spark, root, name) for name in ("card_store", "fight_store", "fighter_store")}
    for result in stage_results(pages, stores, kinds).values():
        found = result.checked._jdf.queryExecution().executedPlan()
        moved = [node for node in nodes(found) if node.nodeName() == "Exchange" and '"html"' in node.schema().json()]
        assert moved and all("hashpartitioning(page_id" in node.simpleString(200) for node in moved)
