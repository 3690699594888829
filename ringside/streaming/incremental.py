"""Keeping the tables up to date while captured pages arrive as a stream.

Pages arrive as files in a folder. Each micro-batch:

1. parses, per page kind, the latest good capture of each URL in the batch,
   so every capture is parsed at most once over the whole stream;
2. merges the batch into the state of the previous batch and commits it as
   this batch's state: per URL the capture count, whether one was good, and
   the parsed record of the latest good capture. The state grows with the
   distinct URLs, not with the captures, however often a page is polled;
3. runs the three ingest stages over that state (no page body is read
   again), against the tables stored before the stream, so a fight page that
   came before its event page is found once the event page arrives;
4. saves what the stages found, rejected pages with their reason included,
   as ``<out>/checked/<table>/batch=<id>``; ``current_tables`` reads the four
   tables from it;
5. compares the entities found with those of earlier batches: new ones go to
   ``<out>/added/batch=<id>``, and those that no longer hold (a later capture
   is broken, a listing now ends earlier) to ``<out>/withdrawn/batch=<id>``.

Every folder of a batch is committed once: an attempt is written to a new
folder under ``<out>/_attempts`` and renamed into place, and a replayed
batch finds its folders committed and leaves them as they are. No batch
counts its own output as earlier, so nothing is added twice. Known ids never
expire: nothing is bounded by a watermark.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import entities as E
from ringside.operators.pages import CapturedPages, ParsedCaptures, latest_records, slim_captures
from ringside.plans import ingest as I
from ringside.sources.tables import path_exists

ADDED_SCHEMA = "kind string, id string, event string"


def _logged(spark: SparkSession, path: str, before: int, n: int) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], ADDED_SCHEMA + ", n int")
    rows = spark.read.parquet(path).filter(F.col("batch") < before)
    return rows.select("kind", "id", "event", F.lit(n).alias("n"))


def _standing(spark: SparkSession, out: str, before: int) -> DataFrame:
    """``kind, id, event`` of entities that batches before ``before`` added and did not withdraw."""
    log = _logged(spark, f"{out}/added", before, 1).unionByName(_logged(spark, f"{out}/withdrawn", before, -1))
    return log.groupBy("kind", "id", "event").agg(F.sum("n").alias("n")).filter("n > 0").drop("n")


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _write_once(df: DataFrame, spark: SparkSession, path: str, out: str) -> None:
    """Commit ``df`` as the folder ``path`` unless a committed copy exists (a replay).

    The attempt is written to a new folder under ``<out>/_attempts`` (hidden
    from readers of ``out``) and renamed into place. Nothing is deleted: a
    failed attempt stays where it was written, and a folder left at ``path``
    without its commit marker stops the batch with an error.
    """
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise RuntimeError(f"{path} exists without a commit marker; it is left as it is")
    attempt = f"{out}/_attempts/{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    fs.mkdirs(target.getParent())
    # A rename onto an existing folder would move the attempt inside it, so check again first.
    if fs.exists(target) or not fs.rename(_fs(spark, attempt)[1], target):
        raise RuntimeError(f"{path} appeared while writing; the written attempt is kept at {attempt}")


def _state_before(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    """Path of the latest committed ``batch=<n>`` under ``folder`` with ``n < batch_id``."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("batch="):
            continue
        n = int(name.split("=", 1)[1])
        if n < batch_id and fs.exists(_fs(spark, f"{folder}/{name}/_SUCCESS")[1]) and (best is None or n > best):
            best = n
    return None if best is None else f"{folder}/batch={best}"


def merged_status(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """``kind, url, n_captures, good`` over the previous state and a batch of raw captures."""
    slim = slim_captures(batch).select("kind", "url", F.lit(1).cast("bigint").alias("n_captures"), "good")
    rows = slim if previous is None else previous.unionByName(slim)
    return rows.groupBy("kind", "url").agg(F.sum("n_captures").alias("n_captures"), F.max("good").alias("good"))


def merged_latest(previous: DataFrame | None, parsed: DataFrame) -> DataFrame:
    """Per URL, the parsed record with the greatest ``(fetched_at, page_id)`` of both sides."""
    return latest_records(parsed if previous is None else previous.unionByName(parsed))


def stage_results(pages, stores: dict, page_kinds: DataFrame, event_recs: DataFrame | None = None) -> dict:
    """What the three stages find over ``pages``, the page table or a page source.

    ``event_recs``, the parsed latest event pages, can be passed in saved, so
    the event and fight stages read one copy.
    """
    records = I.event_records(pages) if event_recs is None else event_recs
    return {
        "events": I.new_events(pages, stores["card_store"], page_kinds, event_recs=records),
        "fights": I.new_fights(pages, stores["fight_store"], page_kinds, records),
        "fighters": I.new_fighters(pages, stores["fighter_store"], page_kinds),
    }


def _entities(results: dict) -> DataFrame:
    """``kind, id, event`` of the new rows; only fights have an event."""
    none = F.lit(None).cast("string").alias("event")
    parts = [
        result.rows.select(F.lit(result.kind).alias("kind"), "id", F.col("event") if name == "fights" else none)
        for name, result in results.items()
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def entities_to_add(pages, stores: dict, page_kinds: DataFrame) -> DataFrame:
    """``kind, id, event`` of every entity the three stages would add over ``pages``."""
    return _entities(stage_results(pages, stores, page_kinds))


def _results_of(spark: SparkSession, out: str, batch_id: int) -> dict:
    """The stage results that a batch saved."""
    def saved(name):
        return spark.read.parquet(f"{out}/{name}/batch={batch_id}")

    kinds = {"events": E.EVENT, "fights": E.FIGHT, "fighters": E.FIGHTER}
    return {
        name: I.StageResult(saved(f"checked/{name}"), kind, saved("card-places") if name == "fights" else None)
        for name, kind in kinds.items()
    }


def current_tables(spark: SparkSession, out: str, stores: dict) -> dict:
    """The four tables as of the last batch, plus ``rejected``: ``id, reason`` of failed pages.

    Each table holds the rows stored before the stream, then those that the
    pages seen so far add to it.
    """
    last = _state_before(spark, f"{out}/withdrawn", 1 << 62)
    if last is None:
        raise ValueError(f"no batch was finished under {out}")
    results = _results_of(spark, out, int(last.rsplit("=", 1)[1]))
    new = {
        "card_store": results["events"].rows, "fight_store": results["fights"].rows,
        "fighter_store": results["fighters"].rows, "bout_store": results["fighters"].edges,
    }
    tables = {name: stores[name].select(*rows.columns).unionByName(rows) for name, rows in new.items()}
    return tables | {"rejected": reduce(DataFrame.unionByName, [r.rejects for r in results.values()])}


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, stores: dict, page_kinds: DataFrame) -> None:
    """Handle one micro-batch of arriving pages (see the module docstring)."""
    arrived = CapturedPages(batch)

    def state(name: str, merge, fresh: DataFrame) -> DataFrame:
        folder = f"{out}/{name}"
        before = _state_before(spark, folder, batch_id)
        previous = None if before is None else spark.read.parquet(before)
        path = f"{folder}/batch={batch_id}"
        _write_once(merge(previous, fresh), spark, path, out)
        return spark.read.parquet(path)

    status = state("status", merged_status, batch)
    latest = {
        kind: state(f"latest/{kind}", merged_latest, arrived.parsed_captures(kind, picks))
        for kind, picks in E.PICKS_OF.items()
    }
    seen = ParsedCaptures(status, latest)
    records_path = f"{out}/event-records/batch={batch_id}"
    _write_once(I.event_records(seen), spark, records_path, out)
    for name, result in stage_results(seen, stores, page_kinds, spark.read.parquet(records_path)).items():
        _write_once(result.checked, spark, f"{out}/checked/{name}/batch={batch_id}", out)
        if result.slots is not None:
            _write_once(result.slots, spark, f"{out}/card-places/batch={batch_id}", out)

    found = _entities(_results_of(spark, out, batch_id)).withColumn("side", F.lit(1))
    earlier = _standing(spark, out, batch_id).withColumn("side", F.lit(-1))
    # An entity on both sides adds up to 0: it stands as before.
    changes = found.unionByName(earlier).groupBy("kind", "id", "event").agg(F.sum("side").alias("side"))
    for name, side in (("added", 1), ("withdrawn", -1)):
        _write_once(changes.filter(F.col("side") == side).drop("side"), spark, f"{out}/{name}/batch={batch_id}", out)


def run_incremental(
    spark: SparkSession,
    drops: str,
    stores: dict,
    page_kinds: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Stream the page files under ``drops`` through ``process_batch`` until none are left.

    Returns ``kind, id, event`` of every entity that the stream added and that still holds.
    """
    schema = spark.read.parquet(drops).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(drops)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, out, stores, page_kinds))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _standing(spark, out, 1 << 62)
