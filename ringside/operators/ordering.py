"""Row positions that scale: numbering in a global order and within groups.

Stored tables keep their order as data (``line_no``, ``seq_batch``,
``seq_pos``), so positions must be computed, not assumed. A window over the
whole table would pull every row into one task, and a window partitioned by a
group would pull a very large group into one task. Instead rows are sorted
with range partitioning, which splits even a single hot group across tasks;
each task numbers its rows locally and adds the count of rows in earlier
partitions. That offset table has one row per partition, so broadcasting it
is always safe. The numbered rows are saved once, so the counts and the rows
come from one and the same sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.sources.tables import fresh_folder

_LOW_BITS = (1 << 33) - 1


def _sorted_with_ids(df: DataFrame, order: list) -> DataFrame:
    """Rows sorted by ``order`` with their sort partition and index in it.

    The ids depend on how the sort split the rows, and a second evaluation may
    split them differently (range bounds are sampled, adaptive execution may
    merge partitions). So the numbered rows are written once to a new folder
    under the work root (computed once, where an eager checkpoint computes
    them twice) and every later use reads that same copy.
    """
    spark = df.sparkSession
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    path = fresh_folder(spark, "numbered")
    ids.write.parquet(path)
    return spark.read.parquet(path)


def _partition_offsets(ids: DataFrame) -> DataFrame:
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))


def _as_columns(cols) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order, name: str = "pos") -> DataFrame:
    """Add ``name``, the 0-based position of each row in ``order``.

    Rows that tie in ``order`` get distinct positions in an unspecified order,
    so make the order total where ties matter.
    """
    ids = _sorted_with_ids(df, _as_columns(order))
    offsets = _partition_offsets(ids)
    numbered = ids.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_off") + F.col("_idx")).cast("bigint")).drop(
        "_mid", "_part", "_idx", "_off"
    )


def rank_within(df: DataFrame, group: list, order, name: str = "rank") -> DataFrame:
    """Add ``name``, the 0-based position of each row within its ``group`` in ``order``.

    A group larger than a partition is spread over several tasks; the join
    back is keyed by ``(partition, group)`` so no key carries the whole group.
    """
    group = list(group)
    ids = _sorted_with_ids(df, _as_columns(group) + _as_columns(order))
    offsets = F.broadcast(_partition_offsets(ids))
    firsts = ids.groupBy("_part", *group).agg(F.min("_idx").alias("_first")).join(offsets, "_part")
    firsts = firsts.withColumn("_first", F.col("_first") + F.col("_off")).drop("_off")
    starts = firsts.groupBy(*group).agg(F.min("_first").alias("_start"))
    bounds = firsts.join(starts, group).select("_part", *group, "_start")
    ranked = ids.join(offsets, "_part").join(bounds, ["_part", *group])
    return ranked.withColumn(name, (F.col("_off") + F.col("_idx") - F.col("_start")).cast("bigint")).drop(
        "_mid", "_part", "_idx", "_off", "_start"
    )


def first_n(df: DataFrame, group: list, order, n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their 0-based rank.

    ``row_number`` under a limit lets Spark cut each group to ``n`` rows per
    task before the shuffle, so a large group never moves whole.
    """
    w = Window.partitionBy(*group).orderBy(*_as_columns(order))
    ranked = df.withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.col("_rn") <= n).withColumn(name, (F.col("_rn") - 1).cast("bigint")).drop("_rn")
