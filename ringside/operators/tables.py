"""Operations on stored tables: projection, appends, keyed updates and upserts.

Tables are immutable DataFrames whose row order is data. Appending a batch
gives its rows ``seq_batch`` and ``seq_pos``; the saved order is a sort key
built from them (see ``ordering.order_key``). Keyed updates are joins, never
in-place edits, and every check that can fail runs before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.operators.ordering import number_rows
from ringside.sources.tables import fresh_folder


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names) -> None:
    """Raise naming every requested column the table lacks (exact, case-sensitive)."""
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")


def select_columns(df: DataFrame, names) -> DataFrame:
    """The listed columns in the listed order; names may hold dots or spaces."""
    names = [names] if isinstance(names, str) else list(names)
    require_columns(df, names)
    return df.select(*[_quoted(n) for n in names])


def drop_columns(df: DataFrame, names) -> DataFrame:
    """The table without the listed columns, after checking every one exists."""
    names = [names] if isinstance(names, str) else list(names)
    require_columns(df, names)
    gone = set(names)
    return df.select(*[_quoted(c) for c in df.columns if c not in gone])


def positioned(df: DataFrame, order, batch: int) -> DataFrame:
    """``df`` as batch ``batch``: ``seq_batch`` and ``seq_pos`` (0-based, in ``order``)."""
    numbered = number_rows(df, order, "seq_pos")
    return numbered.withColumn("seq_batch", F.lit(batch).cast("bigint"))


def append_rows(table: DataFrame, batch: DataFrame, order, batch_no: int = 1) -> DataFrame:
    """UNION ALL of a batch after the table; the batch rows get ``seq_batch = batch_no``.

    ``table`` must already carry ``seq_batch`` and ``seq_pos``. Nothing is
    deduplicated: ids already stored are appended again.
    """
    return table.unionByName(positioned(batch, order, batch_no))


def staged_append(table: DataFrame, batches, order, final: str) -> DataFrame:
    """Append ``batches`` one by one and publish the result as ``final``, a new folder, once all have succeeded.

    ``table`` carries ``seq_batch`` and ``seq_pos``; the batches get the numbers
    from 1 on. Progress is saved after each batch by adding its rows to a staged
    table, so earlier rows are not written again. If a batch fails, ``final`` is
    as it was before.
    """
    spark = table.sparkSession
    staged = fresh_folder(spark, "staged-table")
    table.write.parquet(staged)
    for number, batch in enumerate(batches, 1):
        positioned(batch, order, number).select(*table.columns).write.mode("append").parquet(staged)
    spark.read.schema(table.schema).parquet(staged).write.parquet(final)
    return spark.read.schema(table.schema).parquet(final)


def table_order(seq_batch="seq_batch", seq_pos="seq_pos", prepended="prepended") -> Column:
    """Sort key of the saved row order for rows tagged by batch and direction."""
    b, p, pre = F.col(seq_batch), F.col(seq_pos), F.col(prepended)
    return F.when(pre, F.struct((-b).alias("k1"), (-p).alias("k2"))).otherwise(
        F.struct(b.alias("k1"), p.alias("k2"))
    )


def final_positions(rows: DataFrame, name: str = "position") -> DataFrame:
    """Number rows tagged ``seq_batch, seq_pos, prepended`` in the order they are saved.

    An appended batch goes after everything before it, as it is; a prepended
    batch goes before everything before it, reversed.
    """
    return number_rows(rows.withColumn("_key", table_order()), [F.col("_key")], name).drop("_key")


def union_widening(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union by column name, filling columns one side lacks with NULL.

    Columns follow the left table, then the right's new ones in its order. An
    empty left table with only an ``id`` column takes the right's schema.
    """
    if left.columns == ["id"] and left.isEmpty():
        return right
    return left.unionByName(right, allowMissingColumns=True)


def first_per_key(df: DataFrame, key: str = "id", order: str = "line_no", count: str | None = None) -> DataFrame:
    """The row with the least ``order`` for each key, all columns unchanged.

    With ``count``, also the number of rows that share the key. The reduction
    aggregates partially before the shuffle, so a repeated key never moves whole.
    """
    payload = [c for c in df.columns if c != key]
    aggs = [F.min_by(F.struct(*[_quoted(c) for c in payload]), _quoted(order)).alias("_row")]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    reduced = df.groupBy(_quoted(key)).agg(*aggs)
    extra = [count] if count else []
    return reduced.select(_quoted(key), *[F.col("_row")[c].alias(c) for c in payload], *extra)


def update_by_key(df: DataFrame, key_value: str, changes: dict, key: str = "id") -> DataFrame:
    """Set ``changes`` on every row whose ``key`` equals ``key_value``.

    An unknown column, a change to the key itself, or a key that matches no
    row is an error, raised before any row changes.
    """
    if key in changes:
        raise ValueError(f"the key column {key!r} cannot be changed")
    require_columns(df, list(changes))
    if df.filter(_quoted(key) == F.lit(key_value)).isEmpty():
        raise ValueError(f"no row has {key} = {key_value!r}")
    hit = _quoted(key) == F.lit(key_value)
    return df.withColumns(
        {c: F.when(hit, F.lit(v).cast(df.schema[c].dataType)).otherwise(_quoted(c)) for c, v in changes.items()}
    )


def validate_patches(patches: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Add ``reason`` to each patch: NULL when it can apply, else why it cannot.

    A patch is refused whole when its target id is not stored, when it changes
    the key, or when it names a column the table lacks.
    """
    columns = F.array(*[F.lit(c) for c in stored.columns if c != key])
    ids = stored.select(F.col(key).alias("_stored_id")).distinct()
    joined = patches.join(ids, patches["fighter_id"] == ids["_stored_id"], "left")
    names = F.map_keys("changes")
    reason = (
        F.when(F.col("_stored_id").isNull(), F.lit("unknown fighter"))
        .when(F.array_contains(names, key), F.lit("changes the key"))
        .when(F.size(F.array_except(names, columns)) > 0, F.lit("unknown column"))
    )
    return joined.withColumn("reason", reason).drop("_stored_id")


def net_changes(patches: DataFrame) -> DataFrame:
    """What a batch of patches leaves per fighter and column: ``fighter_id, column, value, changes``.

    ``value`` comes from the last patch naming the column in ``(seq,
    patch_id)`` order, NULL included; ``changes`` counts the patches that
    named it. The reduction runs partially before the shuffle, so a fighter
    with very many patches never moves whole.
    """
    entries = patches.select(
        "fighter_id", "seq", "patch_id", F.explode("changes").alias("column", "value")
    )
    return entries.groupBy("fighter_id", "column").agg(
        F.max_by("value", F.struct("seq", "patch_id")).alias("value"),
        F.count(F.lit(1)).alias("changes"),
    )


def apply_patches(stored: DataFrame, accepted: DataFrame, key: str = "id") -> DataFrame:
    """Apply accepted patches in ``(seq, patch_id)`` order; the last one per column wins.

    A NULL in a patch sets the column to NULL. Every stored row with a patched
    id changes; columns no patch names keep their value.
    """
    last = net_changes(accepted).select("fighter_id", "column", "value")
    per_fighter = last.groupBy("fighter_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("_set")
    )
    joined = stored.join(per_fighter, stored[key] == per_fighter["fighter_id"], "left")
    patched = {
        c: F.when(F.map_contains_key(F.coalesce("_set", F.create_map().cast("map<string,string>")), F.lit(c)),
                  F.col("_set")[c].cast(stored.schema[c].dataType)).otherwise(_quoted(c))
        for c in stored.columns if c != key
    }
    return joined.withColumns(patched).select(*[_quoted(c) for c in stored.columns])


def replace_by_key(stored: DataFrame, fresh: DataFrame, key: str = "id", order: str = "line_no") -> DataFrame:
    """Upsert: every fresh row, plus the first stored row of each key without one.

    Both sides get ``source`` ('fresh' or 'stored'); stored rows keep their text.
    """
    kept = first_per_key(stored, key, order).join(fresh.select(key), key, "left_anti")
    columns = [c for c in fresh.columns]
    return kept.select(*columns).withColumn("source", F.lit("stored")).unionByName(
        fresh.withColumn("source", F.lit("fresh"))
    )


def append_copies(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The update mode of the crawl: fresh rows appended after all stored rows, keys repeated."""
    columns = list(fresh.columns)
    return stored.select(*columns).withColumn("source", F.lit("stored")).unionByName(
        fresh.withColumn("source", F.lit("fresh"))
    )


# The result a fighter's opponent must have recorded for the same fight.
MIRRORED_RESULT = (("win", "loss"), ("loss", "win"), ("draw", "draw"), ("nc", "nc"))


def edge_integrity(edges: DataFrame, fighters: DataFrame) -> DataFrame:
    """Each distinct edge ``fight, fighter, opponent, result`` with three checks.

    ``opponent_stored``: the opponent is a stored fighter. ``mirrored``: the
    opponent's own edge for the same fight is stored. ``mirror_agrees``: every
    stored result of that mirrored edge is the mirror of this one (win and
    loss, draw and draw, nc and nc); NULL when there is no mirrored edge.
    Every join carries the fight in its key, so a fighter with very many
    fights adds no hot key there; the opponent lookup is many-to-one.
    """
    distinct = edges.select("fight", "fighter", "opponent", "result").distinct()
    mirror_of = F.create_map(*[F.lit(x) for pair in MIRRORED_RESULT for x in pair])
    # The mirrored edge of (fight, a, b) is (fight, b, a): the same rows keyed the other way round.
    mirrors = distinct.select(
        F.col("fight").alias("_fight"),
        F.col("opponent").alias("_fighter"),
        F.col("fighter").alias("_opponent"),
        F.col("result").alias("_result"),
    )
    joined = distinct.join(
        mirrors,
        (F.col("fight") == F.col("_fight"))
        & (F.col("fighter") == F.col("_fighter"))
        & (F.col("opponent") == F.col("_opponent")),
        "left",
    )
    agrees = F.coalesce(mirror_of[F.col("result")] == F.col("_result"), F.lit(False))
    checked = joined.groupBy("fight", "fighter", "opponent", "result").agg(
        F.count("_result").alias("_n"), F.bool_and(agrees).alias("_agrees")
    )
    ids = fighters.select(F.col("id").alias("_id")).distinct()
    flagged = checked.join(ids, checked["opponent"] == ids["_id"], "left")
    return flagged.select(
        "fight", "fighter", "opponent", "result",
        F.col("_id").isNotNull().alias("opponent_stored"),
        (F.col("_n") > 0).alias("mirrored"),
        F.when(F.col("_n") > 0, F.col("_agrees")).alias("mirror_agrees"),
    )
