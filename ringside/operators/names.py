"""Linking names from other lists to stored entities, despite spelling and one typing error."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def letters_and_digits(name: str | None) -> str:
    """``name`` without accents, case, white space and punctuation; '' if nothing is left."""
    plain = unicodedata.normalize("NFD", name or "").lower()
    return "".join(c for c in plain if unicodedata.category(c)[0] in "LN")


def plain_name(name: str) -> Column:
    """``letters_and_digits`` of a column; Spark has no function that takes accents apart."""
    return F.pandas_udf(lambda names: pd.Series([letters_and_digits(x) for x in names], dtype=object), T.StringType())(F.col(name))


def _one_left_out(name: str) -> Column:
    """Hashes of a name and of all that is left when one of its characters is left out."""
    text = F.col(name)
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.xxhash64(F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text)))),
    )
    return F.array_distinct(F.array_append(shorter, F.xxhash64(text)))


def linked_names(listed: DataFrame, stored: DataFrame) -> DataFrame:
    """``listed`` with ``distance, n_matches, id`` of the ``stored`` entities that ``listed_name`` may mean.

    Names are compared by their letters and digits. An entry matches every id with
    a name at the least distance found, which is 0 or 1 characters inserted,
    deleted or replaced; ``distance`` is NULL without a match, and ``id`` is set
    if exactly one matches. Missing names, and those without letters or digits,
    match nothing. Two names at distance 1 share what is left of them without
    one character, so only names that do are compared, each distinct pair once.
    """
    asked = listed.withColumn("_key", plain_name("listed_name"))
    known = stored.select("id", plain_name("name").alias("_known")).filter(F.col("id").isNotNull() & (F.col("_known") != "")).distinct()
    left, right = (
        rows.select(name).filter(F.col(name) != "").distinct().select(name, F.explode(_one_left_out(name)).alias("_rest"))
        for rows, name in ((asked, "_key"), (known, "_known"))
    )
    pairs = left.join(right, "_rest").select("_key", "_known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("_key", "_known", 1).cast("bigint")).filter("distance >= 0")
    matches = near.join(known, "_known").groupBy("_key", "distance").agg(F.count_distinct("id").alias("n"), F.min("id").alias("id"))
    best = matches.groupBy("_key").agg(F.min(F.struct("distance", "n", "id")).alias("_best"))
    found = F.col("_best")
    return asked.join(best, "_key", "left").select(
        *listed.columns, found["distance"].alias("distance"), F.coalesce(found["n"], F.lit(0)).cast("bigint").alias("n_matches"),
        F.when(found["n"] == 1, found["id"]).alias("id"),
    )
