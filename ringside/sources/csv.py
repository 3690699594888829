"""Header CSV folders: the exchange format of the stored tables.

Values are text both ways. The writer quotes with '"', doubles embedded
quotes, keeps leading and trailing spaces and writes '' for empty text; the
reader infers no types, so '0012' stays '0012' and '3.00' stays '3.00'.
Empty fields read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, header=None) -> None:
    """Write ``df`` as a header CSV folder, every value as text.

    ``header`` renames the columns in order (names may hold dots and spaces).
    The row order of ``df`` is kept across the part files.
    """
    columns = [F.col(f"`{c}`").cast("string") for c in df.columns]
    if header is not None:
        if len(header) != len(df.columns):
            raise ValueError("header must name every column")
        columns = [c.alias(h) for c, h in zip(columns, header)]
    df.select(*columns).write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV folder with every column as a string."""
    return spark.read.options(**READ_OPTIONS).csv(path)
