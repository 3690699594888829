from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest

from ringside.llm import jobs


def test_digests_are_those_of_little_endian_numbers(spark):
    ids = [np.array(x, "<u4").tobytes() for x in ([2], [1, 70_000, 2], [])]
    rows = jobs.with_digests(spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "doc_id long, ids binary")).collect()
    assert [(r.ids_crc32, r.n_tokens) for r in sorted(rows)] == [(crc32(x), len(x) // 4) for x in ids]


@pytest.mark.parametrize("job", [jobs.packed_sequences, jobs.token_id_files])
def test_token_jobs_cover_all_documents(spark, sf_small, job):
    rows = job(spark, sf_small).toPandas()
    sums = rows.groupby("doc_id")[["length" if "length" in rows else "n_tokens"]].sum()
    assert len(sums) == spark.read.parquet(os.path.join(sf_small, "documents.parquet")).count()
    if "length" in rows:
        assert (sums["length"] == rows.groupby("doc_id")["doc_tokens"].first()).all()
        assert rows.groupby("sequence_id")["length"].sum().isin([1 << i for i in range(13)]).all()
