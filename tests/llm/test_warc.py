from __future__ import annotations

import gzip
import hashlib

import pytest

from ringside.llm import warc
from ringside.llm.warc import read_archive, write_archive

LONG, OTHER = "<p>é" * 40, "<b>" * 60
PAGES = [
    (5, "http://a/5", LONG), (3, "http://a/3", LONG), (9, "http://a/9", LONG), (3, "http://a/3", LONG), (4, None, None), (6, "http://a/\r\nX: 1 é", ""),
    (7, "http://a/7", "short"), (8, "http://a/8", "short"), (None, "http://a/n", LONG), (None, "http://a/m", OTHER), (None, "http://a/m", OTHER),
    (10, "http://a/10", "\r\n\r\nWARC/1.1\r\n" * 20), (11, "http://a/11", "x" * 300_000), (12, "http://a/12", "é" * 50), (13, "http://a/13", "é" * 50),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*page, "clash", "clash") for page in PAGES], "page_id long, url string, html string, digest string, note string").repartition(4)


@pytest.mark.parametrize("file_bytes", [1, 1 << 20])
def test_archives_give_back_every_page(pages, tmp_path, file_bytes):
    folder = str(tmp_path / "archive")
    rows = read_archive(write_archive(pages, folder, file_bytes), folder).collect()
    expected, written = [], set()
    for page_id, _, html in sorted(PAGES, key=lambda x: (x[0] is not None, x[0] or 0)):
        payload = (html or "").encode()
        same = [i for i, _, other in PAGES if other == html]
        first = min((i for i in same if i is not None), default=None)
        revisit = len(payload) >= 100 and (page_id != first or html in written)
        written |= {html} if page_id == first else set()
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None, None if revisit else payload))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert next(r.url for r in rows if r.page_id == 6) == "http://a/%0D%0AX:%201%20%C3%A9"


def test_the_manifest_describes_complete_files_in_order(pages, tmp_path):
    folder = tmp_path / "archive"
    files = sorted(write_archive(pages, str(folder), 400).collect())
    assert sorted(x.name for x in folder.iterdir() if not x.name.startswith(".")) == [x.file for x in files]
    ids = []
    for x in files:
        raw = (folder / x.file).read_bytes()
        assert (len(raw), hashlib.sha256(raw).hexdigest()) == (x.bytes, x.sha256)
        ids += [line for line in gzip.decompress(raw).split(b"\r\n") if line.startswith(b"WARC-Record-ID")]
    numbers = [int(x.split(b":")[-1].strip(b">") or -1) for x in ids]
    assert numbers == sorted(numbers) and len(numbers) == len(PAGES) == sum(x.records for x in files)


def test_no_pages_make_no_files(spark, tmp_path):
    folder = str(tmp_path / "archive")
    assert read_archive(write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder), folder).count() == 0


def test_equal_pages_give_equal_files(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", (2000, 1 << 30))
    monkeypatch.setattr(warc, "BLOCK_IDS", 2)
    more = pages.unionByName(spark.createDataFrame([(i % 90 + 20, f"http://a/{i}", f"{LONG}{i % 90}", "clash", "clash") for i in range(180)], pages.schema))
    orders = [more.repartition(1), more.repartition(7, "url"), more.orderBy("html")]
    found = [sorted(map(tuple, write_archive(own, str(tmp_path / str(i)), 1500).collect())) for i, own in enumerate(orders)]
    assert found[0] == found[1] == found[2] and len({name[:12] for name, *_ in found[0]}) > 10
