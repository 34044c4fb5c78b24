"""WARC round trips, filters on headers, and files cut into several partitions."""

import hashlib

from starsift.llm.page_archive import archive_pages, archived_pages
from starsift.llm.warc import register


def test_pages_round_trip(spark, tmp_path):
    long = "é<p>" * 50
    rows = [(5, "http://a\r\nb", long), (3, "http://b", long), (9, None, long), (1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short")]
    rows += [(7, "u", "WARC/1.1\r\n\r\n" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    archive_pages(pages, folder)
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, folder).collect()}
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    size = lambda t: len((t or "").encode())
    assert got == {
        i: (size(t), sha(t), "revisit" if t == long and i != 3 else "response", 3 if t == long and i != 3 else None) for i, _, t in rows
    }
    register(spark)
    read = spark.read.format("warc")
    assert read.option("split_bytes", 1000).load(folder).count() == len(rows)
    assert read.load(folder).where("record_type = 'revisit' and uri = 'http://a b'").count() == 1
    assert read.option("payload", "false").load(folder).where("payload is not null").count() == 0
    empty = str(tmp_path / "empty")
    archive_pages(pages.limit(0), empty)
    assert archived_pages(spark, empty).count() == 0
