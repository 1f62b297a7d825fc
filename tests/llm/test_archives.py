"""Pages written to archives, read back, indexed and looked up."""

import hashlib

from cinefold.llm import warc_index
from cinefold.workspace import fresh_dir

LONG = "<p>" + "same text " * 200
# Made-up pages: equal payloads, separators inside a payload, nulls and odd URLs.
PAGES = [
    (1, "http://a.example.org/x?q=1", LONG),
    (2, "http://b.example.org/", LONG),
    (3, "http://[broken/", "short"),
    (4, None, "short"),
    (5, "http://a.example.org/x?q=1", "WARC/1.1\r\n\r\n\r\nContent-Length: 5\r\n\r\né" * 40),
    (6, "http://c.example.org/", None),
]


def test_archives_and_index(spark):
    folder = fresh_dir(spark, "archive")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc_index.write_archives(pages, f"{folder}/warc", archive_bytes=3000)
    warc_index.write_index(warc_index.list_captures(spark, f"{folder}/warc"), f"{folder}/index", block_lines=2)
    rows = {r.page_id: r for r in warc_index.read_index(spark, f"{folder}/index").collect()}
    assert len(rows) == 6 and (rows[1].type, rows[1].refers_to, rows[2].type, rows[3].type) == ("revisit", 2, "response", "response")
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert (rows[page_id].bytes, rows[page_id].digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    index = warc_index.CaptureIndex(spark, f"{folder}/index")
    found = index.find("http://a.example.org/x?q=1")
    assert {c["page_id"] for c in found} == {1, 5} and index.find("http://z.example.org/") == []
    capture = next(c for c in found if c["page_id"] == 5)
    assert bytes(index.record(capture)["payload"]).decode() == PAGES[4][2]


def test_no_pages(spark):
    folder = fresh_dir(spark, "archive")
    warc_index.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{folder}/warc")
    warc_index.write_index(warc_index.list_captures(spark, f"{folder}/warc"), f"{folder}/index")
    assert warc_index.read_index(spark, f"{folder}/index").count() == 0


def test_repeated_page_ids_give_a_record_each(spark):
    folder = fresh_dir(spark, "archive")
    other = LONG.replace("same", "other")
    pages = [(1, "u", LONG), (1, "u", LONG), (1, "u", other), (2, "v", LONG), (None, "w", LONG)]
    warc_index.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{folder}/warc")
    warc_index.write_index(warc_index.list_captures(spark, f"{folder}/warc"), f"{folder}/index")
    digests = [hashlib.sha1(text.encode()).hexdigest() for text in (LONG, other)]
    rows = [(r.page_id or 0, r.type, r.digest, r.refers_to) for r in warc_index.read_index(spark, f"{folder}/index").collect()]
    same = [(1, "revisit", digests[0], 2)] * 2 + [(2, "response", digests[0], None), (0, "response", digests[0], None)]
    assert sorted(rows, key=str) == sorted([*same, (1, "response", digests[1], None)], key=str)
