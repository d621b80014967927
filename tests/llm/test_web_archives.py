"""Web archives: exact round trips, also of pages that hold archives themselves. All pages are made up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from feedhouse.llm import web_archives

RECORD = ("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Type: text/plain\r\n"
          "Content-Length: 4\r\n\r\nfake\r\n\r\n")


def _pages():
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdé <>\r\n") for _ in range(n))
    rows = [(i, f"http://example.org/{i}", text(rng.randint(0, 3000))) for i in range(150)]
    rows += [(200 + i, "http://example.org/WARC/1.0", text(9) + RECORD * rng.randint(1, 5) + text(rng.choice([0, 5, 2000])))
             for i in range(40)]
    rows += [(300 + i, None, "same " * 250) for i in range(5)] + [(400 + i, "x\r\ny", "short") for i in range(3)]
    return rows + [(500, "u", None), (501, "u", ""), (502, "u", "\nWARC/1.0\r\n"), (503, "u", "\r\n\r\nWARC/1.0\r\n" * 30),
                   (504, "u", "WARC/1.0"), (None, "u", "no id")]


@pytest.mark.parametrize("split", ["128m", "700"])
def test_pages_return_from_archives(spark, scratch, split):
    rows = _pages()
    folder = os.path.join(scratch, "archives")
    web_archives.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = web_archives.read_archives(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(rows)
    by_id = {r["record_id"]: r for r in got}
    for page, url, html in rows:
        record, payload = by_id[f"urn:page:{'' if page is None else page}"], (html or "").encode()
        copy = page in (300, 301, 302, 303)
        assert record["record_type"] == ("revisit" if copy else "response") and bytes(record["payload"]) == (b"" if copy else payload)
        assert (record["payload_bytes"], record["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record["refers_to"] == ("urn:page:304" if copy else None)
        assert record["target_uri"] == (url and url.replace("\r\n", " "))


def test_what_is_no_record_gives_none(spark, scratch):
    files = {"good": RECORD * 3, "garbage": "text\r\n" + RECORD * 2, "broken": RECORD * 2 + "WARC/1.0\r\nno length\r\n\r\n\r\n\r\n" + RECORD,
             "empty": "", "cut": RECORD + RECORD[:-20]}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as file:
            file.write(text)
    count = {name: web_archives.read_archives(spark, os.path.join(scratch, name)).count() for name in files}
    assert count == {"good": 3, "garbage": 0, "broken": 2, "empty": 0, "cut": 1}


def test_no_pages(spark, scratch):
    web_archives.write_archives(spark.createDataFrame([], "page_id int, url string, html string"), f"{scratch}/none")
    assert web_archives.read_archives(spark, f"{scratch}/none").count() == 0
