"""Archives: round trip, revisits, rolling, and the same files on every run."""

import gzip
import hashlib
import os
import random

from songbook.llm.warc import read_pages, write_pages


def _pages(spark):
    rnd = random.Random(1)
    bodies = ["<p>" + " ".join(rnd.choices(["né", "page", "漢字", "x\r\n\r\n"], k=rnd.randint(30, 400))) + "</p>" for _ in range(40)]
    rows = [(i * 11 - 50, f"http://example.org/{i} ü\n", rnd.choice(bodies)) for i in range(150)]
    rows += [(9001, None, None), (9002, "http://example.org/", ""), (9003, "u", "short"), (9004, "u", "short"), (9005, "u", "a" * 99),
             (9006, "u", "a" * 99), (9007, "u", "b" * 100), (9008, "u", "b" * 100), (9009, "u", "long " * 100000), (9008, "v", "b" * 100),
             (None, "n", "b" * 100), (9007, "v", "b" * 100), (9010, "u", "c" * 100), (9011, "u", "b" * 100), (9011, "u", "c" * 100)]
    return rows, spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as shard", "2 as digest")


def _expected(rows):
    first = {}
    for page_id, _, html in rows:
        if html and len(html.encode()) >= 100 and page_id is not None:
            first[html] = min(first.get(html, page_id), page_id)
    out = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        old = first.get(html) if page_id is not None else None
        revisit = old is not None and old < page_id
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", old if revisit else None))
    return sorted(out, key=str)


def test_round_trip_and_repeatable_files(spark, tmp_path):
    rows, pages = _pages(spark)
    names = []
    for run, n in (("a", 1), ("b", 7)):
        folder = f"file://{tmp_path}/{run}"
        manifest = write_pages(pages.repartition(n), folder, shard_bytes=60_000, file_bytes=6_000)
        names.append(sorted((r.name, r.bytes, r.records, r.sha256) for r in manifest.collect()))
        got = read_pages(spark, folder).collect()
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        assert sorted((tuple(r[c] for c in columns) for r in got), key=str) == _expected(rows)
        assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in got if r.record_type == "response")
    assert names[0] == names[1] and len({n[:12] for n, *_ in names[0]}) > 3 and len(names[0]) > 8
    files = [f for f in os.listdir(tmp_path / "a") if f.endswith((".gz", ".tmp"))]
    assert sorted(files) == [n for n, *_ in names[0]]
    for name, size, _, digest in names[0]:
        data = (tmp_path / "a" / name).read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (size, digest)
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")


def test_no_pages(spark, tmp_path):
    _, pages = _pages(spark)
    assert write_pages(pages.limit(0), str(tmp_path / "none")).count() == 0
    assert read_pages(spark, str(tmp_path / "none")).count() == 0
