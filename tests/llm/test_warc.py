"""Archives: what is written comes back, wherever the byte ranges cut, with made-up pages."""

import gzip
import hashlib
import os
import random

from accrue.llm.shared import work_folder
from accrue.llm.warc import GZIP_MAGIC, archive_report, page_of, read_archives, record, record_id, records_from, write_archives


def expected(rows):
    first, out = {}, []
    for page_id, _, html in rows:
        body = (html or "").encode()
        if len(body) >= 100 and page_id is not None:
            first[body] = min(page_id, first.get(body, page_id))
    for page_id, _, html in rows:
        body = (html or "").encode()
        to = first.get(body)
        revisit = to is not None and to != page_id
        out.append((page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", to if revisit else None))
    return sorted(out, key=str)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted((tuple(r) for r in archive_report(spark, sf001).collect()), key=str) == expected(rows)


def test_odd_rows_and_small_ranges(spark):
    rng = random.Random(5)
    noise = "".join(chr(rng.randrange(32, 0x2FF)) for _ in range(3000))
    rows = [(1, "u", "é" * 60), (9, None, "é" * 60), (-4, "a b", "é" * 60), (2, "u", "x" * 99), (3, "u", "x" * 99), (4, "u", None)]
    rows += [(None, "u", ""), (None, "n", "only without id" * 9), (-4, "a b", "é" * 60), (None, "u", "é" * 60), (7, "u", noise), (8, "u", noise)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    files = write_archives(df, work_folder(spark, "test"))
    for size in (37, 1000, 1 << 20):
        got = [tuple(r) for r in read_archives(files, size).drop("url").collect()]
        assert sorted(got, key=str) == expected(rows)
    assert read_archives(write_archives(df.where("false"), work_folder(spark, "test"))).count() == 0


def test_members_that_are_no_records_are_passed_over(scratch_dir):
    digest = hashlib.sha256(b"body").hexdigest()
    own = [record(i, "u", b"body", digest, None, False) for i in range(3)]
    path = os.path.join(scratch_dir, "mixed.warc.gz")
    with open(path, "wb") as file:
        file.write(GZIP_MAGIC + own[0] + gzip.compress(b"something else") + own[1] + GZIP_MAGIC * 3 + own[2] + GZIP_MAGIC)
    size = os.path.getsize(path)
    whole = list(records_from(path, 0, size))
    assert len(whole) == 3
    for cut in range(0, size, 7):
        assert [*records_from(path, 0, cut), *records_from(path, cut, size)] == whole


def test_names_hold_page_ids():
    for page_id in (0, 5, -5, (1 << 63) - 1, -(1 << 63), None):
        assert page_of(record_id(page_id)) == page_id
