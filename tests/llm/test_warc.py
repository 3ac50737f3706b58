import base64
import hashlib
import os

import pytest

from speechframe.llm import warc
from speechframe.session import work_dir
from tests.llm.helpers import empty_like, rows

DATE = "2026-01-01T00:00:00Z"
PAGES = [
    (5, "http://a.example/é", "<p>one</p>"), (2, "http://b.example/", "<p>one</p>"), (9, None, "<p>one</p>"),
    (3, "http://c.example/\r\nX: y", None), (4, "u", ""), (7, "u", "é\r\n\r\nWARC/1.1\r\n" * 2000), (8, "u", "x"), (8, "u", "x"), (None, "u", "null id"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "z") for p in PAGES], "page_id long, url string, html string, digest string")


def expected(least):
    first, seen, out = {}, set(), []
    for i, _, html in PAGES:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    for i, _, html in PAGES:
        data = (html or "").encode()
        revisit = len(data) >= least and (i != first.get(html or "", i) or (i, html) in seen)
        seen.add((i, html))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((i, len(data), digest, "revisit" if revisit else "response", first[html or ""] if revisit else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, pages, least):
    folder = work_dir(spark, "archives")
    warc.write_archives(pages, folder, DATE, least_revisit=least, pages_per_shard=3, file_bytes=600)
    assert rows(warc.read_archives(spark, folder).drop("url")) == expected(least)


def files(folder):
    path = folder.removeprefix("file:")
    return {f: open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.endswith(".gz")}


def test_same_pages_give_the_same_files(spark, pages):
    folders = [work_dir(spark, "archives") for _ in range(2)]
    for n, folder in zip((1, 5), folders):
        warc.write_archives(pages.repartition(n), folder, DATE, pages_per_shard=3, file_bytes=600)
    one, two = map(files, folders)
    assert one == two and len(one) > 3
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, folders[0], DATE)


def test_files_outside_the_manifest_are_not_read(spark, pages):
    folder = work_dir(spark, "archives")
    warc.write_archives(pages, folder, DATE)
    with open(os.path.join(folder.removeprefix("file:"), "shard-0000099-0000.warc.gz"), "wb") as left_over:
        left_over.write(b"half a rec")
    assert warc.read_archives(spark, folder).count() == len(PAGES)


def test_no_pages(spark, pages):
    folder = work_dir(spark, "archives")
    warc.write_archives(empty_like(pages), folder, DATE)
    assert warc.read_archives(spark, folder).count() == 0
