import base64
import gzip
import hashlib

from vendora.llm.shared import new_folder
from vendora.llm.warc import archive_round_trip, file_system, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string, digest int, key int"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_revisits_refer_to_the_first_page(spark):
    rows = [(i, f"http://a/{i} b\n", t) for i, t in enumerate(
        ["<p>é", "", None, "<p>é", "WARC/1.1\r\n\r\nx\r\n\r\n", "only", "<p>é", "long " * 200_000])]
    rows += [(9, None, "only"), (9, None, "only"), (None, "u", "only")]
    found = archive_round_trip(table(spark, rows).repartition(4)).collect()
    first = {}
    for page, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(html or "", page)
    expected = []
    for page, _, html in rows:
        origin = first[html or ""]
        again = page is not None and page != origin
        expected.append((page, len((html or "").encode()), digest(html), "revisit" if again else "response",
                         origin if again else None))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_small_payloads_are_always_stored(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    found = {r.page_id: r.record_type for r in archive_round_trip(table(spark, rows), min_bytes=3).collect()}
    assert found == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_files_are_plain_archives(spark):
    folder = new_folder(spark, "archives")
    index = write_archives(table(spark, [(1, "http://a/", "<p>one"), (2, "http://b/", "<p>two")]).coalesce(1), folder)
    system, path = file_system(folder)
    (name,) = {r.file for r in index.collect()}
    with system.open_input_file(f"{path}/{name}") as file:
        text = gzip.decompress(file.read())
    assert text.count(b"WARC/1.1\r\n") == 3 and text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
    assert {(r.url, bytes(r.payload)) for r in read_archives(index, folder).collect()} == {
        ("http://a/", b"<p>one"), ("http://b/", b"<p>two")}


def test_empty_table(spark):
    assert archive_round_trip(table(spark, [])).count() == 0
