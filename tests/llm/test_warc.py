"""Archives against the pages they were written from, all made up for the test."""

import hashlib
import random

import pytest
import zstandard

from gridloss.llm.warc import parse_record, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, record_type string, payload int"
DATE = "2025-01-01T00:00:00Z"


@pytest.mark.parametrize("partitions", [1, 4])
def test_pages_come_back(spark, workdir, partitions):
    r = random.Random(2)
    htmls = [None, "", "<p>é\r\n\r\n日</p>", "x" * 99, "x" * 100, "\x00\x80 " * 60, *["".join(r.choices("<p> abé\n", k=r.randint(0, 4000))) for _ in range(30)]]
    rows = [(i, r.choice([None, "http://a/b c\r\nd", "http://ü"]), r.choice(htmls)) for i in range(200)]
    rows += [(None, "u", "y" * 150), (None, "u", "y" * 150), (None, None, htmls[4]), rows[0], rows[7], rows[7]]
    pages = spark.createDataFrame([(*x, "other", 1) for x in rows], SCHEMA).repartition(partitions)
    write_archives(pages, f"{workdir}/a", DATE)
    got = read_archives(spark, f"{workdir}/a").collect()
    first = {}
    for i, _, h in rows:
        if i is not None:
            first[h or ""] = min(i, first.get(h or "", i))
    expected = []
    for i, _, h in rows:
        raw = (h or "").encode()
        again = len(raw) >= 100 and i != first.get(h or "")
        digest = hashlib.sha256(raw).hexdigest()
        expected.append(str((i, len(raw), digest, "revisit" if again else "response", first[h] if again else None, None if again else raw)))
    found = [str((x.page_id, x.payload_bytes, x.payload_digest, x.record_type, x.refers_to, x.payload and bytes(x.payload) if x.payload else (None if x.payload is None else b""))) for x in got]
    assert sorted(found) == sorted(expected)
    assert {x.fault for x in got} == {None}


def test_archives_are_bounded(spark, workdir):
    r = random.Random(5)
    rows = [(i, f"u{i}", "".join(r.choices("abcdefgh", k=900)), "", 0) for i in range(6000)]
    pages = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    write_archives(pages, f"{workdir}/a", DATE, archive_bytes=1 << 18)
    sizes = [f.length for f in spark.read.format("binaryFile").load(f"{workdir}/a").select("length").collect()]
    assert len(sizes) > 6 and max(sizes) < (1 << 18) + 256 * 1000 + (1 << 15)
    got = read_archives(spark, f"{workdir}/a").collect()
    assert sorted((x.page_id, bytes(x.payload).decode(), x.fault) for x in got) == [(i, h, None) for i, _, h, *_ in rows]


def test_no_pages(spark, workdir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{workdir}/a", DATE)
    assert read_archives(spark, f"{workdir}/a").count() == 0


def test_faulty_records_are_named():
    good = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: d\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert parse_record(good)["fault"] is None and parse_record(good)["payload"] == b"abc"
    assert parse_record(good.replace(b": 3", b": 4"))["fault"] == "length"
    assert parse_record(good[:-1])["fault"] == "length"
    assert parse_record(good.replace(b"WARC-Date: d\r\n", b""))["fault"] == "headers"
    assert parse_record(good.replace(b"WARC/1.1", b"HTTP/1.1"))["fault"] == "headers"
    assert parse_record(good.replace(b"\r\nContent", b"\r\nWARC-Payload-Digest: sha256:00\r\nContent"))["fault"] == "digest"
    assert parse_record(b"")["fault"] == "headers"


def test_a_cut_archive_stops_the_job(spark, workdir):
    with open(f"{workdir}/cut.warc.zst", "wb") as file:
        file.write(zstandard.compress(b"WARC/1.1\r\n" * 99)[:-3])
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(spark, f"{workdir}/cut.warc.zst").count()
