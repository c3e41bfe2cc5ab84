"""Archives round-trip, and damage costs only the damaged records; pages and damage are made up for the tests."""

import base64
import gzip
import hashlib

import pytest

from dugout.llm import warc


def records(pack):
    out = []
    for i in range(5):
        body = b"WARC/1.1 is no record here\r\n" * i
        out.append(pack(warc.record({"WARC-Record-ID": f"<urn:page:{i}>", "WARC-Block-Digest": f"sha1:{warc.payload_digest(body)}"}, body)))
    return out


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvage(pack):
    r = records(pack)
    broken = bytearray(r[3])
    broken[-12] ^= 0xFF
    data = r[0] + b"junk" + r[1] + r[2][:50] + bytes(broken) + r[4]
    got = list(warc.read_archive(data))
    assert [p.headers["warc-record-id"] for p in got if p.headers] == [f"<urn:page:{i}>" for i in (0, 1, 4)]
    gaps = [(p.start, p.end) for p in got if p.headers is None]
    start = len(r[0]) + 4 + len(r[1])
    assert gaps[0] == (len(r[0]), len(r[0]) + 4) and gaps[-1][1] == len(data) - len(r[4]) and min(a for a, _ in gaps[1:]) == start
    assert not list(warc.read_archive(b""))


def test_pages_round_trip(frame, spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n" * 2000, "<p>a</p>"]
    rows = [(i, f"http://h/{i}\r\nX: y", h) for i, h in enumerate(html)] + [(None, None, "<p>a</p>")]
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(frame(rows, "page_id long, url string, html string")).collect()}
    refers = {0: 5, 1: 5, 2: 3}
    for i, _, h in rows:
        payload = (h or "").encode()
        assert got[i] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                          "revisit" if i in refers else "response", refers.get(i))
    assert warc.archive_pages(frame([], "page_id long, url string, html string")).count() == 0


def test_gaps_are_listed(spark):
    r = records(gzip.compress)
    files = spark.createDataFrame([("f", bytearray(r[0] + b"junk" + r[1])), ("empty", bytearray())], "path string, content binary")
    found, gaps = warc.read_archives(files)
    assert found.count() == 2 and [tuple(g) for g in gaps.collect()] == [("f", len(r[0]), len(r[0]) + 4)]


def test_members_with_several_records():
    r = records(bytes)
    whole = gzip.compress(b"".join(r))
    damaged = gzip.compress(r[0] + r[1][:-9] + r[2] + b"junk" + r[3])
    got = list(warc.read_archive(whole + b"junk" + damaged))
    assert [p.headers and p.headers["warc-record-id"][-2] for p in got] == [*"01234", None, *"023", None]
    assert {(p.start, p.end) for p in got[:5]} == {(0, len(whole))} and (got[5].start, got[5].end) == (len(whole), len(whole) + 4)
