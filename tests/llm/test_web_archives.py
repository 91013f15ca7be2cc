import gzip

import pyarrow as pa
import pytest

from eventlens.llm.web_archives import arc_records, archived_pages, convert_arc, read_warc

HEADS = {1: b"URL IP-address Archive-date Content-type Archive-length",
         2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version, records):
    """A made-up ARC file: (url, body) records of the given version."""
    block = b"%d 0 test\n%s\n" % (version, HEADS[version])
    out = b"filedesc://t.arc 0.0.0.0 20080102030405 text/plain %d\n%s\n" % (len(block), block)
    for url, body in records:
        more = b"200 - - 0 t.arc " if version == 2 else b""
        out += b"%s 192.0.2.7 20080102030405 text/html %s%d\n%s\n" % (url.encode(), more, len(body), body)
    return out


def http(number, payload):
    return b"HTTP/1.1 200 OK\r\nX-Record-Number: %d\r\n\r\n%s" % (number, payload)


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records_by_declared_length(version):
    bodies = [b"one\nline", b"", b"http://x 1 2 text/html 3\nnot a header", b"\xff\xfe\r\n\r\n"]
    data = arc(version, [(f"http://a b/{i}", b) for i, b in enumerate(bodies)])
    for content in (data, gzip.compress(data)):
        found = list(arc_records(content))
        assert [b for _, b, _ in found] == bodies and found[0][0]["url"] == "http://a b/0"
    assert list(arc_records(data[:-2]))[-1][2]  # the last record is cut short
    assert list(arc_records(b"")) == []


def test_conversion_round_trip(spark, tmp_path):
    binary = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    first = arc(1, [("http://a/5", http(5, b"same")), ("http://a/3", http(3, b"")), ("http://a/9", http(9, binary))])
    second = arc(2, [("http://a/2", http(2, b"same")), ("http://a/8", http(8, b"")), ("http://a/7", http(7, b"same"))])
    files = spark.createDataFrame(pa.table({"content": pa.array([first, gzip.compress(second), b""], pa.binary())}))
    convert_arc(files, f"{tmp_path}/warc")
    rows = {r.page_id: r for r in archived_pages(spark, f"{tmp_path}/warc").collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        2: ("response", None, 4), 5: ("revisit", 2, 4), 7: ("revisit", 2, 4),
        3: ("response", None, 0), 8: ("revisit", 3, 0), 9: ("response", None, len(binary))}
    assert rows[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # SHA-1 of nothing
    assert rows[3].date == "2008-01-02T03:04:05Z"
    assert read_warc(spark, f"{tmp_path}/warc").select("record_id").distinct().count() == 6


def test_repeated_records_and_large_ones(spark, tmp_path):
    large = b"x" * 5000
    content = arc(1, [("http://a/1", http(1, b"same"))] * 2 + [("http://a/2", http(2, b"same")), ("http://a/4", http(4, large)), ("http://a/5", http(5, large + b"y"))])
    files = spark.createDataFrame(pa.table({"content": pa.array([content], pa.binary())})).coalesce(1)
    convert_arc(files, f"{tmp_path}/warc", file_bytes=4000)
    rows = archived_pages(spark, f"{tmp_path}/warc").select("page_id", "record_type", "refers_to", "payload_bytes").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "response", None, 4), (1, "response", None, 4), (2, "revisit", 1, 4), (4, "response", None, 5000), (5, "response", None, 5001)]
    written = [gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").rglob("*.gz")]
    assert len(written) >= 3 and all(len(w) <= 4000 or w.count(b"WARC-Record-ID") == 1 for w in written)


def test_no_archives(spark, tmp_path):
    convert_arc(spark.createDataFrame([], "content binary"), f"{tmp_path}/warc")
    assert archived_pages(spark, f"{tmp_path}/warc").count() == 0
