import gzip
import hashlib
import random

import pyarrow.fs
from pyspark.sql import functions as F

from stowage.llm import warc
from stowage.llm.warc import parse_record, payload_report, read_records, warc_record, write_archives
from tests.llm.rows import frame, ordered, prose

PAGE = "page_id long, url string, html string"


def pages():
    draw = random.Random(4)
    long, short = prose(draw, 400), "<p>short</p>"
    rows = [(i, f"http://a.example/{i}?q=ä b", long if i % 3 else prose(draw, 300)) for i in range(30)]
    rows += [(40, None, short), (41, "", short), (42, "u\r\nWARC-Type: x", None), (43, "u", ""), (29, "http://again.example", long)]
    return rows + [(None, "http://no.id", long), (50, "http://edge", "x" * 999), (51, "e", "x" * 999), (52, "e", "y" * 1000), (53, "e", "y" * 1000)]


def test_pages_come_back_as_written(spark, tmp_path):
    rows = pages()
    largest = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= 1000:
            largest[html] = max(i, largest.get(html, i))
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        other = largest.get(html, i) if i is not None else i
        revisit = other != i
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", other if revisit else None))
    folder = str(tmp_path / "archives")
    index = write_archives(frame(spark, rows, PAGE), folder)
    assert ordered(payload_report(read_records(index, folder)).collect()) == ordered(expected)
    # Some records by their index rows alone; each is a gzip member that stands by itself.
    some = index.where("page_id % 7 = 3")
    texts = {i: html for i, _, html in rows}
    for r in read_records(some, folder).where("record_type = 'response'").collect():
        assert r["payload"].decode() == (texts[r["page_id"]] or "")
    place = index.where("page_id = 42").first()
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    data = fs.open_input_file(f"{root}/{place['archive']}").read_at(place["length"], place["offset"])
    fields, payload = parse_record(gzip.decompress(data))
    assert fields["WARC-Type"] == "response" and payload == b""


def test_tasks_follow_the_size_of_the_records(spark, tmp_path, monkeypatch):
    rows = [(i, "u", prose(random.Random(i), 3000)) for i in range(12)]
    index = write_archives(frame(spark, rows, PAGE), str(tmp_path))
    monkeypatch.setattr(warc, "TASK_BYTES", index.agg(F.sum("length")).first()[0] // 5)
    records = read_records(index, str(tmp_path))
    assert records.select(F.spark_partition_id()).distinct().count() >= 5 and records.count() == 12


def test_a_record_parses_back():
    digest = hashlib.sha1(b"\r\n\r\nbody").hexdigest()
    fields, payload = parse_record(warc_record(1, "http://x/ y", b"\r\n\r\nbody", digest, None))
    assert payload == b"\r\n\r\nbody" and fields["WARC-Target-URI"] == "http://x/%20y"
    assert parse_record(warc_record(1, "http://x", b"body", digest, 9))[0]["WARC-Type"] == "revisit"


def test_no_pages(spark, tmp_path):
    rows = frame(spark, pages(), PAGE).withColumn("digest", F.lit("another column"))
    index = write_archives(rows.limit(0), str(tmp_path))
    assert payload_report(read_records(index, str(tmp_path))).count() == 0
