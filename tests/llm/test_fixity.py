"""The audit finds exactly the records that were changed for the test."""

from __future__ import annotations

import re

from wipeframe.llm.fixity import audit, leaves, warc_records

SCHEMA = "page_id long, url string, html string, length long"


def test_finds_changed_records(spark):
    pages = [(i, f"http://site{i % 9}.example/{i}", None if i % 50 == 0 else "ü<p>" * (i % 7), 1) for i in [*range(0, 2500, 2), *range(7000, 7010)]]
    changed = {4: "x", 1998: "", 2400: None}
    replica = [(i, u, changed.get(i, h), 1) for i, u, h, _ in pages if i not in (10, 7003)] + [(3, "new", "new", 1)]
    first, second = (spark.createDataFrame(x, SCHEMA) for x in (pages, replica))
    got = {r.page_id: r.state for r in audit(first, second).collect()}
    assert got == {4: "altered", 1998: "altered", 10: "missing", 7003: "missing", 3: "added"}
    assert audit(first, first).count() == 0
    assert audit(first.limit(0), second.limit(0)).count() == 0


def test_offsets_address_the_archive_file(spark):
    pages = spark.createDataFrame([(5, "u", "abc", 1), (1, None, None, 1), (2, "v", "ü", 1), (None, "w", "x", 1)], SCHEMA)
    records = {r.slot: bytes(r.record) for r in warc_records(pages).collect()}
    file = b"".join(records[k] for k in sorted(records))
    for r in leaves(warc_records(pages)).collect():
        assert file[r.offset : r.offset + r.length] == records[r.slot]
    assert b"Content-Length: 2\r\n\r\n\xc3\xbc\r\n\r\n" in records[2]


def test_records_have_the_mandatory_fields(spark):
    rows = [(1, "http://a.example/", "<p>", 1), (2, "http://a.example/", "<p>", 1), (3, None, None, 1)]
    ids = set()
    for r in warc_records(spark.createDataFrame(rows, SCHEMA), "2024-05-01T10:00:00Z").collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(x.split(": ", 1) for x in lines)
        assert version == "WARC/1.0" and fields["WARC-Date"] == "2024-05-01T10:00:00Z" and fields["WARC-Type"] == "resource"
        assert int(fields["Content-Length"]) == len(rest) - 4
        ids.add(re.fullmatch(r"<urn:uuid:([0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-8[0-9a-f]{3}-[0-9a-f]{12})>", fields["WARC-Record-ID"])[1])
    assert len(ids) == 3
