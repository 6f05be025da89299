"""WARC files and their fixity audit, on pages and damage made up for the test."""

import gzip
import os

import pytest

from bourse.llm import warc_audit, warc_files

PAGES = [(i, f"https://example.org/{i}?q=é", f"<p>page {i}</p>" * (i * 7 % 50)) for i in range(300)]
ODD = [(None, None, None), (5, "http://a b\r\nc", ""), (5, "http://a b\r\nc", ""), (6, "u", "long text " * 2_000_000)]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    pages = spark.createDataFrame(PAGES + ODD, "page_id long, url string, html string").coalesce(1)
    return warc_files.write_warc_files(pages, f"file://{tmp_path_factory.mktemp('warc')}", file_bytes=30_000)


def content(path):
    with open(path.removeprefix("file://"), "rb") as file:
        return file.read()


def replica(spark, files, folder, damage):
    """Copies of the files, with ``damage`` done to the bytes of the first one."""
    paths = sorted(r.path for r in files.collect())
    for n, path in enumerate(paths):
        with open(os.path.join(folder, os.path.basename(path)), "wb") as file:
            file.write(content(path) if n else damage(content(path)))
    return spark.createDataFrame([(os.path.join("file://" + str(folder), os.path.basename(p)),) for p in paths], "path string")


def records_of_first(files):
    return list(warc_files.read_records(min(r.path for r in files.collect())))


def test_files_hold_every_page_once(files):
    manifest = sorted(files.collect())
    assert len(manifest) > 1 and sum(r.records for r in manifest) == len(PAGES + ODD)
    bodies = []
    for path, records in manifest:
        stored, found = content(path), list(warc_files.read_records(path))
        assert len(found) == records and sum(r[1] for r in found) == len(stored)
        for offset, length, _ in found:
            head, _, body = gzip.decompress(stored[offset:offset + length]).partition(b"\r\n\r\n")
            assert head.count(b"\r\n") == 6 and head.startswith(b"WARC/1.0\r\n")
            assert int(head.rpartition(b" ")[2]) == len(body) - 4
            bodies.append(body[:-4].decode())
    assert bodies == [html or "" for *_, html in PAGES + ODD]


def test_equal_replicas_and_no_files_give_no_rows(spark, files, tmp_path):
    assert warc_audit.audit(files, replica(spark, files, tmp_path, lambda b: b)).isEmpty()
    empty = warc_files.write_warc_files(spark.createDataFrame([], "url string, html string"), f"file://{tmp_path}")
    assert empty.isEmpty() and warc_audit.audit(empty, empty).isEmpty()


def test_a_changed_byte_is_found_where_it_is(spark, files, tmp_path):
    offset, length, digest = records_of_first(files)[7]
    middle = offset + length // 2
    copy = replica(spark, files, tmp_path, lambda b: b[:middle] + bytes([b[middle] ^ 1]) + b[middle + 1:])
    row, = warc_audit.audit(files, copy).collect()
    assert (row.offset, row.kind, row.moved_by, row.hash_here) == (offset, "changed", 0, digest)


def test_damage_that_moves_later_records(spark, files, tmp_path):
    """One record loses a byte and a later one is gone; all that follow are sound but lie elsewhere."""
    records = records_of_first(files)
    (cut, cut_length, _), (gone, gone_length, _) = records[3], records[9]
    end = cut + cut_length
    copy = replica(spark, files, tmp_path, lambda b: b[:end - 1] + b[end:gone] + b[gone + gone_length:])
    found = {(r.kind, r.offset, r.records, r.moved_by) for r in warc_audit.audit(files, copy).collect()}
    assert found == {("changed", cut, 1, 0), ("missing", gone, 1, 0), ("moved", records[4][0], 5, -1),
                     ("moved", records[10][0], len(records) - 10, -1 - gone_length)}


def test_a_lost_file_is_reported_record_by_record(spark, files):
    lost = min(r.path for r in files.collect())
    found = warc_audit.audit(files, files.where(files.path != lost)).collect()
    assert sorted(r.offset for r in found) == [r[0] for r in records_of_first(files)]
    assert {r.kind for r in found} == {"missing"}
