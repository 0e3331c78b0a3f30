"""Tests that WARC files round-trip and that fixity audits report exactly the corrupted records."""

import gzip
import re
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_docs_df, random_text
from tillbook.llm import fixity
from tillbook.llm.fixity import MerkleTrees, audit_fixity
from tillbook.llm.warc import pack_warc, index_warc_records

PAGE_SCHEMA = "page_id long, url string, html string"
FILE_SCHEMA = "file_path string, file_bytes binary"
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
TREE_OPTIONS = {"range_bytes": 512, "fanout": 4}


def record(number, block=None):
    block = random_text(number, 30).encode() if block is None else block
    header = f"WARC/1.0\r\nWARC-Record-ID: <id:{number}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def offsets(records):
    return [0, *accumulate(map(len, records))]


def corrupt_byte(content, offset):
    """Simulate corruption by flipping bits in the byte at ``offset``."""
    return content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]


def build_merkle_trees(spark, files):
    return MerkleTrees.of(
        index_warc_records(create_docs_df(spark, files, FILE_SCHEMA)), **TREE_OPTIONS
    )


def test_packed_pages_round_trip(spark):
    rows = [(n, f"http://example.org/{n}", random_text(n, 50)) for n in range(40)]
    edge_cases = [
        (None, None, None),
        (41, "http://a/\r\nb", "é\r\n\r\nWARC/1.1\r\n"),
        rows[0],
    ]
    rows += [*edge_cases, (42, "http://long/", random_text(0, 200_000))]
    files_df = pack_warc(
        create_docs_df(spark, rows, PAGE_SCHEMA), NEW_YEAR, file_bytes=400_000
    )
    contents, pages = dict(files_df.collect()), []
    for entry in index_warc_records(files_df).collect():
        gzip_member = contents[entry.file_path][
            entry.offset : entry.offset + entry.length
        ]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
        assert entry.readable and fields["WARC-Record-ID"] == f"<{entry.record_id}>"
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        pages.append((fields["WARC-Target-URI"], block[:-4].decode()))
    assert len(contents) > 1
    expected = [
        ((url or "about:blank").replace("\r\n", ""), html or "")
        for _, url, html in rows
    ]
    assert_same_rows(pages, expected)


@pytest.mark.usefixtures("either_join")
def test_audit_locates_each_corruption_type(spark):
    records = [record(n) for n in range(30)] + [record(30, record(99))]
    gzip_records = [gzip.compress(raw_record, mtime=0) for raw_record in records]
    raw_offsets = offsets(records)
    gzip_offsets = offsets(gzip_records)
    content = b"".join(records)
    names = ["same.warc", "flip.warc", "cut.warc", "gap.warc", "more.warc", "lost.warc"]
    original = dict.fromkeys(names, content) | {
        "flip.warc.gz": b"".join(gzip_records),
        "empty.warc": b"",
    }
    replica = {
        "same.warc": content,
        "flip.warc": corrupt_byte(
            corrupt_byte(content, raw_offsets[3] + 90), raw_offsets[20]
        ),
        "flip.warc.gz": corrupt_byte(b"".join(gzip_records), gzip_offsets[7] + 40),
        "cut.warc": content[: raw_offsets[29] + 70],
        "gap.warc": b"".join(records[:28] + records[29:]),
        "more.warc": content + record(31),
        "empty.warc": None,
        "new.warc": content,
        None: content,
    }
    replica_with_duplicates = [
        *replica.items(),
        ("flip.warc", replica["flip.warc"]),
        ("same.warc", content),
    ]
    findings_df = audit_fixity(
        build_merkle_trees(spark, original.items()),
        build_merkle_trees(spark, replica_with_duplicates),
    )
    damaged_files = ["flip.warc", "flip.warc.gz", "cut.warc", "gap.warc", "more.warc"]
    assert_same_rows(
        findings_df.select("file_path", "finding", "offset", "record_id"),
        [
            *((name, "damaged", None, None) for name in damaged_files),
            ("same.warc", "intact", None, None),
            ("empty.warc", "intact", None, None),
            ("lost.warc", "missing_file", None, None),
            ("new.warc", "extra_file", None, None),
            ("flip.warc", "altered", raw_offsets[3], "id:3"),
            ("flip.warc", "altered", raw_offsets[20], "id:20"),
            ("flip.warc.gz", "altered", gzip_offsets[7], "id:7"),
            ("cut.warc", "altered", raw_offsets[29], "id:29"),
            ("cut.warc", "missing", raw_offsets[30], "id:30"),
            ("gap.warc", "missing", raw_offsets[28], "id:28"),
            ("gap.warc", "moved", raw_offsets[29], "id:29"),
            ("gap.warc", "moved", raw_offsets[30], "id:30"),
            ("more.warc", "extra", raw_offsets[31], "id:31"),
        ],
    )


def test_directory_audit_traverses_only_mismatched_subtrees(
    spark, tmp_path, monkeypatch
):
    content = b"".join(record(n) for n in range(400))
    (tmp_path / "a.warc").write_bytes(corrupt_byte(content, len(content) // 2))
    node_counts, real_compared = [], fixity._compared

    def compared_spy(original, replica):
        node_counts.append(original.count())
        return real_compared(original, replica)

    monkeypatch.setattr(fixity, "_compared", compared_spy)
    replica = MerkleTrees.at(spark, str(tmp_path), **TREE_OPTIONS)
    findings = audit_fixity(
        build_merkle_trees(spark, [("a.warc", content)]), replica
    ).collect()
    assert sorted(row.finding for row in findings) == ["altered", "damaged"]
    assert node_counts == [1, 4, 4, 4, 4]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_records_in_one_file_are_matched_across_multiple_partitions(spark):
    missing_record = record(1, b"short")
    duplicates = [record(2)] * 400
    original, replica = (
        [("a.warc", b"".join(records))]
        for records in ([missing_record, *duplicates], duplicates[1:])
    )
    findings = audit_fixity(
        build_merkle_trees(spark, original), build_merkle_trees(spark, replica)
    )
    findings = findings.select(
        "finding", "offset", F.spark_partition_id().alias("task")
    ).collect()
    first_offset, *moved_offsets, last_offset, _ = offsets(
        [missing_record, *duplicates]
    )
    expected_damage = [
        ("damaged", None),
        ("missing", first_offset),
        ("missing", last_offset),
    ]
    assert_same_rows(
        [row[:2] for row in findings],
        expected_damage + [("moved", offset) for offset in moved_offsets],
    )
    assert len({row.task for row in findings if row.finding == "moved"}) > 1


def test_merkle_root_is_independent_of_other_files(spark):
    small_file = ("a.warc", record(1))
    large_file = ("b.warc", b"".join(map(record, range(20))))
    findings_df = audit_fixity(
        build_merkle_trees(spark, [small_file]),
        build_merkle_trees(spark, [small_file, large_file]),
    )
    expected = [("a.warc", "intact"), ("b.warc", "extra_file")]
    assert_same_rows(findings_df.select("file_path", "finding"), expected)


def test_empty_input_produces_no_files_or_findings(spark):
    empty_trees = MerkleTrees.of(
        index_warc_records(pack_warc(create_docs_df(spark, [], PAGE_SCHEMA), NEW_YEAR))
    )
    assert audit_fixity(empty_trees, empty_trees).collect() == []
