import gzip
import hashlib
import re
from pathlib import Path

import pytest

from rampwise.llm.fixity import MerkleTrees, audit_replicas, locate_differences
from rampwise.llm.warc import hash_records, write_archives
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, table

SPANS = (1, 2**10, 2**62)
DATE = "2025-01-01T00:00:00Z"
# Synthetic pages, including a body that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    *(
        (f"https://example.org/{i}", f"<p>{generate_text(i, 60)}</p>")
        for i in range(20)
    ),
    *[(None, None)] * 2,
    ("https://example.org/é\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n"),
    ("https://example.org/long", generate_text("long", 50_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write all pages to one WARC archive and return its bytes and its records sorted by offset."""
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    pages = with_conflicting_columns(
        table(spark, "url string, html string", PAGES), "file"
    ).coalesce(1)
    (file_info,) = write_archives(pages, str(archive_dir), DATE).collect()
    content = (archive_dir / file_info.file).read_bytes()
    assert (file_info.n_records, file_info.n_bytes) == (len(PAGES) + 1, len(content))
    return content, hash_records(spark, str(archive_dir)).orderBy("offset").collect()


def write_files(root_dir: Path, **files: bytes) -> str:
    (root_dir / "crawl").mkdir(parents=True)
    for name, content in files.items():
        (root_dir / "crawl" / f"{name}.warc.gz").write_bytes(content)
    return str(root_dir)


def test_each_record_decompresses_independently_to_source_page(archive):
    content, (_, *records) = archive
    assert len({record.record_id for record in records}) == len(PAGES)
    for record, (_, html) in zip(records, PAGES, strict=True):
        compressed = content[record.offset : record.offset + record.length]
        header, _, body = gzip.decompress(compressed).partition(b"\r\n\r\n")
        assert record.intact and record.sha256 == hashlib.sha256(compressed).digest()
        assert re.findall(rb"\nWARC-Type: (\w+)", header) == [b"resource"]
        assert body == (html or "").encode() + b"\r\n\r\n" and header.endswith(
            b"Length: %d" % (len(body) - 4)
        )


def test_audit_locates_corrupt_and_missing_records(spark, archive, tmp_path):
    content, records = archive

    # Simulate corruption by flipping a single bit.
    def flip_bit(offset):
        return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]

    first_two_records = content[: records[2].offset]
    mtime_offset = records[7].offset + 4
    intact_files = dict.fromkeys(("whole", "rotten", "cut", "restamped"), content)
    primary = write_files(
        tmp_path / "primary",
        **intact_files,
        lost=first_two_records,
        emptied=first_two_records,
        ours=flip_bit(records[3].offset),
    )
    corrupt_files = {
        "rotten": flip_bit(records[5].offset + 99),
        "cut": content[:-10],
        "restamped": flip_bit(mtime_offset),
    }
    replica = write_files(
        tmp_path / "replica", **intact_files | corrupt_files, emptied=b"", ours=content
    )
    expected = [
        ("rotten", 5, "intact", "damaged", "primary"),
        ("cut", -1, "intact", "damaged", "primary"),
        ("restamped", 7, "intact", "intact", None),
        ("ours", 3, "damaged", "intact", "replica"),
        *(
            (name, i, "intact", "missing", "primary")
            for name in ("lost", "emptied")
            for i in (0, 1)
        ),
    ]
    assert_same_rows(
        audit_replicas(spark, primary, replica, SPANS).drop(
            "target_uri", "primary_sha256", "replica_sha256"
        ),
        [
            (
                f"crawl/{name}.warc.gz",
                records[i].offset,
                records[i].length,
                records[i].record_id,
                *states,
            )
            for name, i, *states in expected
        ],
    )


def test_audit_locates_corrupt_records_in_uncompressed_archives(
    spark, archive, tmp_path
):
    content, records = archive
    uncompressed = [
        gzip.decompress(content[record.offset : record.offset + record.length])
        for record in records
    ]
    for digest_header in (
        b"",
        b"WARC-Block-Digest: SHA-1:%s\r\n" % hashlib.sha1(b"hi").hexdigest().encode(),
    ):
        uncompressed.append(
            b"WARC/1.0\r\n%scontent-length: 2\r\n\r\nhi\r\n\r\n" % digest_header
        )
    # Simulate corruption. Headers have no checksum, so the audit cannot tell which copy has the correct URL.
    corrupt_records = {
        2: uncompressed[2].replace(b"<p>", b"<q>"),
        4: re.sub(rb"Content-Length: \d", b"Content-Length: 9", uncompressed[4]),
        6: bytes(len(uncompressed[6])),
        8: uncompressed[8].replace(b"example.org", b"example.com"),
        len(uncompressed) - 1: uncompressed[-1].replace(b"hi", b"ho"),
    }
    for side, chunks in (
        ("primary", uncompressed),
        ("replica", (dict(enumerate(uncompressed)) | corrupt_records).values()),
    ):
        (tmp_path / side).mkdir()
        (tmp_path / side / "pages.warc").write_bytes(b"".join(chunks))
    result = audit_replicas(
        spark, str(tmp_path / "primary"), str(tmp_path / "replica"), SPANS
    )
    assert_same_rows(
        result.select("offset", "length", "primary_state", "repair_from"),
        [
            (
                sum(map(len, uncompressed[:i])),
                len(uncompressed[i]),
                "intact",
                None if i == 8 else "primary",
            )
            for i in corrupt_records
        ],
    )


def test_skips_subtree_comparison_when_roots_match(spark, archive, tmp_path):
    trees = MerkleTrees.build(
        hash_records(spark, write_files(tmp_path, only=archive[0])), SPANS
    )
    trees_without_leaves = MerkleTrees(
        SPANS, (trees.levels[0].limit(0), *trees.levels[1:])
    )
    assert trees.roots.count() == 1
    assert locate_differences(trees, trees_without_leaves).collect() == []


def test_empty_table_produces_no_archives_or_audit_findings(spark, output):
    assert (
        write_archives(
            table(spark, "url string, html string", []), output, DATE
        ).collect()
        == []
    )
    assert audit_replicas(spark, output, output, SPANS).collect() == []
