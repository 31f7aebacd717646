"""Test WARC round trips and fixity audits of deliberately corrupted replicas."""

import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import pytest

from spikeyard.llm import fixity, jobs, warc
from spikeyard.llm.warc_framing import Framing
from tests.building import make_df
from tests.comparing import assert_rows, rows_of

DATE = "2024-01-01T00:00:00Z"


def record(page_id: int, body: bytes | None = None) -> bytes:
    body = body or f"page {page_id} quotes WARC/1.1\r\n\r\n".encode() * 3
    header = f"WARC/1.0\r\nWARC-Target-URI: http://a.test/{page_id}\r\nContent-Length: {len(body)}"
    return header.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


RECORDS = [record(page_id) for page_id in range(100, 140)]
SIZE = len(RECORDS[0])
VALID_CONTENT = b"".join(RECORDS)


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def stretches(content: bytes, zipped: bool = False) -> list[tuple]:
    return list(Framing(io.BytesIO(content), zipped).stretches(0, len(content)))


def store(base_dir: Path, copies: list[tuple], suffix: str = ".warc") -> dict[str, str]:
    for replica, name, content in copies:
        path = base_dir / replica / f"{name}{suffix}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return {replica: str(base_dir / replica) for replica, _, _ in copies}


def build_replica_trees(
    spark, base_dir: Path, copies: list[tuple]
) -> fixity.MerkleTrees:
    files = warc.list_replicas(spark, store(base_dir, copies))
    records = warc.hash_records(files.selectExpr("*", "'x' AS hash", "'y' AS split"))
    return fixity.build_trees(records, range_bytes=1024, fanout=3)


def brute_force_compare(copies: dict[str, bytes]) -> list[tuple]:
    """Compare copies of one gzipped file at each offset and return (replica, offset, finding)."""
    records = {
        replica: {
            start: (data[start:end], header)
            for start, end, header in stretches(data, True)
        }
        for replica, data in copies.items()
    }
    well_formed = [
        by_offset
        for by_offset in records.values()
        if all(header for _, header in by_offset.values())
    ]
    faults = []
    for offset in set().union(*records.values()):
        by_replica = {
            replica: by_offset.get(offset, (None, None))
            for replica, by_offset in records.items()
        }
        votes = Counter(content for content, header in by_replica.values() if header)
        votes[None] = sum(offset not in by_offset for by_offset in well_formed)
        [(consensus, n_votes)] = votes.most_common(1)
        for replica, (content, header) in by_replica.items():
            if 2 * n_votes > votes.total():
                finding = (
                    "missing"
                    if not content
                    else "altered" if consensus else "unexpected"
                )
                faults += [(replica, offset, finding)] * (content != consensus)
            elif content and not header:
                faults.append((replica, offset, "malformed"))
            elif n_votes:
                faults.append((replica, offset, "disputed"))
    default_finding = "intact" if len(copies) > 1 else "only_copy"
    unflagged = set("abc") - {replica for replica, _, _ in faults}
    return faults + [
        (name, None, default_finding if name in copies else "missing")
        for name in unflagged
    ]


def test_warc_round_trip_preserves_pages(spark, tmp_path):
    pages = [
        (n, f"http://a.test/{n}", f"<p>é{n}\r\n\r\nWARC/1.1\r\n</p>") for n in range(30)
    ]
    pages += [
        (None,) * 3,
        (30, "http://a.test/\r\nlong", "x" * 300_000),
        (31, "", ""),
        pages[0],
    ]
    pages_df = make_df(
        spark, "page_id url html file", [(*page, "x") for page in pages]
    ).coalesce(1)
    written = rows_of(
        warc.write_pages(pages_df, f"{tmp_path}/a b", DATE, file_bytes=2000)
    )
    contents = [
        gzip.decompress((tmp_path / "a b" / file).read_bytes()) for file, _ in written
    ]
    bodies = [
        (content[start + len(header) : end - 4].decode(),)
        for content in contents
        for start, end, header in stretches(content)
    ]
    assert len(written) > 3
    assert_rows(bodies, [(html or "",) for *_, html in pages])
    assert warc.write_pages(pages_df.limit(0), f"{tmp_path}/none", DATE).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_pages(pages_df, f"{tmp_path}/a b", DATE)


def test_audit_locates_each_corruption_type_by_replica_and_record(spark, tmp_path):
    cases = {
        "body": flip_bit(VALID_CONTENT, 18 * SIZE - 9),
        "header": flip_bit(VALID_CONTENT, 0),
        "cut": VALID_CONTENT[: 38 * SIZE],
        "grown": VALID_CONTENT + record(999),
        "blank": b"",
        "inserted": VALID_CONTENT[: 38 * SIZE - 9]
        + b"??"
        + VALID_CONTENT[38 * SIZE - 9 :],
        "dropped": VALID_CONTENT.replace(RECORDS[37], b""),
        "sound": VALID_CONTENT,
    }
    copies = [(replica, file, VALID_CONTENT) for replica in "ab" for file in cases]
    copies += [("c", file, content) for file, content in cases.items()]
    copies += [
        ("a", "last", VALID_CONTENT),
        *((replica, "torn", VALID_CONTENT[:-7]) for replica in "abc"),
    ]
    report = fixity.audit(build_replica_trees(spark, tmp_path, copies), ["a", "b", "c"])
    faults = report.filter("finding != 'intact'")
    displaced = [(file, n) for file in ("inserted", "dropped") for n in (38, 39)]
    assert_rows(
        faults.selectExpr(
            "replica", "replace(file, '.warc')", "offset", "finding", "target_uri"
        ),
        [
            ("c", "body", 17 * SIZE, "altered", "http://a.test/117"),
            ("c", "header", 0, "altered", "http://a.test/100"),
            ("c", "cut", 38 * SIZE, "missing", "http://a.test/138"),
            ("c", "cut", 39 * SIZE, "missing", "http://a.test/139"),
            ("c", "grown", 40 * SIZE, "unexpected", "http://a.test/999"),
            ("c", "blank", None, "missing", None),
            ("c", "inserted", 37 * SIZE, "altered", "http://a.test/137"),
            ("c", "inserted", 38 * SIZE, "unexpected", None),
            ("c", "dropped", 37 * SIZE, "missing", "http://a.test/137"),
            *(
                ("c", file, n * SIZE, "displaced", f"http://a.test/1{n}")
                for file, n in displaced
            ),
            ("a", "last", None, "only_copy", None),
            *((replica, "last", None, "missing", None) for replica in "bc"),
            *((replica, "torn", 39 * SIZE, "malformed", None) for replica in "abc"),
        ],
    )
    assert report.filter("finding = 'intact'").count() == 2 * len(cases) + 1


def test_archive_audit_matches_brute_force(spark, tmp_path):
    rng = random.Random(4)
    valid_content = b"".join(gzip.compress(rec, mtime=0) for rec in RECORDS[:9])
    files = {}
    for file_id in range(80):
        offsets = [rng.randrange(1, len(valid_content)) for _ in range(3)]
        variants = (
            [valid_content, None] * 2
            + [flip_bit(valid_content, offset) for offset in offsets[:2]]
            + [valid_content[: offsets[2]]]
        )
        copies = {
            replica: content for replica in "abc" if (content := rng.choice(variants))
        }
        files |= {f"20 24/{file_id}.warc.gz": copies} if copies else {}
    store(
        tmp_path,
        [(r, file, c) for file, copies in files.items() for r, c in copies.items()],
        "",
    )
    expected = [
        (file, *row)
        for file, copies in files.items()
        for row in brute_force_compare(copies)
    ]
    assert {"only_copy", "malformed", "altered", "missing", "intact"} <= {
        r[3] for r in expected
    }
    report = jobs.audit_archives(spark, str(tmp_path))
    assert_rows(report.select("file", "replica", "offset", "finding"), expected)


def test_prunes_matching_branches_and_reports_two_replica_tie_as_disputed(
    spark, tmp_path, monkeypatch
):
    trees = build_replica_trees(
        spark,
        tmp_path,
        [("a", "f", VALID_CONTENT), ("b", "f", flip_bit(VALID_CONTENT, SIZE - 9))],
    )
    visited_counts = []
    original_mismatches = fixity._mismatches

    def mismatches_spy(nodes, *args):
        visited_counts.append(nodes.count() // 2)
        return original_mismatches(nodes, *args)

    monkeypatch.setattr(fixity, "_mismatches", mismatches_spy)
    actual = fixity.find_corrupt_records(trees, ["a", "b"]).select(
        "replica", "offset", "finding"
    )
    assert_rows(actual, [("a", 0, "disputed"), ("b", 0, "disputed")])
    assert [level.count() // 2 for level in (*trees.levels, trees.records)] == [
        1,
        2,
        6,
        40,
    ]
    assert visited_counts == [1, 2, 3, 7]


def test_split_reads_match_sequential_scan(spark, tmp_path):
    content = (
        VALID_CONTENT[: 9 * SIZE]
        + record(7, VALID_CONTENT[: 5 * SIZE])
        + flip_bit(VALID_CONTENT, 6 * SIZE)[:-1]
    )
    files = warc.list_replicas(spark, store(tmp_path, [("a", "nested", content)]))
    actual = warc.hash_records(files, split_bytes=500).select(
        "offset", "is_sound", "hash"
    )
    expected = [
        (start, bool(header), hashlib.sha256(content[start:end]).digest())
        for start, end, header in stretches(content)
    ]
    assert len(expected) == 50
    assert_rows(actual, expected)


def test_reads_record_over_2gb_with_bounded_memory(tmp_path):
    with open(tmp_path / "sparse.warc", "w+b") as file:
        start = (
            file.write(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % 2**31) + 2**31 + 4
        )
        file.seek(start - 4)
        file.write(b"\r\n\r\n" + RECORDS[0])
        framing = Framing(file, zipped=False)
        tracemalloc.start()
        bounds = [segment[:2] for segment in framing.stretches(0, start + SIZE)]
        framing.digest(start - 2**27, start)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert bounds == [(0, start), (start, start + SIZE)] and peak_bytes < 2**23


@pytest.mark.parametrize("zipped", [False, True])
def test_segments_cover_every_byte_of_corrupted_files(zipped):
    content = b"".join(gzip.compress(rec) if zipped else rec for rec in RECORDS[:3])
    for offset in range(len(content)):
        for corrupted in (flip_bit(content, offset), content[:offset]):
            assert (
                b"".join(corrupted[a:b] for a, b, _ in stretches(corrupted, zipped))
                == corrupted
            )


def test_empty_input_has_no_findings(spark, tmp_path):
    assert fixity.audit(
        build_replica_trees(spark, tmp_path, [("a", "f", b"")]), ["a", "b"]
    ).isEmpty()
