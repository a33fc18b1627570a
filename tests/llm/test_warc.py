"""Test lossless WARC round trips and the reader's handling of deliberately corrupted files."""

import base64
import gzip
import hashlib
from collections import Counter
from io import BytesIO

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from quayside.llm.binary_files import create_staging_file, commit_files
from quayside.llm.queries import archived_pages
from quayside.llm.tables import SCHEMAS
from quayside.llm.tasks import map_partitions
from quayside.llm.warc import read_archives, resolve_revisits, write_archives
from quayside.llm.warc_records import build_compressed_record, read_records, sha1_base32
from tests.llm.corpus import random_text
from tests.support import create_arrow_table, collect_multiset, create_df


def create_pages_df(spark, rows):
    return create_df(spark, rows, SCHEMAS["pages"]).selectExpr(
        "*", "1 AS payload", "2 AS sha256", "3 AS owner_id"
    )


def build_warc_record(block):
    return build_compressed_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": f"sha1:{sha1_base32(block)}"},
        block,
        6,
    )


def build_corrupted_record(old, new):
    return gzip.compress(
        gzip.decompress(build_warc_record(b"second")).replace(old, new)
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é"
    rows = [
        (1, "http://a.test/é x\r\nWARC-Type: y", warc_like_html),
        (2, None, None),
        (None, "", random_text(1, 300_000)),
    ]
    rows += [(4, "http://a.test/?q=%20", "twice")] * 2
    output_dir = tmp_path / "odd [name] 100%"
    records_df = read_archives(
        write_archives(create_pages_df(spark, rows), str(output_dir), max_file_bytes=1)
    )
    expected = Counter(
        (page_id, (html or "").encode(), None) for page_id, _, html in rows
    )
    assert collect_multiset(records_df, "page_id", "payload", "problem") == expected
    assert {url for (url,) in collect_multiset(records_df, "url")} == {
        "http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20y",
        "about:blank",
        "http://a.test/?q=%20",
    }
    assert [
        gzip.decompress(path.read_bytes())[:10] for path in output_dir.iterdir()
    ] == [b"WARC/1.1\r\n"] * 5


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    rows = [
        (1, "u", "é"),
        (9, "u", "é"),
        (None, "u", "é"),
        (2, "u", None),
        (3, "u", ""),
        (4, "u", "own"),
    ]
    rows += [(page_id, "u", "hot") for page_id in range(100, 600)]
    pq.write_table(
        create_arrow_table(rows, SCHEMAS["pages"]), tmp_path / "pages.parquet"
    )

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        owner_id = {"é": 9, "": 3, "own": 4, "hot": 599}[html or ""]
        type_and_reference = (
            ("response", None) if page_id == owner_id else ("revisit", owner_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
            None,
        )

    assert collect_multiset(archived_pages(spark, str(tmp_path))) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_small_payloads_skip_dedup_and_missing_revisit_target_is_reported(
    spark, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archives_df = write_archives(
        create_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=3
    )
    records_df = resolve_revisits(
        read_archives(archives_df.union(archives_df)).filter("page_id != 4")
    )
    assert collect_multiset(records_df, "page_id", "record_type", "problem") == Counter(
        [
            (1, "response", None),
            (2, "response", None),
            (3, "revisit", "the revisited record is missing"),
        ]
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (build_corrupted_record(b"second", b"sekond"), "block does not match"),
        (
            build_corrupted_record(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "payload does not match",
        ),
        (build_corrupted_record(b"Length: 6", b"Length: 5"), "does not frame"),
        (
            build_corrupted_record(b"Length: 6", b"Length: 99999999999"),
            "does not frame",
        ),
        (build_corrupted_record(b"WARC/1.1", b"HTTP/1.1"), "not a WARC header"),
        (build_warc_record(b"second")[:-8] + bytes(8), "incorrect data check"),
        (b"junk \x1f\x8b\x08 junk" * 6000, "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, problem):
    first, corrupt, last = read_records(
        BytesIO(build_warc_record(b"first") + damaged + build_warc_record(b"last"))
    )
    assert (first.payload, first.problem, last.payload, last.problem) == (
        b"first",
        None,
        b"last",
        None,
    )
    assert (corrupt.offset, last.offset) == (
        len(build_warc_record(b"first")),
        len(build_warc_record(b"first") + damaged),
    )
    assert problem in corrupt.problem


def test_reader_reports_truncated_file():
    problems = [
        record.problem
        for record in read_records(
            BytesIO(build_warc_record(b"first") + build_warc_record(b"last")[:-20])
        )
    ]
    assert problems == [None, "the file ends within a record"]


def test_files_from_failed_task_attempt_are_not_committed(spark, tmp_path):
    def write_partition(_):
        path, stream = create_staging_file(f"file:{tmp_path}", ".bin")
        stream.close()
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up: the executor is lost")
        yield [{"path": path, "size": 0}]

    ((path, _),) = collect_multiset(
        commit_files(
            map_partitions(
                spark.range(0, 1, 1, 1), write_partition, "path string, size long"
            )
        )
    )
    assert [f"file:{visible_path}" for visible_path in tmp_path.glob("[!_]*")] == [path]
    assert len(list(tmp_path.iterdir())) == 2


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert resolve_revisits(
        read_archives(write_archives(create_pages_df(spark, []), str(tmp_path)))
    ).isEmpty()
    assert not list(tmp_path.iterdir())
