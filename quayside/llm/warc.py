"""Read and write web pages as compressed WARC archives, with payload deduplication."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    sha2,
    substring_index,
    when,
)

from quayside.llm.binary_files import create_staging_file, open_file, commit_files
from quayside.llm.tasks import (
    iter_rows,
    batch_rows,
    map_partitions,
    materialize_with_shuffle_cleanup,
)
from quayside.llm.warc_records import build_compressed_record, read_records, sha1_base32
from quayside.operators.joins import skew_join
from quayside.session import get_shuffle_partitions
from quayside.storage import files
from quayside.storage.scratch import release

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_AHEAD_BYTES = 2**22

_RECORD_SCHEMA = "path string, offset long, fields map<string, string>, payload_bytes long, payload binary, problem string"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = 2**30,
    compression_level: int = 4,
) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) to ``folder``; return each file's ``path`` and ``size``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the rest as revisit records. Null ids rank lowest, and tied rows are all written as responses
    with the same record id. Null html becomes an empty payload. URLs are percent-encoded as needed for the header and
    default to ``about:blank``. Extra columns are ignored, and empty input produces no files. The writer rolls over to
    a new file once the current one exceeds ``max_file_bytes``.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        payload.alias("payload"),
        sha2(payload, 256).alias("sha256"),
    )
    by_hash = hashed_df.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
        "sha256"
    )
    duplicates = materialize_with_shuffle_cleanup(
        by_hash.agg(
            F.max("page_id").alias("owner_id"), count("*").alias("copies")
        ).filter("copies > 1")
    )

    files.make_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files,
        folder=files.qualify_path(spark, folder),
        date=date,
        limit=max_file_bytes,
        level=compression_level,
    )
    archives = commit_files(
        map_partitions(
            skew_join(hashed_df, duplicates, "sha256", "left"),
            write,
            "path string, size long",
        )
    )
    release(duplicates)
    return archives


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Return one row per record in the files at ``archives.path``. Each file is read sequentially by a single task.

    Output columns: ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to_id``, ``url``, ``page_id``,
    ``payload_digest`` (without the algorithm prefix), ``payload_bytes``, ``payload``, all header ``fields``, and
    ``problem``, which is null if the record's framing and declared digests are valid. Corruption is reported, never
    silently skipped. Revisit records have no payload. Null paths are ignored and duplicate paths are read once.
    """
    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(archives.sparkSession))
    )
    read = partial(_read_files, with_payloads=with_payloads)
    records = map_partitions(
        paths, lambda batches: batch_rows(read(batches)), _RECORD_SCHEMA
    )
    get_field = col("fields").getItem
    return records.select(
        "path",
        "offset",
        get_field("warc-type").alias("record_type"),
        get_field("warc-record-id").alias("record_id"),
        get_field("warc-refers-to").alias("refers_to_id"),
        get_field("warc-target-uri").alias("url"),
        get_field("page-id").try_cast("long").alias("page_id"),
        substring_index(get_field("warc-payload-digest"), ":", -1).alias(
            "payload_digest"
        ),
        "payload_bytes",
        "payload",
        "fields",
        "problem",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to populate ``payload_bytes`` and ``refers_to`` (the response's ``page_id``).

    A revisit is flagged with a ``problem`` if no response in ``records`` matches its referenced id and digest.
    """
    records = materialize_with_shuffle_cleanup(records)
    join_keys = ["refers_to_id", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter("record_type = 'response'").withColumn(
        "refers_to_id", col("record_id")
    )
    originals = responses.groupBy(*join_keys).agg(
        F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("size")
    )
    resolved_df = skew_join(records.filter(is_revisit), originals, join_keys, "left")
    problem = coalesce(
        "problem", when(isnull("size"), "the revisited record is missing")
    )
    revisits = resolved_df.withColumns(
        {"payload_bytes": col("size"), "problem": problem}
    ).drop("size")
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, limit: int, level: int
) -> Iterator[list]:
    records = (_build_page_record(page, date, level) for page in iter_rows(batches))
    for first_record in records:
        (path, stream), size = create_staging_file(folder, ".warc.gz"), 0
        with stream:
            for record in chain([first_record], records):
                size += stream.write(record)
                if size > limit:
                    break
        yield [{"path": path, "size": size}]


def _build_page_record(page: dict, date: str, level: int) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['sha256']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    payload = page["payload"]
    is_revisit = page["owner_id"] not in (None, page["page_id"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["owner_id"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return build_compressed_record(
        fields, http_header.encode() + (b"" if is_revisit else payload), level
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], with_payloads: bool
) -> Iterator[dict]:
    for archive in iter_rows(batches):
        with open_file(archive["path"]) as stream:
            for record in read_records(BufferedReader(stream, _READ_AHEAD_BYTES)):
                size = None if record.payload is None else len(record.payload)
                payload = record.payload if with_payloads else None
                yield {
                    **archive,
                    **record._asdict(),
                    "payload_bytes": size,
                    "payload": payload,
                }
