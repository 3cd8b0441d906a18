"""Write web pages as sharded WARC 1.1 archives and read them back.

Output is deterministic: the same pages produce byte-identical files regardless of partitioning or cluster size.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from flightspark.llm.corpus import Workspace
from flightspark.llm.shards import create_staging_file, read_shards, write_shards
from flightspark.llm.tasks import MEGABYTE, Columns, map_batches
from flightspark.operators.joins import lookup_join
from flightspark.operators.ordering import number_rows
from flightspark.operators.rows import union_by_name

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:blank"
SAMPLES_PER_RANGE = 16
GZIP_LEVEL = 6

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, "
    "payload_digest string, refers_to_record string, payload binary"
)
_FILES_SCHEMA = "draft string, file string, bytes long, sha256 string, records long, first_page_id long, last_page_id long"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    date: datetime = EPOCH,
    revisit_bytes: int = 100,
    file_bytes: int = 256 * MEGABYTE,
    range_bytes: int = 2048 * MEGABYTE,
    min_ranges: int = 24,
) -> DataFrame:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new `folder` and return the manifest.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the smallest ID gets a response
    record and the others get revisit records. Records are range-partitioned and sorted by ID, with about
    `range_bytes` of payload per range, or less if needed to reach `min_ranges`. Each record is a gzip member.
    A range rolls over to a new file before exceeding `file_bytes`, so only a single-record file can be larger.
    Headers, record IDs and digests are derived from the page and the capture `date`.

    Every row, including duplicates, gets a unique record ID. Null HTML becomes an empty payload and a null
    URL becomes `UNKNOWN_URL`. Null page IDs sort first, and ties are broken by ascending URL.
    A very large payload is compressed whole, using a few times its size in memory.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce(nullif("url", lit("")), lit(UNKNOWN_URL))
    pages = pages.select(
        col("page_id").cast("long"),
        sha2(payload, 256).alias("digest"),
        url.alias("url"),
        payload.alias("payload"),
    )
    warc_date = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with Workspace(pages.sparkSession) as workspace:
        page_index = workspace.stage(
            pages.select("page_id", "digest", "url", length("payload").alias("bytes"))
        )
        splits = _compute_range_splits(page_index, range_bytes, min_ranges)
        # Revisit markers have a null URL and sort just before their page, so payloads are shuffled once and never joined.
        rows = union_by_name(
            pages, _find_revisit_originals(page_index, revisit_bytes)
        ).withColumn("range", _range_partition_id(splits))
        sorted_rows = rows.repartitionById(
            len(splits) + 1, "range"
        ).sortWithinPartitions("page_id", "digest", "url")

        def write(staging_dir: str) -> DataFrame:
            return map_batches(
                sorted_rows,
                lambda batches: _write_files(
                    batches, staging_dir, warc_date, file_bytes
                ),
                _FILES_SCHEMA,
            )

        return write_shards(pages.sparkSession, folder, write)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in `folder` as `RECORD_SCHEMA` rows. Revisits have a null payload. A digest mismatch raises."""
    return read_shards(spark, folder, _read_file, RECORD_SCHEMA)


def _find_revisit_originals(page_index: DataFrame, revisit_bytes: int) -> DataFrame:
    """For each page ID and digest with a duplicated payload, return the `original` page that stores the payload."""
    candidates = page_index.filter(col("bytes") >= revisit_bytes)
    groups = candidates.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    joined = lookup_join(
        candidates.select("page_id", "digest"),
        groups.filter(col("n") > 1).drop("n"),
        ["digest"],
    )
    return joined.filter(col("original").isNotNull())


def _compute_range_splits(
    page_index: DataFrame, range_bytes: int, min_ranges: int
) -> list[int]:
    """Return the page IDs at which range partitions start, collecting one per range to the driver.

    Spark's own range bounds vary between runs. Instead, pages are sampled deterministically by a hash of their ID,
    with probability proportional to size, and every `SAMPLES_PER_RANGE`-th sample becomes a split point.
    """
    weight = col("bytes") + 512
    total_weight = page_index.agg(F.sum(weight)).first()[0] or 0
    sample_interval = max(
        1, min(range_bytes, total_weight // min_ranges) // SAMPLES_PER_RANGE
    )
    samples = (
        page_index.filter(pmod(xxhash64("page_id"), lit(sample_interval)) < weight)
        .select("page_id")
        .dropna()
    )
    splits = number_rows(samples, ["page_id"], "mark").filter(
        col("mark") % SAMPLES_PER_RANGE == 0
    )
    return sorted({row.page_id for row in splits.collect()})


def _range_partition_id(splits: list[int]) -> Column:
    range_starts = np.array(splits, np.int64)

    @arrow_udf("int")
    def assign_range(page_ids: pa.Array) -> pa.Array:
        filled_ids = page_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(
            np.searchsorted(range_starts, filled_ids, side="right"), pa.int32()
        )

    return assign_range("page_id")


def _write_files(
    batches: Iterator[pa.RecordBatch], staging_dir: str, warc_date: str, file_bytes: int
) -> Iterator[Columns]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for range_id, range_rows in groupby(rows, itemgetter("range")):
        for file_index, members in groupby(
            _assign_records_to_files(_build_records(range_rows, warc_date), file_bytes),
            itemgetter(0),
        ):
            staging_file, sink = create_staging_file(staging_dir)
            checksum, page_ids = hashlib.sha256(), []
            with sink:
                for _, page_id, member in members:
                    sink.write(member)
                    checksum.update(member)
                    page_ids.append(page_id)
                size = sink.tell()
            name = f"pages-{range_id:07d}-{file_index:05d}.warc.gz"
            entry = (
                staging_file,
                name,
                size,
                checksum.hexdigest(),
                len(page_ids),
                page_ids[0],
                page_ids[-1],
            )
            yield [[value] for value in entry]


def _assign_records_to_files(
    records: Iterable[tuple[int, bytes]], file_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Compress each record and yield its file index, page ID and gzip member."""
    file_index = size = 0
    for page_id, record in records:
        member = zlib.compress(record, GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
        if size and size + len(member) > file_bytes:
            file_index, size = file_index + 1, 0
        size += len(member)
        yield file_index, page_id, member


def _build_records(rows: Iterable[dict], warc_date: str) -> Iterator[tuple[int, bytes]]:
    """Yield the page ID and WARC record for each page in a sorted stream of pages and revisit markers."""
    for (page_id, _), digest_rows in groupby(rows, itemgetter("page_id", "digest")):
        original = None
        for url, url_rows in groupby(digest_rows, itemgetter("url")):
            if url is None:
                original = next(url_rows)["original"]
                continue
            for copy_index, page in enumerate(url_rows):
                is_original = copy_index == 0 and original == {
                    "page_id": page_id,
                    "url": url,
                }
                yield page_id, _build_record(
                    page, copy_index, None if is_original else original, warc_date
                )


def _build_record(
    page: dict, copy_index: int, original: dict | None, warc_date: str
) -> bytes:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"], copy_index),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, page["digest"], 0)
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        fields["WARC-Refers-To-Date"] = warc_date
    return _format_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _make_record_id(page: dict, digest: str, copy_index: int) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {copy_index}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL stays a single header field."""
    return quote(url, safe=string.punctuation)


def _compute_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _read_file(source: pa.NativeFile, entry: dict) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for fields, block in _parse_records(
        io.BufferedReader(gzip.GzipFile(fileobj=source, mode="rb"))
    ):
        if fields["WARC-Block-Digest"] != _compute_digest(block):
            raise ValueError(
                f"record {fields['WARC-Record-ID']} of {entry['file']} does not match its digest"
            )
        rows.append(
            (
                entry["file"],
                fields["WARC-Record-ID"],
                fields["WARC-Type"],
                int(fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in fields else None,
                fields["WARC-Target-URI"],
                fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                fields.get("WARC-Refers-To"),
                (
                    block.partition(b"\r\n\r\n")[2]
                    if fields["WARC-Type"] == "response"
                    else None
                ),
            )
        )
        buffered_bytes += len(block)
        if buffered_bytes >= 4 * MEGABYTE:
            yield [list(column) for column in zip(*rows)]
            rows, buffered_bytes = [], 0
    if rows:
        yield [list(column) for column in zip(*rows)]


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each WARC record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(len(b"\r\n\r\n"))
