import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from flightspark.llm.shards import create_staging_file, write_shards
from flightspark.llm.tasks import map_batches
from flightspark.llm.warc import read_archives, write_archives
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", generate_text(150, page_id))
        for page_id in range(100, 220)
    ),
    *(
        (page_id, None, text)
        for page_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1)], 20)
    ),
    *(
        (page_id, f"https://example.org/copy/{page_id}", "é" * 50)
        for page_id in (300, 5, 150_000, 5)
    ),
    *((page_id, "https://example.org/small", "x" * 99) for page_id in (6, 7)),
    (
        8,
        "https://example.org/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (None, "", "no id"),
]


def make_pages_df(spark, rows):
    urls = pa.array([url for _, url, _ in rows], pa.string())
    pages_df = make_corpus(
        spark, [(page_id, html) for page_id, _, html in rows], url=urls
    )
    return pages_df.withColumnsRenamed({"doc_id": "page_id", "text": "html"})


def archives(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    return archive_dir, sorted(
        write_archives(
            make_pages_df(spark, PAGES),
            str(archive_dir),
            file_bytes=15_000,
            min_ranges=6,
        ).collect()
    )


def test_pages_round_trip_and_duplicates_refer_to_lowest_page_id(spark, written):
    records = read_archives(spark, str(written[0])).collect()
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(PAGES)
    resolved = [
        (record, records_by_id[record.refers_to_record or record.record_id])
        for record in records
    ]
    assert Counter(
        (record.page_id, bytes(response.payload)) for record, response in resolved
    ) == Counter((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    assert all(
        record.payload_digest == hashlib.sha256(response.payload).hexdigest()
        for record, response in resolved
    )
    revisits = [
        (record.page_id, response.page_id)
        for record, response in resolved
        if record.record_type == "revisit"
    ]
    assert sorted(revisits) == [(5, 5), (300, 5), (150_000, 5)]
    urls = {record.page_id: record.url for record in records}
    assert (
        urls[8] == "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
        and urls[20] == "about:blank"
    )


def test_files_roll_over_by_compressed_size_in_page_order_and_match_manifest(written):
    archive_dir, manifest_rows = written
    files = archives(archive_dir)
    assert {path.name for path in archive_dir.iterdir()} == {"manifest", *files}
    assert [row[:3] for row in manifest_rows] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert all(row.bytes <= 15_000 or row.records == 1 for row in manifest_rows)
    assert len(files) > len({name.split("-")[1] for name in files}) > 1
    boundary_ids = [
        page_id
        for row in manifest_rows
        for page_id in (row.first_page_id, row.last_page_id)
    ]
    assert boundary_ids[0] is None and boundary_ids[1:] == sorted(boundary_ids[1:])
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: re")
        for data in files.values()
    )


def test_output_is_independent_of_partitioning_and_truncation_is_detected(
    spark, written, tmp_path
):
    write_archives(
        make_pages_df(spark, PAGES[::-1]).repartition(5),
        str(tmp_path),
        file_bytes=15_000,
        min_ranges=6,
    )
    assert archives(tmp_path) == archives(written[0])
    name, data = archives(tmp_path).popitem()
    (tmp_path / name).write_bytes(data[:-1])
    with pytest.raises(PythonException, match="were written"):
        read_archives(spark, str(tmp_path)).collect()


def test_commits_only_reported_staging_files_and_nothing_on_job_failure(
    spark, tmp_path
):
    def write_staging_files(staging_dir, fail):
        def simulate_task_attempts(_):
            for content in (b"abandoned", b"kept"):
                staging_file, sink = create_staging_file(staging_dir)
                with sink:
                    sink.write(content)
            if fail:
                raise OSError("made-up loss")
            yield [[staging_file], ["only.bin"]]

        return map_batches(
            spark.range(1, numPartitions=1),
            simulate_task_attempts,
            "draft string, file string",
        )

    with pytest.raises(Exception, match="made-up loss"):
        write_shards(
            spark,
            str(tmp_path),
            lambda staging_dir: write_staging_files(staging_dir, fail=True),
        )
    assert list(tmp_path.iterdir()) == []
    write_shards(
        spark,
        str(tmp_path),
        lambda staging_dir: write_staging_files(staging_dir, fail=False),
    )
    assert {path.name for path in tmp_path.iterdir()} == {"manifest", "only.bin"}
    assert (tmp_path / "only.bin").read_bytes() == b"kept"


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
