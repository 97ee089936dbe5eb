"""Test that WARC archives round-trip and that corruption loses only the affected records."""

import gzip
import hashlib
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, substring_index, udf

from hangarcast.llm import queries, queries_sql, warc
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.texts import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id, body=None):
    body = generate_text(40, record_id).encode() if body is None else body
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nX-Note: folded\r\n over two lines\r\n"
        f"WARC-Block-Digest: sha1:{hashlib.sha1(body).hexdigest()}\r\n"
        f"Content-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def test_pages_round_trip_as_response_and_revisit_records(spark, corpus_dir, tmp_path):
    htmls = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        generate_text(400_000, 1),
    ]
    htmls += [make_warc_record(0).decode(), "\r\n\r\n"]
    urls = [None, "http://example.com/a b\r\nWARC-Type: forged", "WARC/1.0"]
    edge_cases = table(
        spark,
        [(-1 - n, urls[n % 3], html) for n, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    pages = queries.read_table(spark, corpus_dir, "pages").unionByName(edge_cases, True)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    actual = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(actual, str(tmp_path), queries_sql.ARCHIVED_PAGES)


def test_archives_are_gzipped_and_deduplicate_payloads(spark, tmp_path):
    payload = generate_text(300, "shared")
    output_dir = f"{tmp_path}/with space"
    rows = [
        (None, "u", payload),
        (1, "ü", payload),
        (1, "ü", payload),
        (2, None, payload),
    ]
    manifest = warc.write_archives(
        table(spark, rows, PAGES_SCHEMA), output_dir
    ).collect()
    assert sum(row.records for row in manifest) == 4
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output_dir).iterdir()
    )
    assert content.count(payload.encode()) == 1 and content.count(b"WARC/1.1\r\n") == 4
    columns = [
        warc.parse_page_id("record_id"),
        "url",
        warc.parse_page_id("refers_to"),
        "payload",
    ]
    revisits = [(None, "u", 2, None), (1, "%C3%BC", 2, None), (1, "%C3%BC", 2, None)]
    actual = warc.read_archives(spark, output_dir).select(*columns)
    assert_same_rows(actual, [*revisits, (2, "about:blank", None, payload.encode())])
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, rows, PAGES_SCHEMA), output_dir)


def test_task_retry_does_not_duplicate_records(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})

    @udf("string")
    def fail_on_first_attempt(page_id):
        if page_id == 450 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return "http://example.com/"

    pages = spark.range(500, numPartitions=1).toDF("page_id")
    pages = pages.withColumns(
        {"url": fail_on_first_attempt("page_id"), "html": lit("page")}
    )
    warc.write_archives(pages, f"{tmp_path}/out")
    actual = warc.read_archives(spark, f"{tmp_path}/out").select(
        warc.parse_page_id("record_id")
    )
    assert_same_rows(actual, [(page_id,) for page_id in range(500)])


def test_salvage_quarantines_only_corrupted_records(spark, tmp_path):
    # The archives are corrupted on purpose.
    def corrupt_byte(data, rng):
        offset = rng.randrange(len(data) - 100, len(data) - 12)
        return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]

    corruptions = [
        corrupt_byte,
        lambda data, rng: data[: rng.randrange(1, len(data) - 4)],
        lambda data, rng: data[rng.randrange(1, len(data)) :],
        lambda data, rng: rng.randbytes(20_000) + b"\x1f\x8b\x08WARC/1.1\r\n",
    ]
    (tmp_path / "in").mkdir()
    records, gaps = [], []
    for seed in range(80):
        rng, content, name = Random(seed), b"", f"{seed}.warc" + ".gz" * (seed % 2)
        corrupt_ids = {rng.choice([0, 1]), rng.choice([3, 4]), rng.choice([6, 7])}
        for i in range(8):
            data = (
                gzip.compress(make_warc_record(i), mtime=0)
                if seed % 2
                else make_warc_record(i)
            )
            data = rng.choice(corruptions)(data, rng) if i in corrupt_ids else data
            (gaps if i in corrupt_ids else records).append(
                (name, len(content), len(data))
            )
            content += data
        (tmp_path / "in" / name).write_bytes(content)
    recovered, quarantined = warc.salvage_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    location_cols = [substring_index("archive", "/", -1), "offset", "length"]
    assert_same_rows(recovered.select(*location_cols), records)
    assert_same_rows(quarantined.select(*location_cols), gaps)
    assert all(
        row.payload == generate_text(40, row.record_id[10]).encode()
        for row in recovered.collect()
    )


def test_reports_validation_errors_and_does_not_parse_nested_records(spark, tmp_path):
    # The records are corrupted on purpose.
    valid = make_warc_record(1, b"12345")
    invalid = {
        "no version line": b"junk",
        "wrong block digest": valid.replace(b"\n12345", b"\n54321"),
        "wrong content length": valid.replace(b"Length: 5", b"Length: 3"),
        "impossible content length": valid.replace(
            b"Length: 5", b"Length: 99999999999"
        ),
        "missing header field": valid.replace(b"WARC-Date", b"X-Date"),
        "oversized gzip member": gzip.compress(bytes(100_000)),
    }
    nested = make_warc_record(2, make_warc_record(3))
    multi_record_member = gzip.compress(make_warc_record(4) + make_warc_record(5))
    (tmp_path / "a.warc").write_bytes(
        valid.join(invalid.values()) + nested + multi_record_member
    )
    (tmp_path / "empty.warc").touch()
    entries = warc.read_archives(
        spark, str(tmp_path), max_record_bytes=10_000
    ).collect()
    assert [row.fault for row in entries if row.record_type == warc.GAP] == list(
        invalid
    )
    assert "".join(row.record_id[10] for row in entries if row.record_id) == "11111245"


def test_recovers_records_from_single_member_gzip_archive(spark, tmp_path):
    # The archives are corrupted on purpose.
    records = [make_warc_record(i) for i in range(6)]
    gzipped = gzip.compress(b"".join(records), compresslevel=0)
    without_digest = [
        data.replace(b"WARC-Block-Digest", b"X-Digest") for data in records
    ]
    archives = {
        "cut_record": gzip.compress(
            b"".join([*records[:2], records[2][:-50], *records[3:]])
        ),
        "cut_file": gzipped[: gzipped.index(records[4]) + 300],
        "wrong_byte": gzipped.replace(records[1][-30:], records[1][-30:].upper()),
        "unverifiable": gzip.compress(b"".join(without_digest))[:-30],
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    actual = {name: [] for name in archives}
    for row in warc.read_archives(spark, str(tmp_path)).collect():
        name = Path(row.archive).name.removesuffix(".warc.gz")
        actual[name].append(row.fault or int(row.record_id[10]))
        assert (row.offset, row.length) == (0, len(archives[name]))
        assert row.fault or row.payload == generate_text(40, row.record_id[10]).encode()
    assert actual == {
        "cut_record": [0, 1, "wrong content length", 3, 4, 5],
        "cut_file": [0, 1, 2, 3, "truncated gzip member"],
        "wrong_byte": [0, 2, 3, 4, 5, "corrupt gzip member"],
        "unverifiable": ["truncated gzip member"],
    }


def test_empty_input(spark, tmp_path):
    assert (
        warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
