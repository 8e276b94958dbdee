import base64
import gzip
import hashlib
import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from anchorline.llm.capture_index import (
    read_capture_history,
    loser_tree_merge,
    merge_runs,
    read_index,
    url_key,
)
from anchorline.llm.warc import (
    MISSING_URL,
    index_files,
    read_archive,
    read_records,
    write_archive,
)
from anchorline.llm.warc_records import scan_entries
from anchorline.sources.tables import small_table
from anchorline.sources.workspace import settings
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"
# Synthetic text injected into a page and a URL to mimic the start of another WARC record.
FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"


def read_file_lines(directory: str, pattern: str) -> list[list[str]]:
    return [
        path.read_text().splitlines() for path in sorted(Path(directory).glob(pattern))
    ]


def read_record_headers(path: str) -> list[dict]:
    """Scan the WARC files sequentially and return the headers of every record."""
    records = []
    for file in Path(path, "warc").iterdir():
        with gzip.open(file) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                lines = (
                    line.decode().rstrip() for line in iter(stream.readline, b"\r\n")
                )
                records.append(dict(line.split(": ", 1) for line in lines))
                assert stream.read(int(records[-1]["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert stream.read(4) == b"\r\n\r\n"
    return records


def test_loser_tree_merges_sorted_runs():
    for seed in range(200):
        rng = random.Random(seed)
        runs = [
            sorted(rng.choices(["", *"abc"], k=rng.randint(0, 6)))
            for _ in range(seed % 14)
        ]
        assert list(loser_tree_merge(runs)) == sorted(
            line for run in runs for line in run
        )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.com:443/A/b?z=1&a=2#top": "com,example)/a/b?a=2&z=1",
        "http://example.com": "com,example)/",
        "http://blog.example.com:8080/?": "com,example,blog:8080)/",
        "not-a-url": "not-a-url)/",
    }
    urls_df = small_table(spark, [(url,) for url in expected_keys], "url string")
    assert_same_rows(
        urls_df.withColumn("key", url_key(urls_df.url)), expected_keys.items()
    )


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_archive_round_trip_deduplicates_payloads(spark, out, as_if_large, min_bytes):
    duplicate_html = "<p>the same page everywhere</p>"
    rows = [
        (n, f"http://example.com/{n}", duplicate_html if n % 3 else f"<p>{n}é</p>")
        for n in range(150)
    ]
    rows += [
        (200, None, None),
        (201, "", ""),
        (202, f"http://example.com/é {FORGED_RECORD}", FORGED_RECORD),
    ]
    rows += [
        (203, "x", LONG_TEXT),
        (None, "x", duplicate_html),
        (None, None, "alone"),
        (5, "y", duplicate_html),
        rows[1],
    ]
    write_archive(
        with_conflicting_columns(small_table(spark, rows, SCHEMA)),
        out,
        min_revisit_bytes=min_bytes,
    )

    def build_expected_record(
        page_id: int | None, _url: str, html: str | None
    ) -> tuple:
        payload = (html or "").encode()
        same_payload_ids = {
            row[0] for row in rows if (row[2] or "") == (html or "")
        } - {None}
        canonical_id = (
            min(same_payload_ids, default=None)
            if len(payload) >= min_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if canonical_id == page_id:
            return page_id, "response", payload, len(payload), digest, None
        return page_id, "revisit", None, len(payload), digest, canonical_id

    actual = read_archive(spark, out).collect()
    assert_same_rows(
        [(row[0], *row[3:]) for row in actual],
        [build_expected_record(*row) for row in rows],
    )
    assert {row.url for row in actual if row.page_id in (200, 201)} == {MISSING_URL}

    records = read_record_headers(out)
    response_ids = {
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    }
    assert len(records) == len(rows)
    assert {
        r["WARC-Refers-To"] for r in records if r["WARC-Type"] == "revisit"
    } <= response_ids


def test_capture_history_is_sorted_across_runs_ranges_and_crawls(spark, tmp_path, out):
    """The input is skewed: one URL accounts for a third of the captures."""
    timestamps = random.Random(1).sample(range(10**9, 2 * 10**9), 600)
    rows = [
        (
            n,
            f"http://site{n % 3 and n % 40}.example.com/",
            f"v{n}",
            datetime.fromtimestamp(t, UTC),
        )
        for n, t in enumerate(timestamps)
    ]
    crawl_dirs = [str(tmp_path / name) for name in ("old", "new")]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for crawl_dir, crawl_rows in zip(crawl_dirs, (rows[:300], rows[300:])):
            pages_df = small_table(
                spark, crawl_rows, f"{SCHEMA}, seen timestamp"
            ).repartition(3)
            write_archive(
                pages_df, crawl_dir, time_col="seen", prefix=Path(crawl_dir).name
            )
    merge_runs(
        spark,
        [f"{crawl_dirs[0]}/index", f"{crawl_dirs[1]}/runs"],
        out,
        lines_per_range=50,
    )

    runs = [
        run
        for crawl_dir in crawl_dirs
        for run in read_file_lines(crawl_dir, "runs/part-*")
    ]
    ranges = read_file_lines(out, "*.cdxj")
    assert len(runs) == 6 and all(run == sorted(run) for run in runs)
    assert sum(ranges, []) == sorted(sum(runs, [])) and max(map(len, ranges)) <= 100
    assert (
        json.loads(ranges[0][0].split(" ", 2)[2])["url"] == "http://site0.example.com/"
    )

    history_df = read_capture_history(spark, out, "https://www.SITE0.example.com")
    expected = sorted(f"{row[3]:%Y%m%d%H%M%S}" for row in rows if "site0." in row[1])
    assert [entry.timestamp for entry in history_df.collect()] == expected
    records_df = read_records(history_df.filter("filename LIKE 'new%'"), crawl_dirs[1])
    assert_same_rows(
        records_df.select("page_id"), [r[:1] for r in rows[300:] if "site0." in r[1]]
    )


def test_writes_empty_table_and_rejects_existing_path(spark, out):
    write_archive(small_table(spark, [], SCHEMA), out)
    assert (
        read_archive(spark, out).collect()
        == read_index(spark, f"{out}/index").collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(small_table(spark, [], SCHEMA), out)


def make_legacy_record(record_type: str, block: bytes, *fields: str) -> bytes:
    """Build a synthetic WARC/1.0 record with the loose header formatting of older crawlers."""
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *fields,
            f"Content-length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_indexes_external_warc_files_in_place(spark, tmp_path, out):
    large_payload = random.Random(1).randbytes(300_000)
    digest = base64.b32encode(hashlib.sha1(large_payload).digest()).decode()
    uri_header = "WARC-Target-URI:\r\n <http://example.com/a b>"
    digest_header = f"WARC-Payload-Digest: sha1:{digest}"
    records_by_file = {
        "part 1/é%20.warc.gz": [
            make_legacy_record("warcinfo", b"software: none"),
            make_legacy_record(
                "request",
                b"GET / HTTP/1.0\r\n\r\n",
                uri_header,
                "WARC-Date: 2021-01-01T00:00:00Z",
            ),
            make_legacy_record(
                "revisit",
                b"",
                uri_header,
                digest_header,
                "WARC-Date: 2021-01-01T00:00:00.25Z",
            ),
        ],
        "b.warc.gz": [
            make_legacy_record(
                "response",
                b"HTTP/1.0 200\nX: \xff\n\n" + large_payload,
                uri_header,
                "WARC-Date: 2020-05-06",
            ),
            make_legacy_record(
                "response", b"A 192.0.2.1", "WARC-Target-URI: dns:example.com"
            ),
        ],
        "empty.warc.gz": [],
        "notes.txt": [b"no archive"],
    }
    for name, records in records_by_file.items():
        file = tmp_path / "a crawl" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(b"".join(map(gzip.compress, records)))

    index_files(spark, str(tmp_path / "a crawl"), out)
    history_df = read_capture_history(spark, f"{out}/index", "http://example.com/a%20b")
    assert history_df.select("timestamp", "record_type", "digest").collect() == [
        ("20200506000000", "response", digest),
        ("20210101000000", "revisit", digest),
    ]
    payloads_df = read_archive(spark, out).select("payload", "payload_bytes")
    assert_same_rows(
        payloads_df,
        [(large_payload, len(large_payload)), (None, None), (b"A 192.0.2.1", 11)],
    )


def test_indexes_empty_directory(spark, tmp_path_factory, out):
    index_files(spark, str(tmp_path_factory.mktemp("crawl")), out)
    assert read_archive(spark, out).collect() == []


def test_scan_rejects_corrupt_files():
    """Deliberately corrupted files raise an error instead of being silently skipped."""
    valid_record = make_legacy_record("response", b"HTTP/1.1 200 OK\r\n\r\npage")
    bad_digest_record = make_legacy_record(
        "response", b"page", f"WARC-Payload-Digest: sha1:{'A' * 32}"
    )
    for content, expected_error in [
        (gzip.compress(valid_record) + gzip.compress(valid_record)[:-3], "cut off"),
        (gzip.compress(valid_record + valid_record), "exactly one record"),
        (gzip.compress(valid_record[:-7]), "exactly one record"),
        (gzip.compress(bad_digest_record), "does not match"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            list(scan_entries(pa.BufferReader(content)))
