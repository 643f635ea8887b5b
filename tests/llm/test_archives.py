"""Web archives and their index. The pages are made up for the tests."""

import gzip
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from cutline.execution import create_small_df
from cutline.llm import queries, warc
from cutline.llm.capture_index import (
    build_capture_index,
    loser_tree_merge,
    merge_runs,
    url_key,
)
from cutline.llm.spill import SpillManager
from tests.llm.corpora import (
    INVALID_ID_ROWS,
    texts_by_id,
    random_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, index_by_key, records

PAGE_SCHEMA = "page_id long, html string, url string"


@given(st.lists(st.lists(st.binary(max_size=2)), max_size=9))
def test_loser_tree_merges_arbitrary_sorted_runs(runs):
    assert list(loser_tree_merge([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_multi_pass_merge_spills_to_disk(tmp_path):
    rng = random.Random(0)
    runs = [
        sorted(b"%d" % rng.getrandbits(20) for _ in range(rng.randint(0, 700)))
        for _ in range(20)
    ]
    with SpillManager(tmp_path.as_uri(), 2000) as spill:
        assert list(merge_runs(runs, spill, fan_in=3)) == sorted(sum(runs, []))
        assert spill.spilled_bytes > 2 * sum(map(len, sum(runs, [])))
    assert not list(tmp_path.iterdir())


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTPS://www.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://ann@blog.example.com:8080": "com,example,blog:8080)/",
        "no scheme": "no%20scheme",
    }
    urls = create_small_df(spark, [(url,) for url in expected], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected


def test_capture_index_is_globally_sorted_when_url_spans_range_partitions(spark):
    rng = random.Random(0)
    hosts = ["a", "b", "y", "z", *["hot"] * 20]
    rows = [
        (
            f"http://{rng.choice(hosts)}.test/",
            f"202{rng.randrange(9)}-01-01T00:00:00Z",
            n,
        )
        for n in range(600)
    ]
    rows += [rows[0], (None, None, None), ("http://a.test/", None, 1)]
    captures = with_conflicting_columns(
        create_small_df(spark, rows, "url string, date string, n long")
    ).repartition(7)
    index = records(build_capture_index(captures, fan_in=2, memory_bytes=1000))
    assert Counter((row["url"], row["date"], row["n"]) for row in index) == Counter(
        rows
    )
    assert [row["position"] for row in index] == list(range(len(rows)))
    sort_keys = [(row["url_key"], row["timestamp"]) for row in index]
    capture_counts = Counter()
    assert sort_keys == sorted(sort_keys)
    for row in index:
        capture_counts[row["url_key"]] += 1
        assert row["capture_no"] == capture_counts[row["url_key"]]


def test_passthrough_columns_preserve_microsecond_precision(spark):
    ts = "'2020-05-06 07:08:09.123456'"
    captures = spark.sql(
        f"SELECT 'http://a.test/' url, '' date, TIMESTAMP{ts} seen, TIMESTAMP_NTZ{ts} local"
    )
    assert (
        build_capture_index(captures).select(captures.columns).collect()
        == captures.collect()
    )


def test_archives_round_trip_payloads_and_support_offset_reads(spark, tmp_path):
    rows = [
        (
            n,
            f"<p>{random_text(n, 50)}\r\n\r\nWARC/1.1",
            f"http://a.test/{n} x\r\nWARC-Type: forged",
        )
        for n in range(12)
    ]
    pages = create_small_df(spark, rows, PAGE_SCHEMA).withColumn(
        "seen", lit(datetime(2020, 5, 6, 7, 8, 9, tzinfo=UTC))
    )
    manifest = warc.write_archives(pages, tmp_path, "seen", archive_bytes=1000)
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"half a record")
    records_by_id = index_by_key(warc.read_captures(manifest), "record_id")
    assert manifest.count() > 3 and len(records_by_id) == 12
    for page_id, html, _ in rows:
        record = records_by_id[f"<urn:page:{page_id}>"]
        assert (record["payload"], record["date"]) == (
            html.encode(),
            "2020-05-06T07:08:09Z",
        )
        assert record["url"] == f"http://a.test/{page_id}%20x%0D%0AWARC-Type:%20forged"
        archive_path = Path(urlsplit(record["archive"]).path)
        member = gzip.decompress(
            archive_path.read_bytes()[record["offset"] :][: record["length"]]
        )
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            html.encode() + b"\r\n\r\n"
        )

    archive_path.write_bytes(archive_path.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside the record"):
        warc.read_captures(manifest).collect()


@pytest.mark.parametrize("is_empty", [False, True])
def test_duplicate_payloads_become_revisit_records(spark, tmp_path, is_empty):
    payloads = [
        *["é" * 50] * 40,
        "x" * 99,
        "x" * 99,
        None,
        "",
        random_text(0, 200_000),
        random_text(0, 200_000),
        random_text(1, 30),
    ]
    rows = [] if is_empty else [*enumerate(payloads, -3), *INVALID_ID_ROWS]
    pages = create_small_df(
        spark,
        [(*row, "http://a.test/" if i % 5 else None) for i, row in enumerate(rows)],
        PAGE_SCHEMA,
    )
    with_conflicting_columns(pages).write.parquet(str(tmp_path / "pages.parquet"))
    first_ids, expected = {}, []
    for page_id, html in texts_by_id(rows).items():
        size = len(html.encode())
        original_id = (
            first_ids[html]
            if size >= 100 and first_ids.setdefault(html, page_id) != page_id
            else None
        )
        record_fields = {
            "record_type": "response" if original_id is None else "revisit",
            "refers_to": original_id,
        }
        expected.append(
            {
                "page_id": page_id,
                "payload_bytes": size,
                "payload_digest": sha256(html),
                **record_fields,
            }
        )
    assert_same_rows(
        queries.archived_captures(spark, tmp_path).drop(
            "url_key", "position", "capture_no"
        ),
        expected,
    )
