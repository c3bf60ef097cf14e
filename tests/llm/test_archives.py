"""Tests for lossless web archive round trips and selective index lookups."""

import gzip
import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException

from reelmart.llm import queries
from reelmart.llm.archives.archive import ArchiveConfig, WebArchive
from reelmart.llm.archives.capture_index import to_surt_key
from reelmart.llm.archives.records import Record
from tests.llm import corpus
from tests.support import make_df, collect_rows, get_sample_dir, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"
# All pages and URLs are synthetic.
PAGE_ROWS = [
    *[
        (n, f"http://site{n % 7}.test/{n % 50}", f"<p>page {n}</p>")
        for n in range(100, 400)
    ],
    *[(n, "http://hot.test/", "é" * 500) for n in range(400, 500)],
    *[(n, "https://small.site1.test:8443/", "x" * 999) for n in (1, 2)],
    *[(3, None, None), (4, "", ""), (5, "not a\r\nurl", "WARC/1.1\r\n\r\n\x00😀")],
    *[(6, "http://a.test/", "y" * 2_000_000), (7, None, "y" * 2_000_000)] * 2,
    *[(None, "http://b.test/", "é" * 500), (0, "http://site10.test/", "z" * 1000)],
    (-1, "http://site1-x.test/", "z" * 1000),
]


def reference_records(rows):
    ids_by_html = defaultdict(set)
    for page_id, _, html in rows:
        ids_by_html[html or ""] |= {page_id} - {None}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_id = max(ids_by_html[html or ""], default=None)
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    pages = corpus.with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, PAGE_ROWS)
    ).repartition(3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        WebArchive(spark, str(path)).write(
            pages, layout=ArchiveConfig(file_bytes=20_000, block_lines=7)
        )
    return path


def test_sample_matches_reference(spark):
    rows = corpus.read_sample_rows("pages", "page_id", "url", "html")
    assert collect_rows(queries.archived_pages(spark, get_sample_dir("odd"))) == sorted(
        reference_records(rows)
    )


def test_edge_case_pages_round_trip(spark, folder):
    archive = WebArchive(spark, str(folder))
    records = archive.fetch(
        archive.index.of_urls(make_df(spark, PAGES_SCHEMA, PAGE_ROWS))
    ).toArrow()
    metadata_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert collect_rows(records, *metadata_columns) == corpus.sort_rows(
        reference_records(PAGE_ROWS)
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGE_ROWS]
    assert collect_rows(records, "page_id", "payload") == corpus.sort_rows(payloads)


def test_files_are_standard_gzip_and_never_overwritten(spark, folder):
    contents = [
        gzip.decompress(file.read_bytes()) for file in folder.glob("records/*.warc.gz")
    ]
    assert len(contents) > 3
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    assert sum(
        content.count(b"\r\nWARC-Record-ID: ") - 1 for content in contents
    ) == len(PAGE_ROWS)
    with pytest.raises(FileExistsError):
        WebArchive(spark, str(folder)).write(make_df(spark, PAGES_SCHEMA, []))


def test_writes_one_record_per_file_when_records_exceed_size_limit(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    pages = make_df(spark, PAGES_SCHEMA, PAGE_ROWS[:5]).coalesce(1)
    archive.write(pages, layout=ArchiveConfig(file_bytes=1))
    assert len(list(tmp_path.glob("records/*.warc.gz"))) == 5


def test_fetch_raises_on_revisit_without_response(spark, folder, monkeypatch):
    archive = WebArchive(spark, str(folder))
    captures = archive.index.of_urls(
        make_df(spark, "url string", [("http://hot.test/",)])
    )
    monkeypatch.setattr(archive.index, "of_urls", lambda urls: captures.limit(0))
    with pytest.raises(SparkRuntimeException, match="no response has the digest"):
        archive.fetch(captures).collect()


def test_lookups_by_url_and_by_domain(spark, folder):
    index = WebArchive(spark, str(folder)).index
    urls = [("HTTPS://www.hot.test:443#top",), ("http://hot.test/absent",), ("zz.zz",)]
    assert index.of_urls(make_df(spark, "url string", urls)).count() == 100
    domains = make_df(spark, "domain string", [("site1.test",), ("small.site1.test",)])
    expected = [(url,) for _, url, _ in PAGE_ROWS if "site1.test" in (url or "")]
    assert collect_rows(index.of_domains(domains), "url") == sorted(expected)


def test_converts_urls_to_surt_keys(spark):
    urls = [
        ("https://user@www.News.example.org/A?y=2&x=1#top",),
        ("http://a.test:81",),
        (None,),
    ]
    keys = make_df(spark, "url string", urls).select(to_surt_key("url").alias("key"))
    assert collect_rows(keys) == [
        ("about:blank)/",),
        ("org,example,news)/a?x=1&y=2",),
        ("test,a:81)/",),
    ]


def test_detects_corrupt_payload():
    digest = hashlib.sha1(b"one").hexdigest()
    record = Record(1, "http://a.test/", "response", 3, digest, None, None, b"one")
    content = record.serialized("2024-01-01T00:00:00Z")
    assert Record.parsed(content) == record
    with pytest.raises(ValueError, match="damaged"):
        Record.parsed(content.replace(b"\none", b"\ntwo"))


def test_empty_input(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(make_df(spark, PAGES_SCHEMA, []))
    assert (
        archive.read(
            archive.index.of_urls(make_df(spark, PAGES_SCHEMA, PAGE_ROWS[:3]))
        ).collect()
        == []
    )
