"""Test writing a web archive and reading it back through its index. Pages and hosts are synthetic."""

import gzip
import hashlib
from pathlib import Path

import pytest

from reviewmart.llm import warc_records
from reviewmart.llm.warc import WebArchive
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

PAGES_SCHEMA = "page_id long, url string, html string"
COPIED, SHORT = "é" * 50, "x" * 99
ROWS = [
    *(
        (i, f"https://site{i % 7}.example.org/{i}", f"<p>{i}</p>" * 30)
        for i in range(200)
    ),
    *((i, "http://busy.example.com/", f"visit {i}") for i in range(200, 300)),
    *(
        (i, f"http://odd.example.net/{i}", text)
        for i, text in enumerate(EDGE_CASE_TEXTS, start=300)
    ),
    *[
        (402, "http://a.example/2", COPIED),
        (None, "http://a.example/3", COPIED),
        *[(401, None, COPIED)] * 2,
    ],
    *[(411, "http://a.example/4", SHORT), (412, "http://a.example/4", SHORT)],
    (
        420,
        "http://a.example/two words\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\n\r\n" + "long " * 500_000,
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("archive")
    pages_df = make_df(spark, ROWS, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    WebArchive(spark, str(folder)).write(pages_df, file_bytes=20_000, block_lines=8)
    return folder


@pytest.fixture
def archive(spark, folder):
    return WebArchive(spark, folder.as_uri())


@pytest.fixture
def urls(spark):
    return lambda *lookup_urls: make_df(
        spark, [(url,) for url in lookup_urls], "url string"
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.com:443/A?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://user@blog.example.com:8080", "com,example,blog:8080)/"),
        ("http://192.0.2.1/x", "192.0.2.1)/x"),
        ("example.com/a b", "com,example)/a%20b"),
        ("http://[::1", "[::1)/"),
        (None, "about:blank)/"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert warc_records.url_key(url) == key


def test_round_trip_preserves_all_pages_and_payloads(archive, urls):
    expected = [
        (page_id, warc_records.target_uri(url), html or "")
        for page_id, url, html in ROWS
    ]
    assert_same_rows(
        archive.pages(urls(*(url for _, url, _ in ROWS))).collect(), expected
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_lowest_id(
    archive, urls
):
    records_df = archive.read(
        archive.find(urls("a.example", None), prefix=True)
    ).filter("payload_bytes < 1000")
    duplicate_digest, short_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (COPIED, SHORT)
    )
    assert collect_sorted_rows(
        records_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    ) == [
        (None, "revisit", 401, 100, duplicate_digest),
        *[(401, "response", None, 100, duplicate_digest)] * 2,
        (402, "revisit", 401, 100, duplicate_digest),
        (411, "response", None, 99, short_digest),
        (412, "response", None, 99, short_digest),
    ]


def test_exact_and_prefix_lookups_return_each_capture_once(archive, urls):
    def find_page_ids(*lookup_urls: str, prefix: bool = False) -> list[int]:
        return [
            page_id
            for (page_id,) in collect_sorted_rows(
                archive.read(archive.find(urls(*lookup_urls), prefix=prefix)), "page_id"
            )
        ]

    assert find_page_ids(
        "site1.example.org/1",
        "http://SITE1.example.org/1#x",
        "site1.example.org/2",
        "aaa",
        "zzz",
    ) == [1]
    assert find_page_ids("busy.example.com") == list(range(200, 300))
    assert find_page_ids(
        "site1.example.org/1", "site1.example.org", prefix=True
    ) == list(range(1, 200, 7))


def test_files_can_be_read_sequentially_as_standard_warc(folder):
    records = []
    for path in folder.glob("warc/*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode().rstrip("\r\n").split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                file.read(int(headers["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                records.append(headers)
    warcinfo_records = [
        headers for headers in records if headers["WARC-Type"] == "warcinfo"
    ]
    assert (
        len(warcinfo_records)
        == len(list(folder.glob("warc/*")))
        == len(records) - len(ROWS)
        > 3
    )
    response_ids = {
        headers["WARC-Record-ID"]
        for headers in records
        if headers["WARC-Type"] == "response"
    }
    assert {
        headers["WARC-Refers-To"]
        for headers in records
        if headers["WARC-Type"] == "revisit"
    } < response_ids


def test_lookup_reads_only_matching_index_blocks(spark, tmp_path, urls):
    archive = WebArchive(spark, str(tmp_path)).write(
        make_df(spark, ROWS[:100], PAGES_SCHEMA), block_lines=8
    )
    key = warc_records.url_key(ROWS[40][1])
    # Deliberately corrupt every block whose key range excludes the lookup key.
    for index_path in tmp_path.glob("index/*.idx"):
        with index_path.with_suffix(".cdxj.gz").open("r+b") as cdxj_file:
            for min_key, max_key, offset, length in map(
                str.split, index_path.read_text().splitlines()
            ):
                if not min_key <= key <= max_key:
                    cdxj_file.seek(int(offset))
                    cdxj_file.write(b"?" * int(length))
    assert collect_sorted_rows(archive.pages(urls(ROWS[40][1]))) == [ROWS[40]]


def test_write_raises_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        archive.write(make_df(spark, [], PAGES_SCHEMA))
