"""A WARC archive of web pages, with a capture index for byte-range reads.

``warc/`` holds the ``.warc.gz`` files and ``index/`` holds the index. Each task attempt writes its own files, and
only files from attempts that Spark accepted are indexed, so a lost executor only leaves orphaned files behind.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    raise_error,
    sha2,
    shiftright,
    when,
)

from reviewmart.llm import warc_records as records
from reviewmart.llm.capture_index import (
    BLOCK_LINES,
    CAPTURE_SCHEMA,
    find_captures,
    write_index,
)
from reviewmart.llm.shared_files import SharedFiles, unique_attempt_name
from reviewmart.llm.tasks import map_records, materialize_and_clean_shuffle
from reviewmart.operators.joins import lookup, shuffle_partitions
from reviewmart.sources.folders import Folder
from reviewmart.sources.scratch import materialize

FILE_BYTES = 1 << 30

_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_url string"
)
# Records that start in the same 2^18-byte range of a file are read by the same task.
_LOCALITY_BITS = 18


class WebArchive:
    """A WARC archive in a folder accessible to all executors, given as an absolute path or a URI."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        compression: int = 3,
        file_bytes: int = FILE_BYTES,
        block_lines: int = BLOCK_LINES,
    ) -> "WebArchive":
        """Write and index one record per row of ``page_id``, ``url`` and ``html``. The folder must be empty.

        The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least ``min_revisit_bytes``
        are deduplicated: the page with the smallest id is written as a response, and its duplicates as revisits
        without a payload. Null ids sort last, and rows that tie for the smallest id are all responses. Rows that are
        equal in all three columns share a record id. A null or empty URL is recorded as ``about:blank``. Other
        columns are ignored.
        """
        if Folder(self._spark, self._folder).names():
            raise FileExistsError(f"{self._folder} is not empty")
        payload = coalesce("html", lit("")).cast("binary")
        pages = pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            sha2(payload, 256).alias("digest"),
        )
        original = expr("min(struct(page_id IS NULL AS no_id, page_id, url))").alias(
            "original"
        )
        by_digest = pages.filter(length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        originals = materialize(
            by_digest.agg(original, count("*").alias("pages"))
            .filter("pages > 1")
            .drop("pages")
        )
        pages = lookup(
            pages,
            originals,
            ["digest"],
            "left",
            spread_by="xxhash64(page_id, url)",
            stored=True,
        )
        capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
        writer = _WarcWriter(
            f"{self._folder}/warc", capture_time, compression, file_bytes
        )
        captures = materialize_and_clean_shuffle(
            map_records(pages, writer.write_files, CAPTURE_SCHEMA)
        )
        write_index(captures, f"{self._folder}/index", block_lines)
        return self

    def find(self, urls: DataFrame, *, prefix: bool = False) -> DataFrame:
        """Look up the captures of each ``url``: ``url_key``, ``timestamp``, ``filename``, ``offset``, ``length``."""
        return find_captures(self._spark, f"{self._folder}/index", urls, prefix=prefix)

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records at the locations returned by :meth:`find`. A payload digest mismatch fails the job.

        A revisit has a null ``payload``, but its ``payload_bytes`` and ``payload_digest`` describe the full payload,
        and ``refers_to`` and ``refers_to_url`` identify the original page.
        """
        # Use a fixed partition count, since a location is cheap to shuffle but its record may be large.
        locations = captures.select("filename", "offset", "length")
        num_partitions = shuffle_partitions(captures)
        partitioned = locations.repartition(
            num_partitions, "filename", shiftright("offset", _LOCALITY_BITS)
        )
        sorted_locations = partitioned.sortWithinPartitions("filename", "offset")
        records_df = map_records(
            sorted_locations,
            partial(_read_records, f"{self._folder}/warc"),
            _RECORD_SCHEMA,
        )
        error = raise_error(concat(lit("wrong payload digest in record "), "record_id"))
        digest = when(sha2("payload", 256) != col("payload_digest"), error).otherwise(
            col("payload_digest")
        )
        return records_df.withColumn("payload_digest", digest)

    def pages(self, urls: DataFrame, *, prefix: bool = False) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for ``urls``, resolving revisits to their original payloads."""
        records_df = materialize(self.read(self.find(urls, prefix=prefix)))
        revisits = records_df.filter("payload IS NULL").drop("payload")
        originals = self.read(
            self.find(revisits.selectExpr("refers_to_url AS url"))
        ).filter("payload IS NOT NULL")
        payloads = materialize(
            originals.select("payload_digest", "payload").dropDuplicates(
                ["payload_digest"]
            )
        )
        resolved_revisits = lookup(
            revisits, payloads, ["payload_digest"], spread_by="record_id", stored=True
        )
        all_pages = records_df.filter("payload IS NOT NULL").unionByName(
            resolved_revisits
        )
        return all_pages.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    moment: datetime
    compression: int
    file_bytes: int

    def write_files(self, pages: Iterator[dict]) -> Iterator[dict]:
        """Write a task's pages, rolling over to a new file at the size limit, and yield each record's index entry."""
        files = SharedFiles(self.folder)
        timestamp = f"{self.moment:%Y%m%d%H%M%S}"
        date = f"{self.moment:%FT%TZ}"
        for file_index, first_page in enumerate(pages):
            filename = f"{unique_attempt_name()}-{file_index:04d}.warc.gz"
            with files.create(filename) as output:
                output.write(self._file_description(filename, date))
                for page in chain([first_page], pages):
                    location = {"filename": filename, "offset": output.tell()}
                    location["length"] = output.write(self._record(page, date))
                    yield {
                        "url_key": records.url_key(page["url"]),
                        "timestamp": timestamp,
                        **location,
                    }
                    if output.tell() >= self.file_bytes:
                        break

    def _file_description(self, filename: str, date: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": records.record_id(self.folder, filename),
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = b"software: reviewmart\r\nformat: WARC File Format 1.1\r\n"
        return records.format_record(fields, warcinfo, self.compression)

    def _record(self, page: dict, date: str) -> bytes:
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": records.record_id(
                date, page["page_id"], page["url"], page["digest"]
            ),
            "WARC-Date": date,
            "WARC-Target-URI": records.target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page["page_id"],
        }
        http_head = records.format_http_head(len(page["payload"]))
        original = page["original"]
        if original is None or original["page_id"] == page["page_id"]:
            return records.format_record(
                fields, http_head + page["payload"], self.compression
            )
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": records.REVISIT_PROFILE,
            "WARC-Refers-To": records.record_id(
                date, original["page_id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": records.target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
        return records.format_record(fields, http_head, self.compression)


def _read_records(folder: str, captures: Iterator[dict]) -> Iterator[dict]:
    with SharedFiles(folder) as files:
        for capture in captures:
            fields, block = records.parse_record(
                files.read(capture["filename"], capture["offset"], capture["length"])
            )
            _, http_headers, payload = records.parse_message(block)
            is_revisit = fields["WARC-Type"] == "revisit"
            yield {
                "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                "url": fields["WARC-Target-URI"],
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "payload": None if is_revisit else payload,
                "payload_bytes": (
                    int(http_headers["Content-Length"]) if is_revisit else len(payload)
                ),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
                "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
            }
