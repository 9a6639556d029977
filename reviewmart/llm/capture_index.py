"""A two-level index of the captures in a web archive.

Captures are range-partitioned into shards and sorted by reversed-host URL key. A shard is a file of gzip blocks
of CDXJ lines, with a sparse sidecar index that has one line per block. A lookup binary-searches that index,
reads only the blocks that can contain the key, and binary-searches within them. A small Parquet table of the
shards' key ranges routes each key to its shards; it is written last and marks the index as complete.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from reviewmart.llm.shared_files import SharedFiles, unique_attempt_name
from reviewmart.llm.tasks import map_records
from reviewmart.llm.warc_records import url_key

CAPTURE_SCHEMA = (
    "url_key string, timestamp string, filename string, offset long, length long"
)
BLOCK_LINES = 3000

_SHARD_SCHEMA = "first string, last string, shard string"
_LOCATION_FIELDS = ("filename", "offset", "length")
# Suffixes for exclusive upper bounds. Keys are printable ASCII and are followed by a space in each line;
# these sort after that space and after any key character, respectively.
_AFTER_KEY, _AFTER_PREFIX = "!", "\x7f"


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of materialized captures. The captures of a hot key can span multiple shards."""
    sort_columns = ["url_key", "timestamp", "filename", "offset"]
    sorted_captures = captures.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    shards = map_records(
        sorted_captures, partial(_write_shard, folder, block_lines), _SHARD_SCHEMA
    )
    shards.write.parquet(f"{folder}/shards")


def find_captures(
    spark: SparkSession, folder: str, urls: DataFrame, *, prefix: bool = False
) -> DataFrame:
    """Look up each ``url`` by exact key, or by key prefix if ``prefix`` is set. Each capture is returned once."""
    # Safe to collect: one row per shard, bounded by the shuffle partition count of the job that wrote them.
    shards = spark.sparkContext.broadcast(
        sorted(map(tuple, spark.read.parquet(f"{folder}/shards").collect()))
    )
    after = _AFTER_PREFIX if prefix else _AFTER_KEY

    def route_to_shards(url_rows: Iterator[dict]) -> Iterator[dict]:
        for row in url_rows:
            key = url_key(row["url"])
            for _, _, shard in _find_overlapping_ranges(shards.value, key, key + after):
                yield {"shard": shard, "key": key}

    requests = map_records(
        urls.select("url").distinct(), route_to_shards, "shard string, key string"
    )
    sorted_requests = requests.repartition("shard").sortWithinPartitions("shard", "key")
    return map_records(
        sorted_requests, partial(_search_shards, folder, after), CAPTURE_SCHEMA
    )


def _write_shard(
    folder: str, block_lines: int, captures: Iterator[dict]
) -> Iterator[dict]:
    block = list(islice(captures, block_lines))
    if not block:
        return
    shard = unique_attempt_name()
    files = SharedFiles(folder)
    sparse_index = []
    with files.create(f"{shard}.cdxj.gz") as output:
        while block:
            compressed = gzip.compress(
                "".join(map(_format_line, block)).encode(), 6, mtime=0
            )
            sparse_index.append(
                (
                    block[0]["url_key"],
                    block[-1]["url_key"],
                    str(output.tell()),
                    str(len(compressed)),
                )
            )
            output.write(compressed)
            block = list(islice(captures, block_lines))
    with files.create(f"{shard}.idx") as output:
        output.write("".join(" ".join(entry) + "\n" for entry in sparse_index).encode())
    yield {"first": sparse_index[0][0], "last": sparse_index[-1][1], "shard": shard}


def _search_shards(folder: str, after: str, requests: Iterator[dict]) -> Iterator[dict]:
    with SharedFiles(folder) as files:

        @lru_cache(maxsize=1)
        def read_block(shard: str, offset: str, length: str) -> list[str]:
            return (
                gzip.decompress(
                    files.read(f"{shard}.cdxj.gz", int(offset), int(length))
                )
                .decode()
                .splitlines()
            )

        for shard, shard_requests in groupby(requests, itemgetter("shard")):
            sparse_index = [
                line.split(" ")
                for line in files.read(f"{shard}.idx").decode().splitlines()
            ]
            end = ""
            for key in map(itemgetter("key"), shard_requests):
                if key < end:
                    continue
                end = key + after
                for _, _, offset, length in _find_overlapping_ranges(
                    sparse_index, key, end
                ):
                    lines = read_block(shard, offset, length)
                    yield from map(
                        _parse_line,
                        lines[bisect_left(lines, key) : bisect_left(lines, end)],
                    )


def _find_overlapping_ranges(
    ranges: Sequence[Sequence[str]], start: str, end: str
) -> Sequence[Sequence[str]]:
    """Return the ``(first_key, last_key, ...)`` entries that overlap ``[start, end)``. ``ranges`` must be sorted."""
    return ranges[
        bisect_left(ranges, start, key=itemgetter(1)) : bisect_left(
            ranges, end, key=itemgetter(0)
        )
    ]


def _format_line(capture: dict) -> str:
    return f"{capture['url_key']} {capture['timestamp']} {json.dumps({name: capture[name] for name in _LOCATION_FIELDS})}\n"


def _parse_line(line: str) -> dict:
    key, timestamp, location = line.split(" ", 2)
    return {"url_key": key, "timestamp": timestamp, **json.loads(location)}
