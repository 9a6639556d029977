"""Convert between CSV files and records without requiring a single task to process a whole file.

Spark's CSV reader cannot split a file with multiline quoted fields, and it exposes neither a record's
byte offset nor its raw text. Files are therefore read as text lines, which are splittable, and then
reassembled into records. A first pass only computes per-split aggregates, which lets the text go
through a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    lit,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from reviewmart.operators.joins import lookup, materialize_if_large
from reviewmart.sources.csv_records import file_headers

VOLUME_BYTES = 128 * 1024 * 1024


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively read the UTF-8 CSV files at ``paths`` as records of ``file``, ``byte_offset`` and ``raw_text``.

    ``block`` is the input split where a record starts, and ``place`` is its zero-based index within that block.

    Quoting must follow RFC 4180, so that a line with an odd number of quotes either opens or closes a
    multiline record. Counting such lines determines which record each line belongs to. Blank lines
    between records are skipped, and an unterminated quote does not consume the lines after it.
    """
    text_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths),
        lineSep="\n",
        recursiveFileLookup=True,
    )
    lines = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value AS raw_text",
        "octet_length(value) + 1 AS bytes",
        """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 AS odd""",
    )
    with_boundaries = lookup(
        lines,
        materialize_if_large(_compute_split_boundaries(lines)),
        ["file", "split"],
        "left",
        spread_by="line",
        stored=True,
    )
    block_sql = """CASE WHEN (line BETWEEN first_line AND last_line) IS NOT TRUE
                    THEN raise_error('the files or their splits changed while they were read')
                    WHEN line <= continues_through THEN opening_split ELSE split END"""
    block_window = Window.partitionBy("file", "block").orderBy("split", "line")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bytes_in_split = F.sum(expr("IF(split = block, bytes, 0)")).over(full_block_window)
    offset = (
        F.min("split_end").over(full_block_window)
        - bytes_in_split
        + _sum_before("bytes", block_window)
    )
    sorted_lines = sort_array(collect_list(struct("byte_offset", "raw_text")))
    return (
        with_boundaries.withColumn("block", expr(block_sql))
        .withColumns(
            {"byte_offset": offset, "continues": _begins_inside_quotes(block_window)}
        )
        .filter(r"continues OR raw_text NOT IN ('', '\r')")
        .withColumn("place", count_if(~col("continues")).over(block_window) - 1)
        .groupBy("file", "block", "place")
        .agg(
            F.min("byte_offset").alias("byte_offset"),
            array_join(sorted_lines.raw_text, "\n").alias("raw_text"),
        )
    )


def _compute_split_boundaries(lines: DataFrame) -> DataFrame:
    """Compute each split's end offset and its last line that continues a record from an earlier split."""
    file_window = Window.partitionBy("file").orderBy("split")
    split_stats = lines.groupBy("file", "split").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("odd").alias("odd"),
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
        expr("coalesce(min(line) FILTER (WHERE odd = 1), max(line)) AS closing_line"),
    )
    return split_stats.select(
        "file",
        "split",
        "first_line",
        "last_line",
        F.sum("bytes").over(file_window).alias("split_end"),
        when(_begins_inside_quotes(file_window), col("closing_line")).alias(
            "continues_through"
        ),
        F.max(expr("IF(odd > 0, split, NULL)"))
        .over(_preceding_rows_window(file_window))
        .alias("opening_split"),
    )


def _begins_inside_quotes(window: WindowSpec) -> Column:
    """Return whether a line or split starts inside a quoted field that is eventually closed."""
    preceding_count = _sum_before("odd", window)
    total_count = F.sum("odd").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (preceding_count % 2 == 1) & (preceding_count < total_count)


def _sum_before(column: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(_preceding_rows_window(window)), lit(0))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def restore_files(
    records: DataFrame, output_dir: str, volume_bytes: int = VOLUME_BYTES
) -> None:
    """Write archived records, whose ``file`` is a number, as CSV files in a new directory.

    Each file is split into volumes of about ``volume_bytes`` that each start with its header. The output
    paths sort in record order, and :func:`archived_file_no` extracts the file number from them.
    """
    with_volume = records.withColumn("volume", expr(f"byte_offset DIV {volume_bytes}"))
    repeated_headers = (
        with_volume.select("file", "volume")
        .distinct()
        .join(file_headers(records), "file")
        .filter(f"volume > header_offset DIV {volume_bytes}")
        .selectExpr(
            "file", "volume", "header_offset AS byte_offset", "header AS raw_text"
        )
    )
    partition_key = concat_ws("-", _to_sortable_hex("file"), _to_sortable_hex("volume"))
    (
        with_volume.unionByName(repeated_headers)
        .select(
            partition_key.alias("place"),
            col("file").alias("file_no"),
            "byte_offset",
            "raw_text",
        )
        .repartition("place")
        .sortWithinPartitions("place", "file_no", "byte_offset")
        .drop("byte_offset")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("place", "file_no")
        .text(output_dir, lineSep="\n")
    )


def archived_file_no(path_col: str) -> Column:
    """Extract the archived file number from the path of a volume written by :func:`restore_files`."""
    return regexp_extract(path_col, r"/file_no=(-?\d+)/[^/]+$", 1).cast("bigint")


def _to_sortable_hex(column: str) -> Column:
    """Encode a signed 64-bit integer as 16 hexadecimal digits, preserving sort order."""
    return expr(f"lpad(hex({column} ^ shiftleft(1L, 63)), 16, '0')")
