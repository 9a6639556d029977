"""Validation, type casting and row numbering for the records of a set of CSV files.

A record is a row of ``file``, ``byte_offset`` and ``raw_text``. ``file`` is a path or a number and
determines the read order. Each file has its own header, so column order may vary. Records that already
have a ``block`` and an index within it (``place``) are numbered without a shuffle.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    min_by,
    row_number,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)

from reviewmart.functions.csv_fields import (
    parse_header_names,
    split_record,
    try_cast_sql,
    nullify_markers_sql,
)
from reviewmart.functions.times import MAX_EPOCH_SECOND
from reviewmart.operators.joins import fits_broadcast, lookup, materialize_if_large
from reviewmart.operators.ordered import with_preceding_aggregates
from reviewmart.schemas import ROW_NO, Fields, quoted
from reviewmart.sources.scratch import materialize

REJECTION_COLUMNS = ("file", "byte_offset", "reason", "bad_column", "raw_text")

# Number records in buckets of 2^22 bytes to distribute a large file across many tasks.
_OFFSET_BUCKET_BITS = 22


def file_headers(records: DataFrame) -> DataFrame:
    """Return each file's first record as ``header``, with its ``header_offset`` and the ``data_records`` count."""
    return records.groupBy("file").agg(
        min_by("raw_text", "byte_offset").alias("header"),
        F.min("byte_offset").alias("header_offset"),
        (count("*") - 1).alias("data_records"),
    )


class CsvExport:
    """The records of one export and the schema that each of its files must match.

    :param epoch_columns: columns of epoch seconds, whose values are invalid outside the supported timestamp range.
    """

    def __init__(
        self, records: DataFrame, fields: Fields, epoch_columns: Collection[str] = ()
    ):
        self.records = records
        self._times = epoch_columns
        self._expected = list(fields)
        # An export's index column often has an empty header, which is not a valid table column name.
        self.fields = {
            name or "unnamed": data_type for name, data_type in fields.items()
        }

    def like_first_file(self) -> "CsvExport":
        """Return a copy that expects the columns in the first file's header. Undeclared columns are strings."""
        first_header = self.header_check().orderBy("file").first()
        names = first_header.column_names if first_header else self._expected
        return CsvExport(
            self.records,
            {name: self.fields.get(name, "string") for name in names},
            self._times,
        )

    def header_check(self) -> DataFrame:
        """Validate each file's header against the expected columns.

        Reports its ``column_names``, any ``missing``, ``unexpected`` or ``repeated`` ones, and a ``usable`` flag.
        """
        actual = col("column_names")
        expected = lit(self._expected)
        duplicates = F.filter(
            actual, lambda name, index: array_position(actual, name) <= index
        )
        violations = {
            "missing": array_except(expected, actual),
            "unexpected": array_except(actual, expected),
            "repeated": array_distinct(duplicates),
        }
        return (
            file_headers(self.records)
            .withColumn("column_names", parse_header_names("header"))
            .withColumns(
                {
                    violation: sort_array(columns)
                    for violation, columns in violations.items()
                }
            )
            .withColumn("usable", size(concat(*violations)) == 0)
            .drop("header")
        )

    @cached_property
    def files(self) -> DataFrame:
        """The materialized :meth:`header_check`, with each usable file's expected field positions as ``places``."""
        positions = transform(
            lit(self._expected),
            lambda name: array_position("column_names", name).cast("int"),
        )
        return materialize(
            self.header_check().withColumn("places", when(col("usable"), positions))
        )

    def data_records(self, numbered: bool = False) -> DataFrame:
        """Return all non-header records with their file's field positions (``places``), null for unusable files.

        If ``numbered``, ``row_no`` is a zero-based index across the records of all usable files.
        """
        layouts = self.files.select("file", "header_offset", "places")
        if numbered:
            records = self._numbered(layouts)
        else:
            records = lookup(
                self.records, layouts, ["file"], spread_by="byte_offset", stored=True
            )
        return records.filter("byte_offset > header_offset")

    def _numbered(self, layouts: DataFrame) -> DataFrame:
        """Add the file layout and ``row_no`` to each record, using a small lookup table with one row per block."""
        records = self.records
        block_keys = ["file", "block"]
        if "block" not in records.columns:
            records = records.withColumn(
                "block", shiftright("byte_offset", _OFFSET_BUCKET_BITS)
            )
        block_sizes = records.groupBy(*block_keys).agg(
            count("*").alias("records"), F.min("byte_offset").alias("start")
        )
        row_offsets = with_preceding_aggregates(
            block_sizes.join(layouts, "file"),
            order=block_keys,
            blocks=[] if fits_broadcast(block_sizes) else [col("file")],
            sums={
                "rows_before": expr(
                    "IF(places IS NULL, 0, records - int(start = header_offset))"
                )
            },
        ).selectExpr(
            *block_keys,
            "header_offset",
            "places",
            "rows_before - int(start = header_offset) AS first_row",
        )
        with_offsets = lookup(
            records,
            materialize_if_large(row_offsets),
            block_keys,
            spread_by="byte_offset",
            stored=True,
        )
        if "place" not in with_offsets.columns:
            block_window = Window.partitionBy(*block_keys).orderBy("byte_offset")
            with_offsets = with_offsets.withColumn(
                "place", row_number().over(block_window) - 1
            )
        return with_offsets.withColumn(ROW_NO, col("first_row") + col("place"))

    def judged_records(self, numbered: bool = False) -> DataFrame:
        """Validate each data record, returning its typed fields or its ``raw_text`` and a rejection ``reason``.

        The reason is the first that applies of ``header``, ``field_count`` and ``bad_value``. For
        ``bad_value``, ``bad_column`` names the leftmost field that is invalid for its type.
        """
        quoted_names = [quoted(name) for name in self.fields]
        first_invalid_sql = "array_min(filter(places, (place, index) -> is_null[index] AND texts[index] IS NOT NULL))"
        reason_sql = """CASE WHEN places IS NULL THEN 'header'
                         WHEN misshapen IS NOT NULL THEN 'field_count'
                         WHEN first_unfit IS NOT NULL THEN 'bad_value' END"""
        bad_column = get(
            lit(self._expected), expr("int(array_position(places, first_unfit)) - 1")
        )
        validated_df = (
            self._with_values(self.data_records(numbered))
            .withColumn(
                "is_null",
                expr(f"array({', '.join(f'{name} IS NULL' for name in quoted_names)})"),
            )
            # Exploding a single-element array blocks predicate pushdown, which would repeat the parse for each field.
            .withColumn(
                "first_unfit",
                expr(
                    f"explode(array(IF(misshapen IS NULL, {first_invalid_sql}, NULL)))"
                ),
            )
            .withColumns({"reason": expr(reason_sql), "bad_column": bad_column})
            .withColumn("raw_text", expr("IF(reason IS NULL, NULL, raw_text)"))
        )
        return validated_df.selectExpr(
            *REJECTION_COLUMNS, *([ROW_NO] if numbered else []), *quoted_names
        )

    def _with_values(self, records: DataFrame) -> DataFrame:
        """Add ``texts``, the fields' string values in schema order, and a typed column for each field."""
        raw_fields_sql = ", ".join(
            f"split.field_{index}" for index in range(len(self.fields))
        )
        texts_sql = f"transform(places, place -> {nullify_markers_sql('element_at(found, place)')})"
        typed_columns = []
        for index, (name, data_type) in enumerate(self.fields.items()):
            cast_sql = try_cast_sql(f"texts[{index}]", data_type)
            if name in self._times:
                cast_sql = f"IF(abs(try_cast(texts[{index}] AS DOUBLE)) <= {MAX_EPOCH_SECOND}, {cast_sql}, NULL)"
            typed_columns.append(f"{cast_sql} AS {quoted(name)}")
        return (
            records.withColumn("split", split_record("raw_text", len(self.fields)))
            .selectExpr("*", "split.misshapen", f"array({raw_fields_sql}) AS found")
            .selectExpr("*", f"{texts_sql} AS texts")
            .selectExpr("*", *typed_columns)
        )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation. A rejected record in a usable file leaves a gap in ``row_no``."""
    return validated_df.filter("reason IS NULL").drop(*REJECTION_COLUMNS)


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw text, location and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(*REJECTION_COLUMNS)
