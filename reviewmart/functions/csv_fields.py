"""Expressions that parse CSV records into fields and cast fields to typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_csv,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
)

# Strings that represent null in the exports, in addition to the empty field.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# RFC 4180: a quote is escaped by doubling it, and no other character is special inside quotes.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": "misshapen",
}

# Spark's casts also accept spaces, 'yes', 'Infinity' and the like, so the format is validated first.
# Integers are never cast through a double, which would lose precision for author ids above 2^53.
_CAST_TEMPLATES = {
    "string": "{0}",
    "bigint": r"IF({0} RLIKE r'^[+-]?\d++(\.0)?\z', try_cast(substring_index({0}, '.', 1) AS BIGINT), NULL)",
    "double": r"IF({0} RLIKE r'^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z', try_cast({0} AS DOUBLE), NULL)",
    "boolean": "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
}


def _strip_carriage_return(record: str) -> Column:
    """Strip the trailing CR left on records from files with CRLF line endings."""
    return expr(
        rf"IF(endswith({record}, '\r'), left({record}, length({record}) - 1), {record})"
    )


def parse_header_names(record: str) -> Column:
    """Parse a header into lowercase column names, replacing dots and spaces with underscores."""
    line = concat(lit(","), _strip_carriage_return(record))
    fields = regexp_extract_all(line, lit(r',((?:"[^"]*+")++|[^,]*+)'), 1)

    def normalise_field(field: Column) -> Column:
        unquoted = replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))
        return translate(lower(unquoted), ". ", "__")

    return transform(fields, normalise_field)


def split_record(record: str, num_fields: int) -> Column:
    """Parse a record into a struct of strings ``field_0``, ``field_1``, etc.

    The corrupt-record field ``misshapen`` is null if the record has exactly ``num_fields`` fields.
    """
    schema = ", ".join(
        [*(f"field_{index} string" for index in range(num_fields)), "misshapen string"]
    )
    return from_csv(_strip_carriage_return(record), schema, _CSV_OPTIONS)


def nullify_markers_sql(field_sql: str) -> str:
    """Build SQL that replaces empty strings and null markers in a field with null."""
    markers = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))
    return f"IF({field_sql} IN ({markers}), NULL, {field_sql})"


def try_cast_sql(field_sql: str, data_type: str) -> str:
    """Build SQL that casts a string field to ``data_type``, yielding null for invalid values."""
    return _CAST_TEMPLATES[data_type].format(field_sql)
