"""SHA-256 digests for comparing rows without shuffling or storing long text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from reviewmart.schemas import Fields, quoted

DIGEST_BYTES = 32

# Strings are length-prefixed so that distinct rows never share an encoding; adding zero turns -0.0 into 0.0.
_ENCODING_TEMPLATES = {
    "string": "concat(octet_length({0}), ':', {0})",
    "binary": "hex({0})",
    "double": "CAST({0} + 0D AS STRING)",
}


def text_digest(column_name: str) -> Column:
    """Return the digest of a text column's full value."""
    return expr(digest_of(quoted(column_name)))


def row_digest(fields: Fields) -> Column:
    """Return the digest of the given columns, independent of column order. The columns must be non-null."""
    values = [
        _ENCODING_TEMPLATES.get(fields[name], "CAST({0} AS STRING)").format(
            quoted(name)
        )
        for name in sorted(fields)
    ]
    return expr(digest_of(f"concat_ws(',', {', '.join(values)})"))


def digest_of(text_sql: str) -> str:
    """Build SQL that computes the binary SHA-256 digest of a string expression."""
    return f"unhex(sha2({text_sql}, 256))"
