"""Helpers for cleaning and comparing strings."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif, sha2, unhex

from wakeline.functions.columns import ColumnOrName, as_column

# Every character with Unicode's White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
)
_WHITE_SPACE_CODES += (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Plain ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor empty. As a filter, this pushes down to the Parquet scan."""
    return as_column(text) != ""


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest. Reduces shuffle size for long text that is only compared for equality."""
    return unhex(sha2(text, 256))
