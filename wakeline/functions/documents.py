"""Strict JSON parsing and lenient casting of JSON values. Malformed input never fails a query."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, regexp_replace, size, when
from pyspark.sql.types import ArrayType, DataType

from wakeline.functions.columns import ColumnOrName, as_column, let
from wakeline.functions.numbers import finite_or_null
from wakeline.schema import DOUBLE, FLAG, TEXT, build_schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}"'
# Only input matching this pattern can close the wrapping array early and still leave a valid envelope.
_POSSIBLE_ARRAY_END_PATTERN = r'\]\s*+,\s*+"'
_INTEGER_PATTERN = r"\A *+[-+]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+ *+\z"
)


def _parse_with_envelope(
    prefix: str, text: Column, suffix: str, **fields: DataType
) -> Column:
    document = concat(
        lit('{"values":' + prefix), text, lit(suffix + ',"complete":true}')
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return from_json(
        document, build_schema(**fields, complete=FLAG, misfit=TEXT), options
    )


def _is_valid_envelope(envelope: Column) -> Column:
    return envelope["complete"] & envelope["misfit"].isNull()


def parse_json_strict(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse the text as exactly one complete JSON value of ``data_type``, or return null.

    ``from_json`` alone ignores trailing content and keeps partially parsed records. Parsing the text as the only
    element of an array detects both, unless the text closes that array itself. Input that might do so must also
    parse as an object member, where that bracket is a syntax error. The string type accepts any JSON value and
    returns it as compact text.
    """
    text = as_column(text)
    is_contained = ~text.rlike(_POSSIBLE_ARRAY_END_PATTERN) | let(
        _parse_with_envelope("", text, ""), _is_valid_envelope
    )

    def extract_single_value(parsed: Column) -> Column:
        return when(
            _is_valid_envelope(parsed) & (size(parsed["values"]) == 1) & is_contained,
            parsed["values"][0],
        )

    return let(
        _parse_with_envelope("[", text, "]", values=ArrayType(data_type)),
        extract_single_value,
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value of any type."""
    return parse_json_strict(text, TEXT).isNotNull() | text.rlike(
        r"\A[ \t\r\n]*null[ \t\r\n]*\z"
    )


def blank_string_values(text: ColumnOrName) -> Column:
    """Replace every string value in valid JSON with an empty string.

    When a value is then read as text, its first character identifies its JSON type.
    """
    return regexp_replace(text, _KEY_OR_STRING_PATTERN, "$1$2$2")


def try_cast_json_value(text: Column, data_type: DataType) -> Column:
    """Cast the text of a JSON value, quoted or not, to ``data_type``. Return null if it is invalid or overflows."""
    if data_type == FLAG:
        return when(text == "true", True).when(text == "false", False)
    # A plain cast would also accept "NaN", "1d", "0x1p3" and numbers surrounded by control characters.
    if data_type == DOUBLE:
        return when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    return (
        text
        if data_type == TEXT
        else when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    )
