"""Strict parsers for untrusted text. Each returns null for malformed input and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    length,
    lit,
    schema_of_variant,
    size,
    transform,
    try_validate_utf8,
    unbase64,
    when,
)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
BASE64_PATTERN = r"[A-Za-z0-9+/]*={0,2}"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"^{pattern}\z"), text)


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return _null_unless_matches(text, DATE_PATTERN).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, with up to six fractional digits."""
    return _null_unless_matches(text, TIMESTAMP).try_cast("timestamp_ntz")


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. A plain cast would also accept 'NaN' and '1f'."""
    return _null_unless_matches(text, DECIMAL_PATTERN).try_cast("double")


def decode_base64(text: Column) -> Column:
    """Decode padded standard base64 to a UTF-8 string."""
    decoded = unbase64(
        when(length(text) % 4 == 0, _null_unless_matches(text, BASE64_PATTERN))
    )
    return try_validate_utf8(decoded.cast("string"))


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse text into a struct of `fields` (such as "amount: variant"), if it is exactly one JSON object.

    `from_json` alone stops reading after the first value, and returns partial results for corrupt records. Wrapped
    in an envelope, truncated or trailing text fails to parse unless it is crafted to continue the envelope. So the
    text is wrapped twice, as an array element and as an object value. No trailing text is valid in both.
    """

    def parse_in_envelope(prefix: str, suffix: str, body_type: str) -> Column:
        envelope = concat(
            lit('{"body":' + prefix), text, lit(suffix + ',"closed":true}')
        )
        parsed = from_json(
            envelope,
            f"body {body_type}, closed boolean, damage string",
            STRICT_JSON_OPTIONS,
        )
        # Bind the result to a lambda variable so the envelope is parsed once rather than per field access.
        return transform(
            array(parsed), lambda x: when(x["closed"] & x["damage"].isNull(), x["body"])
        )[0]

    parsed_array = parse_in_envelope("[", "]", "array<struct<unread: string>>")
    return when(size(parsed_array) == 1, parse_in_envelope("", "", f"struct<{fields}>"))


def json_string(value: Column) -> Column:
    """Cast a variant to string, or return null if it is not a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column, data_type: str = "double") -> Column:
    """Cast a variant to `data_type`, or return null if it is not a JSON number that fits that type."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast(data_type),
    )
