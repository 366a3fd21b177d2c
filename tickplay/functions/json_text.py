"""Helpers for parsing JSON stored in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
# Matches the end of an array followed by the start of another object member.
_NEXT_MEMBER_PATTERN = r'\]\s*+,\s*+"'
# From the end of the previous match, captures complete strings and punctuation, then a numeric value.
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*+[,}\]])"
)
# Matches an escaped backslash, or a backslash that does not start a surrogate escape.
_NON_SURROGATE_ESCAPE_PATTERN = r"\\\\|\\(?!uD[89A-F])"


def parse_strict(text: Column | str, data_type: str) -> Column:
    """Parse `text` as exactly one well-formed JSON value of `data_type`, or return null.

    A type mismatch nulls only the affected member. Plain `from_json` ignores trailing content and
    tolerates syntax errors just as it does type mismatches. The input is therefore wrapped in an
    envelope with an end sentinel, and the few corrupt records are reparsed to check syntax only.
    Input that may have closed the envelope's array must also parse in an envelope without one.
    """
    array_envelope = F.concat(
        F.lit('{"values":['), text, F.lit('],"end_of_text":true}')
    )
    value_envelope = F.concat(F.lit('{"value":'), text, F.lit(',"end_of_text":true}'))

    def parse(document: Column, *fields: str) -> Column:
        return F.from_json(
            document, ", ".join([*fields, "end_of_text boolean"]), _STRICT_JSON_OPTIONS
        )

    def extract_single_value(envelope: Column) -> Column:
        is_well_formed = envelope["end_of_text"] & (
            envelope["faulty"].isNull() | parse(array_envelope)["end_of_text"]
        )
        may_close_array = F.contains(text, F.lit("]")) & F.rlike(
            text, F.lit(_NEXT_MEMBER_PATTERN)
        )
        is_within_array = ~may_close_array | parse(value_envelope)["end_of_text"]
        is_single_value = F.array_size(envelope["values"]) == 1
        return F.when(
            is_well_formed & is_single_value & is_within_array, envelope["values"][0]
        )

    parsed = parse(array_envelope, f"values array<{data_type}>", "faulty string")
    return F.transform(F.array(parsed), extract_single_value)[0]


def get_member_type(document: Column | str, name: str, text: Column) -> Column:
    """Return a member's variant type, e.g. STRING, VOID for JSON null, or null if it is missing.

    `text` is the member read as a string. Only a JSON string can produce text that starts with an
    uppercase letter, so nearly all documents skip the second parse.
    """
    member = parse_strict(document, f"struct<{name}: variant>")[name]
    return F.when((text >= "A") & (text < "["), "STRING").otherwise(
        F.schema_of_variant(member)
    )


def string_value(member: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def is_string_or_null(member: Column) -> Column:
    """Return whether a variant is a JSON string or explicit JSON null; false if it is missing."""
    return F.coalesce(F.schema_of_variant(member).isin("STRING", "VOID"), F.lit(False))


def unescape_surrogates(text: Column) -> Column:
    """Decode escaped surrogate pairs in compact JSON text.

    Spark escapes characters above U+FFFF, such as emoji, when it serializes a nested value. To
    decode only those, all other escapes are re-escaped and the text is parsed once as a JSON string.
    """
    escaped = F.regexp_replace(text, _NON_SURROGATE_ESCAPE_PATTERN, "$0$0")
    quoted = F.concat(
        F.lit('"'), F.replace(escaped, F.lit('"'), F.lit('\\"')), F.lit('"')
    )
    return parse_strict(quoted, "string")


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in a JSON object so that parsing preserves their original text.

    Malformed input stays malformed.
    """
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
