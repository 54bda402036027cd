"""Strict JSON parsing in which a field with the wrong type or structure does not affect other fields.

Every field is parsed as a string. Before parsing, strings and numbers get a one-letter type tag, and numbers are
quoted. This preserves each field's original type and avoids the precision loss of converting numbers to double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_STRING_TAG, _NUMBER_TAG = "s", "n"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_UNQUOTED_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_UNQUOTED_NUMBER = (
    rf'\G((?:[^"0-9-]++|"{_REST_OF_STRING})*+)({_UNQUOTED_NUMBER})(?!\s*:)'
)

_TYPE_TAG = rf"\A[{_STRING_TAG}{_NUMBER_TAG}]"
_NUMBER = _TYPE_TAG + r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?)\z"
_WHOLE_NUMBER = _TYPE_TAG + r"([+-]?[0-9]+)(\.0*)?\z"
_ISO_DATE = _TYPE_TAG + r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z"


def parse_json_strict(json_col: str, fields: list[str]) -> Column:
    """Parse a string expected to contain a single JSON object. Use `validated_object` to check the result.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the input is wrapped
    in an array and followed by a sentinel object whose untagged key cannot occur in the tagged input.
    The sentinel is parsed as the second element only if the input was exactly one value.
    """
    tagged = F.regexp_replace(json_col, f'"({_REST_OF_STRING})', f'"{_STRING_TAG}$1')
    tagged = F.regexp_replace(tagged, _NEXT_UNQUOTED_NUMBER, f'$1"{_NUMBER_TAG}$2"')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"_seal":""}]}'))
    return F.from_json(
        wrapped,
        f"items array<struct<{_string_schema(fields)}, _seal string>>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def validated_object(parsed_col: str) -> Column:
    """Return the struct parsed by `parse_json_strict`, or null if the input was not a single complete JSON object."""
    is_valid = (
        f"{parsed_col}.damage IS NULL AND get({parsed_col}.items, 1)._seal IS NOT NULL"
    )
    return F.expr(f"if({is_valid}, get({parsed_col}.items, 0), NULL)")


def field_path(struct_col: str, name: str) -> str:
    """Return the path to a field of a `validated_object` or `as_object` struct, for use with the `as_*` functions."""
    return f"{struct_col}.{_STRING_TAG}{name}"


def as_list(field: str) -> Column:
    """Parse a JSON array into elements that can each be read as a field. Null for any other value."""
    return F.expr(
        f"from_json(if(startswith({field}, '['), {field}, NULL), 'array<string>')"
    )


def as_object(field: str, fields: list[str]) -> Column:
    """Parse the given fields of a JSON object, keeping the last of any duplicate keys. Null for any other value."""
    return F.expr(
        f"from_json(if(startswith({field}, '{{'), {field}, NULL), '{_string_schema(fields)}')"
    )


def as_text(field: str) -> Column:
    """Return the unescaped value of a JSON string. Null for any other value."""
    return F.expr(f"if(startswith({field}, '{_STRING_TAG}'), substr({field}, 2), NULL)")


def as_money(field: str) -> Column:
    """Parse a quoted or unquoted number, rounding half away from zero to cents. Null if non-numeric or on overflow."""
    return _extract_and_cast(field, _NUMBER, "decimal(18,2)")


def as_int(field: str) -> Column:
    """Parse a quoted or unquoted integer. Null for any other value."""
    return _extract_and_cast(field, _WHOLE_NUMBER, "int")


def as_date(field: str) -> Column:
    """Parse a valid date in yyyy-MM-dd format. Null for any other value."""
    return _extract_and_cast(field, _ISO_DATE, "date")


def _string_schema(fields: list[str]) -> str:
    return ", ".join(f"{_STRING_TAG}{name} string" for name in fields)


def _extract_and_cast(field: str, pattern: str, sql_type: str) -> Column:
    return F.expr(f"try_cast(regexp_extract({field}, r'{pattern}', 1) AS {sql_type})")
