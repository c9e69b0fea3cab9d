"""Strict JSON parsing and lenient type coercion using Spark's VARIANT type. These expressions never raise.

Unlike ``from_json``, VARIANT preserves the distinctions validation needs: a missing field is SQL NULL, a JSON
null is a distinct value, and ``5`` is not ``"5"``. The value readers take and return SQL expression strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from changelake.entities import Field
from changelake.functions.frames import with_expressions
from changelake.functions.sql_text import constant, identifier, let, quote_all

# Casting an object to this type exposes all its fields as variants.
MEMBERS_TYPE = "map<string,variant>"
# Casting to this type lists the keys without copying the values, which become null unless they are objects.
MEMBER_NAMES_TYPE = "map<string,struct<>>"

_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
_INTEGER_PATTERN = r"r'^\s*([+-]?[0-9]+)(\.0*)?\s*\z'"
_DECIMAL_PATTERN = r"r'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z'"
# Matches a number that may lose precision as a double: it has an exponent, or a fraction and over 15 digits.
_LOSSY_NUMBER_PATTERN = r"r'[:,\[]\s*+-?+(?:[0-9.]++[eE]|(?=[0-9]++\.)[0-9.]{17})'"
# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r"""r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9.eE+-]++)'"""


def with_parsed_json(df: DataFrame, name: str, json_text: str) -> DataFrame:
    """Parse JSON into column ``name`` for :func:`extract_path`; null unless the input is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the input is parsed
    as the first element of an array whose second element is its checksum. Trailing content either makes the
    array invalid or displaces the checksum.
    """
    checksum = f"xxhash64({json_text})"
    parsed_df = with_expressions(
        df, **{name: f"try_parse_json(concat('[', {json_text}, ',', {checksum}, ']'))"}
    )
    return with_expressions(
        parsed_df,
        **{
            name: f"if(try_variant_get({name}, '$[1]', 'bigint') = {checksum}, {name}, NULL)"
        },
    )


def extract_path(document: str, path: str = "", as_type: str = "variant") -> str:
    """Extract the value at ``path``, e.g. ``.source.table``; null if it is missing or can't be cast to ``as_type``."""
    return f"try_variant_get({document}, '$[0]{path}', '{as_type}')"


def record_type_ddl(field_names: Iterable[str]) -> str:
    """Return the DDL for a struct type that selects the named fields from a JSON object."""
    return (
        "struct<"
        + ",".join(f"{identifier(name)}:variant" for name in dict.fromkeys(field_names))
        + ">"
    )


def with_json_struct(
    df: DataFrame, name: str, json_text: str, field_names: Iterable[str]
) -> DataFrame:
    """Parse the given JSON fields into struct column ``name``; null if the input is not a JSON object."""
    return with_expressions(
        with_parsed_json(df, name, json_text),
        **{name: extract_path(name, as_type=record_type_ddl(field_names))},
    )


def extract_members_lossless(json_text: str, extract: Callable[[str], str]) -> str:
    """Extract an array of JSON fragments from valid JSON using ``extract``, without losing numeric precision.

    Spark's JSON functions round-trip numbers through a double. In the rare document where that could lose
    precision, all numbers are temporarily quoted as strings and prefixed with the document's hash.
    """
    quoted = f"""regexp_replace({json_text}, {_NEXT_NUMBER_PATTERN}, concat('$1"', mark, '$2"'))"""
    restored = f"""transform({extract(quoted)}, part -> regexp_replace(part, concat('"', mark, '([^"]*+)"'), '$1'))"""
    return f"if({json_text} RLIKE {_LOSSY_NUMBER_PATTERN}, {let('mark', f'md5({json_text})', restored)}, {extract(json_text)})"


def has_type(value: str, *variant_types: str) -> str:
    """Check whether the value has one of ``variant_types``: VOID (JSON null), BOOLEAN, BIGINT, DOUBLE or STRING."""
    return f"schema_of_variant({value}) IN ({quote_all(variant_types)})"


def type_name(value: str) -> str:
    """Return the JSON type of a value: null, boolean, number, string, array or object."""
    base_type = (
        f"substring_index(substring_index(schema_of_variant({value}), '<', 1), '(', 1)"
    )
    return f"{constant(_JSON_TYPES, 'map<string,string>')}[{base_type}]"


def is_number(value: str) -> str:
    return f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"


def is_missing(value: str) -> str:
    """Check whether the field is absent or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def _cast_with_fallback(
    value: str, expected_type: str, sql_type: str, fallback: str
) -> str:
    """Cast a value of ``expected_type`` to ``sql_type``, or evaluate ``fallback`` with the value bound to ``odd``."""
    return f"if({has_type(value, expected_type)}, try_cast({value} AS {sql_type}), {let('odd', value, fallback)})"


def string(value: str) -> str:
    """Read a JSON string, or null for any other type. Only JSON strings can be cast to binary."""
    return f"string(try_cast({value} AS binary))"


def text(value: str) -> str:
    """Read a JSON string unchanged, or convert an integral number to a string."""
    from_double = "if(try_cast(odd AS double) % 1 = 0, string(try_cast(odd AS decimal(38, 0))), NULL)"
    from_decimal = f"if({is_number('odd')}, nullif(regexp_extract(try_cast(odd AS string), {_INTEGER_PATTERN}), ''), NULL)"
    return _cast_with_fallback(
        value,
        "STRING",
        "string",
        f"if({has_type('odd', 'DOUBLE')}, {from_double}, {from_decimal})",
    )


def whole(value: str, sql_type: str = "bigint") -> str:
    """Coerce an integral number (5, 5.0), numeric string or boolean to ``sql_type``; null if it doesn't fit."""
    # Check the range explicitly, since a cast would clamp the double 2^63 to the maximum bigint.
    is_valid_integer = (
        f"try_cast(odd AS double) % 1 = 0 AND abs(try_cast(odd AS double)) < {2**63}D"
    )
    checked_cast = f"if({is_valid_integer}, try_cast(odd AS {sql_type}), NULL)"
    from_digits = f"try_cast(regexp_extract(try_cast(odd AS string), {_INTEGER_PATTERN}) AS {sql_type})"
    return _cast_with_fallback(
        value,
        "BIGINT",
        sql_type,
        f"if({has_type('odd', 'DOUBLE', 'BOOLEAN')}, {checked_cast}, {from_digits})",
    )


def number(value: str) -> str:
    """Coerce a number, decimal string or boolean to a double."""
    return f"if({string(value)} NOT RLIKE {_DECIMAL_PATTERN}, NULL, try_cast({value} AS double))"


def read_field(record: str, field: Field) -> str:
    """Read a field's typed value from a row image struct; null if it is absent, null or can't be coerced."""
    value = f"{record}.{identifier(field.name)}"
    if field.kind == "int":
        return whole(value, "int")
    return number(value) if field.kind == "number" else text(value)
