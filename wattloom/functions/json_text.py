"""Strict JSON parsing and serialisation.

By default `from_json` accepts single quotes, reports no error for empty input and ignores anything
after the first value. The input is therefore parsed as the first item of an array in a wrapper
object (the frame), `{"<sentinel>":[<text>,{"<sentinel>":"end"}]}`. It is exactly one object when
that array has two items and the second is the sentinel. The sentinel is random, so no input can
close the frame or spoof its end.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import expr, schema_of_variant, to_json, when
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from wattloom.schemas import STRING, make_struct

_READ_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unparsed'
)"""
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSxxx",
    "timeZone": "UTC",
}
_SENTINEL = f"m{secrets.token_hex(8)}"
_ENVELOPE_SCHEMA = make_struct(payload=VariantType())


def items_sql(parsed_col: str) -> str:
    """Build SQL for the items in a parsed frame: the input values, followed by the sentinel."""
    return f"{parsed_col}.{_SENTINEL}"


def parse_framed_sql(json_expr: str, schema: DataType) -> str:
    """Build SQL that parses the JSON in the SQL expression `json_expr` as a struct or a map."""
    if isinstance(schema, StructType):
        schema = StructType([*schema]).add(_SENTINEL, STRING)
    frame_schema = make_struct(
        **{_SENTINEL: ArrayType(schema)}, unparsed=STRING
    ).simpleString()
    framed_sql = (
        f"""concat('{{"{_SENTINEL}":[', {json_expr}, ',{{"{_SENTINEL}":"end"}}]}}')"""
    )
    return f"from_json({framed_sql}, '{frame_schema}', {_READ_OPTIONS})"


def parse_framed(json_expr: str, schema: DataType) -> Column:
    """Parse JSON text. Store the result in a column and pass its name to the functions below."""
    return expr(parse_framed_sql(json_expr, schema))


def extract_single_object(parsed_col: str) -> Column:
    """Return the parsed object, or null if the input was not exactly one JSON object.

    The parser continues after an error inside a field. The rare corrupt record is therefore
    reparsed for syntax only, to distinguish a schema mismatch from malformed JSON.
    """
    items = items_sql(parsed_col)
    corrupt_record = f"{parsed_col}.unparsed"
    return expr(f"""IF(
        size({items}) = 2 AND get({items}, 1)['{_SENTINEL}'] IS NOT NULL
        AND from_json({corrupt_record}, 'unparsed STRING', {_READ_OPTIONS}).unparsed IS NULL,
        get({items}, 0),
        NULL
    )""")


def has_struct_mismatch(parsed_col: str) -> Column:
    """Check whether a well-formed object has a non-object value where a struct is declared."""
    return expr(f"{parsed_col}.unparsed IS NOT NULL")


def parse_envelope(json_expr: str) -> Column:
    return parse_framed(json_expr, _ENVELOPE_SCHEMA)


def extract_envelope_payload(parsed_col: str) -> Column:
    """Return the payload of a parsed envelope, or null if it is not a JSON string."""
    payload = extract_single_object(parsed_col)["payload"]
    return when(schema_of_variant(payload) == "STRING", payload.cast("string"))


def serialise_body(body: Column | str) -> Column:
    """Serialise a typed body to JSON with wire-format names, explicit nulls and UTC timestamps."""
    return to_json(body, WRITE_OPTIONS)
