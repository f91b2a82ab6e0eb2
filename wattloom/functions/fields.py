"""Cast the fields of a JSON body to their declared types.

Devices send numbers as strings, decimals in integer fields and timestamps in two formats, none of
which a typed `from_json` accepts. Every field is therefore read as a string and cast here. A body
has dozens of fields, so the casts are built as SQL and passed to Spark as a single expression.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DataType, StructType, VariantType

from wattloom.functions.json_text import (
    items_sql,
    parse_framed_sql,
    extract_single_object,
)
from wattloom.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, make_struct

_NUMBER_PATTERN = r"r'\A[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z'"
_PLAIN_DECIMAL_PATTERN = r"r'\A[+-]?\d+(\.\d+)?\z'"
_INTEGER_PATTERN = r"r'\A-?\d+\z'"
_REFORMATTED_NUMBER_PATTERN = r"""r',(0|-?\d+\.\d+(E-?\d+)?|"-?Infinity"),'"""
_ISO_TIMESTAMP_PATTERN = (
    r"r'\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z'"
)
_MISSING_SECONDS_PATTERN = r"r'(T\d\d:\d\d)(?!:)'"
_VALID_EPOCH_MS_RANGE = "-62135596800000 AND 253402300799999"


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema for parsing a body: the same nesting, with every leaf field as a string."""
    return _replace_leaf_types(schema, STRING)


def extract_raw_fields(parsed_col: str, body_col: str, schema: StructType) -> Column:
    """Return the fields of a parsed body as strings, or null if it was not exactly one object.

    The parser reformats numbers: 1.50 as 1.5, -0 as 0, 2.99999999999999999 as 3.0. That would
    corrupt string and integer fields, so the rare body with such a number in one of those fields
    is reparsed with their numeric values quoted.
    """
    raw_fields = extract_single_object(parsed_col)
    string_paths = _string_field_paths(schema)
    integer_paths = [
        path for path, dtype in _iter_leaf_fields(schema) if dtype in (INT, BIGINT)
    ]
    paths = string_paths + integer_paths
    if not paths:
        return raw_fields

    def build_concat_sql(field_paths: list[str]) -> str:
        fields = "".join(
            f"get({items_sql(parsed_col)}, 0).{path}, " for path in field_paths
        )
        return f"concat_ws(',', '', {fields}'')"

    needs_reparse = F.expr(
        f"{build_concat_sql(string_paths)} RLIKE {_REFORMATTED_NUMBER_PATTERN} OR contains({build_concat_sql(integer_paths)}, '.')"
    )
    name_pattern = "|".join(path.split(".")[-1].strip("`") for path in paths)
    quoted_sql = rf"""regexp_replace({body_col}, r'("(?:{name_pattern})"\s*:\s*)(-?\d[\d.eE+-]*)', '$1"$2"')"""
    reparsed = F.expr(
        f"get({items_sql(parse_framed_sql(quoted_sql, to_string_schema(schema)))}, 0)"
    )
    return when(needs_reparse & raw_fields.isNotNull(), reparsed).otherwise(raw_fields)


def cast_to_schema(raw_col: str, schema: StructType) -> Column:
    """Cast the struct column `raw_col` to `schema`, with null for values that cannot be cast.

    Missing numbers default to 0. Missing strings, timestamps and structs stay null.
    """
    return F.expr(_build_cast_sql(raw_col, schema))


def has_cast_failure(raw_col: str, typed_col: str, schema: StructType) -> Column:
    """Check whether any non-null raw field became null when cast."""
    failure_conditions = [
        f"({typed_col}.{path} IS NULL AND {raw_col}.{path} IS NOT NULL)"
        for path, dtype in _iter_leaf_fields(schema)
        if dtype != STRING
    ]
    return F.expr(" OR ".join(failure_conditions) or "false")


def has_nested_string_field(raw_col: str, body_col: str, schema: StructType) -> Column:
    """Check whether any string field holds a JSON object or array.

    Once read as strings, these are indistinguishable from strings containing JSON. The rare body
    with a bracket in a string field is therefore reparsed as variants, which keep their JSON type.
    """
    paths = _string_field_paths(schema)
    if not paths:
        return lit(False)
    return F.expr(f"""
        concat_ws('', {", ".join(f"{raw_col}.{path}" for path in paths)}) RLIKE r'[\\[{{]'
        AND exists(
            {items_sql(parse_framed_sql(body_col, _replace_leaf_types(schema, VariantType())))},
            item -> exists(
                array({", ".join(f"item.{path}" for path in paths)}),
                field -> schema_of_variant(field) RLIKE '^(OBJECT|ARRAY)'
            )
        )
    """)


def _build_cast_sql(expr: str, dtype: DataType) -> str:
    """Build SQL casts guarded by regexes, as Spark's casts also accept "87d", " 87" or "2024"."""
    if isinstance(dtype, StructType):
        struct_args = [
            f"'{f.name}', {_build_cast_sql(f'{expr}.`{f.name}`', f.dataType)}"
            for f in dtype
        ]
        return f"IF({expr} IS NULL, NULL, named_struct({', '.join(struct_args)}))"
    if dtype == STRING:
        return expr
    if dtype == TIMESTAMP:
        with_seconds = f"regexp_replace({expr}, {_MISSING_SECONDS_PATTERN}, '$1:00')"
        return f"""timestamp_millis(CASE
            WHEN {expr} RLIKE {_INTEGER_PATTERN}
                AND try_cast({expr} AS BIGINT) BETWEEN {_VALID_EPOCH_MS_RANGE}
            THEN try_cast({expr} AS BIGINT)
            WHEN {expr} RLIKE {_ISO_TIMESTAMP_PATTERN} THEN unix_millis(try_cast({with_seconds} AS TIMESTAMP))
        END)"""
    if dtype == DOUBLE:
        return f"""CASE
            WHEN {expr} IS NULL THEN 0
            WHEN {expr} RLIKE {_NUMBER_PATTERN} OR {expr} = 'NaN' THEN try_cast({expr} AS DOUBLE)
        END"""
    # Truncate the fractional part in the string, since parsing it as a number could round it up.
    return f"""CASE
        WHEN {expr} IS NULL THEN 0
        WHEN {expr} RLIKE {_PLAIN_DECIMAL_PATTERN}
        THEN try_cast(substring_index({expr}, '.', 1) AS {dtype.simpleString()})
        WHEN NOT {expr} RLIKE {_NUMBER_PATTERN} OR abs(try_cast({expr} AS DOUBLE)) > 1e19 THEN NULL
        WHEN abs(try_cast({expr} AS DOUBLE)) < 1 THEN 0
        ELSE try_cast(try_cast({expr} AS DECIMAL(38, 19)) AS {dtype.simpleString()})
    END"""


def _replace_leaf_types(dtype: DataType, leaf_type: DataType) -> DataType:
    if not isinstance(dtype, StructType):
        return leaf_type
    return make_struct(
        **{
            field.name: _replace_leaf_types(field.dataType, leaf_type)
            for field in dtype
        }
    )


def _string_field_paths(schema: StructType) -> list[str]:
    return [path for path, dtype in _iter_leaf_fields(schema) if dtype == STRING]


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{path}.")
        else:
            yield path, field.dataType
