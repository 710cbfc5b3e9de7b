"""Strict JSON decoding, built from SQL fragments that compose into a single projection.

`from_json` coerces `4711` to a string and tolerates some syntax errors, so it cannot distinguish
valid records from malformed ones. Parsing into a VARIANT preserves each value's JSON type, which is
then validated against the declared column type. Values are never coerced. A duplicated declared
field is ambiguous and is treated as a type mismatch; undeclared fields may be duplicated.

Spark's parser rejects documents with a nesting depth over 1,000, a field name over 50,000 characters
or a string over 20 million. Such a line is treated as malformed, even if the offending field is unused.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from clickwake.functions.names import quoted

PARSED_COLUMN = "_json"
# Matches a string literal (with its trailing colon if it is a field name), or the text between literals.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++|".*'

type Fields = Mapping[str, Fields | None]


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a document parsed by `parse`. Its methods return SQL expressions."""

    path: str

    def __getitem__(self, name: str) -> JsonValue:
        if set(name) & set("\"'\\"):
            raise ValueError(
                f"the JSON field name {name!r} cannot be written in a path"
            )
        return JsonValue(f'{self.path}["{name}"]')

    def is_object(self) -> str:
        return f"{self._get('STRUCT<_any: VARIANT>')} IS NOT NULL"

    def is_set(self) -> str:
        """Return a predicate that is true if the value exists and is not JSON null."""
        return f"schema_of_variant({self._get('VARIANT')}) <> 'VOID'"

    def decoded(self, data_type: DataType) -> str:
        """Decode the value as `data_type`, yielding null on a type mismatch or an out-of-range value."""
        match data_type:
            case StringType():
                # Any value can be cast to STRING, but only a JSON string can be cast to BINARY.
                return f"CAST({self._get('BINARY')} AS STRING)"
            case IntegralType():
                type_check = "= 'BIGINT'"
            case BooleanType():
                type_check = "= 'BOOLEAN'"
            case DoubleType():
                type_check = "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
            case _:
                raise TypeError(
                    f"JSON has no values of type {data_type.simpleString()}"
                )
        return f"IF(schema_of_variant({self._get('VARIANT')}) {type_check}, {self._get(data_type.simpleString())}, NULL)"

    def decoded_row(self, schema: StructType) -> str:
        """Decode the object as a struct with the given schema."""
        return f"struct({', '.join(f'{self[f.name].decoded(f.dataType)} AS {quoted(f.name)}' for f in schema)})"

    def lost_in(self, decoded_struct: str, field_names: Iterable[str]) -> str:
        """Return a predicate that is true if any of the fields is set in the JSON but null in `decoded_struct`."""
        return " OR ".join(
            f"{decoded_struct}.{quoted(name)} IS NULL AND {self[name].is_set()}"
            for name in field_names
        )

    def _get(self, data_type: str) -> str:
        return f"try_variant_get({PARSED_COLUMN}, '{self.path}', '{data_type}')"


def _number_field_names(json_expr: str) -> str:
    """Make field names unique with an index prefix and truncate overlong numbers. Malformed JSON stays malformed."""
    return f"""array_join(transform(regexp_extract_all({json_expr}, r'{_TOKEN_PATTERN}', 0), (piece, number) -> CASE
        WHEN NOT startswith(piece, '"') THEN regexp_replace(piece, '([0-9]{{320}})[0-9]+', '$1')
        WHEN endswith(piece, ':') THEN concat('"', number, ':', substr(piece, 2))
        ELSE piece END), '')"""


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _select_declared_fields(variant_expr: str, fields: Fields | None) -> str:
    """Select the declared fields and strip their index prefixes. A duplicated field becomes an array."""
    if not fields:
        return variant_expr
    value_template = "CASE size(found) WHEN 0 THEN NULL WHEN 1 THEN {} ELSE to_variant_object(found) END"
    lookup_template = "map_values(map_filter(members, (name, _) -> substr(name, instr(name, ':') + 1) = '{}'))"
    field_exprs = (
        f"'{name}', {_let('found', lookup_template.format(name), value_template.format(_select_declared_fields('found[0]', nested_fields)))}"
        for name, nested_fields in fields.items()
    )
    object_expr = f"IF(members IS NULL, {variant_expr}, to_variant_object(named_struct({', '.join(field_exprs)})))"
    return _let(
        "members",
        f"try_variant_get({variant_expr}, '$', 'MAP<STRING, VARIANT>')",
        object_expr,
    )


def parse(df: DataFrame, json_col: str, fields: Fields) -> tuple[DataFrame, JsonValue]:
    """Parse `json_col` and return the resulting DataFrame and the document root.

    The root is null unless the text is exactly one JSON value. Spark's parser ignores trailing
    content, so the text is wrapped in an array with its own hash as the second element. The hash
    only ends up at that index if the text is a single complete value.

    The parser also rejects duplicate field names. The few lines that fail to parse are retried with
    index-prefixed names and pruned to `fields`, which maps each declared name to its nested fields.
    """
    checksum_expr = f"xxhash64({quoted(json_col)})"
    wrapped_expr = f"concat('[', {quoted(json_col)}, ',', {checksum_expr}, ']')"
    parsed_document, parsed_checksum = (
        f"try_variant_get(numbered, '$[{index}]', 'VARIANT')" for index in (0, 1)
    )
    pruned_expr = f"to_variant_object(array({_select_declared_fields(parsed_document, fields)}, {parsed_checksum}))"
    fallback_expr = _let(
        "numbered", f"try_parse_json({_number_field_names(wrapped_expr)})", pruned_expr
    )
    parsed_df = df.selectExpr(
        "*", f"coalesce(try_parse_json({wrapped_expr}), {fallback_expr}) AS _sealed"
    )
    verified_expr = f"IF(try_variant_get(_sealed, '$[1]', 'BIGINT') = {checksum_expr}, _sealed, NULL) AS {PARSED_COLUMN}"
    return parsed_df.selectExpr("* EXCEPT (_sealed)", verified_expr), JsonValue("$[0]")
