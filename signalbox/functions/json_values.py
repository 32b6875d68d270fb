"""Strictly typed access to JSON of any size, one nesting level at a time.

Spark's VARIANT has a size limit, above which valid JSON is treated as malformed. The standard
parser has no limit but strips string quotes, making ``"4"`` and ``4`` indistinguishable. This module
inserts a marker after each string's opening quote before parsing. A *value* is then a string whose
first character identifies its type: the marker followed by the decoded text for JSON strings, or
raw JSON for other types. JSON null maps to SQL null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from signalbox.functions.evaluation import with_value

_MARK = "'"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_array(text: Column) -> Column:
    """Parse exactly one JSON array into its values; return null for any other input."""
    marked_json = F.regexp_replace(text, _STRING_PATTERN, f'"{_MARK}$1')
    return _parse_strict_array(
        marked_json, "string", F.xxhash64(text).cast("string"), lambda x: x
    )


def parse_records(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON array of objects; return null if any record violates the schema."""
    sentinel = F.format_string('{"_seal":%d}', F.xxhash64(text))
    records = _parse_strict_array(
        text, f"struct<{fields_ddl}, _seal: bigint>", sentinel, F.to_json
    )
    valid_records = with_value(
        records, lambda parsed: F.when(F.forall(parsed, F.isnotnull), parsed)
    )
    return F.transform(valid_records, lambda record: record.dropFields("_seal"))


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return F.from_json(
        F.when(value.startswith("["), value), "array<string>", _STRICT_JSON_OPTIONS
    )


def object_entries(value: Column) -> Column:
    """Return an object's ``key``/``value`` entries with string markers intact; null for non-objects."""
    parsed_map = F.from_json(
        F.when(is_object(value), value), "map<string, string>", _STRICT_JSON_OPTIONS
    )
    return F.map_entries(parsed_map)


def extract_fields(
    value: Column, field_names: Sequence[str], array_fields: Sequence[str] = ()
) -> Column:
    """Extract a struct with the values of ``field_names`` and the elements of ``array_fields``."""
    field_types = dict.fromkeys(field_names, StringType()) | dict.fromkeys(
        array_fields, ArrayType(StringType())
    )
    marked_schema, output_schema = (
        StructType(
            [
                StructField(prefix + name, data_type)
                for name, data_type in field_types.items()
            ]
        )
        for prefix in (_MARK, "")
    )
    return F.from_json(
        F.when(is_object(value), value), marked_schema, _STRICT_JSON_OPTIONS
    ).cast(output_schema)


def as_text(value: Column) -> Column:
    """Return a JSON scalar as a plain string, or null for an array or object."""
    is_scalar = ~F.substring(value, 1, 1).isin("[", "{")
    return F.when(value.startswith(_MARK), F.substr(value, F.lit(2))).when(
        is_scalar, value
    )


def json_type(value: Column) -> Column:
    """Return the type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_MARK), "string")
        .when(is_object(value), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return value.startswith("{").eqNullSafe(True)


def is_integer(value: Column) -> Column:
    """Return whether the value is a number of any length with no fraction or exponent."""
    return value.rlike(r"\A-?[0-9]+\z")


def is_number(value: Column) -> Column:
    """Return whether the value is a JSON number."""
    return json_type(value) == "number"


def _parse_strict_array(
    text: Column,
    element_type: str,
    sentinel: Column,
    to_json: Callable[[Column], Column],
) -> Column:
    """Parse ``text`` as exactly one JSON array, rejecting trailing content.

    ``from_json`` ignores anything after the first value, so two concatenated files would parse as
    one. To detect this, the text is parsed as the first of two arrays. The second holds a
    ``sentinel`` with the text's checksum, which appears in the expected position only if the text
    was a single complete value.
    """
    wrapped_json = F.concat(
        F.lit('{"pair":['), text, F.lit(",["), sentinel, F.lit("]]}")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = (F.size(parsed.pair) == 2) & (
            to_json(F.get(F.get(parsed.pair, 1), 0)) == sentinel
        )
        return F.when(has_sentinel & parsed.misfit.isNull(), parsed.pair[0])

    schema = f"pair array<array<{element_type}>>, misfit string"
    return with_value(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )
