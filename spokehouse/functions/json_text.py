"""Column expressions for parsing and validating JSON stored in string columns."""

from __future__ import annotations

from functools import reduce
from operator import getitem

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

from spokehouse.functions.values import let, parse_rounded_long
from spokehouse.schemas import BOOL, STRING, build_struct

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL_FIELD = "end of spokehouse probe"
CORRUPT_RECORD_FIELD = "fault in spokehouse probe"
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object. Never returns null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array with a trailing sentinel, and is valid only if that array parses to
    exactly one object plus the sentinel. The schema selects none of the object's fields, so its
    content is skipped rather than materialised.
    """
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{END_SENTINEL_FIELD}":true}}]')
    )
    elements = F.from_json(
        wrapped_json,
        f"array<struct<`{END_SENTINEL_FIELD}`:boolean>>",
        STRICT_JSON_OPTIONS,
    )
    expected = [
        F.struct(F.lit(value).cast(BOOL).alias(END_SENTINEL_FIELD))
        for value in (None, True)
    ]
    return elements.eqNullSafe(F.array(*expected))


def parse_json_struct(text: Column, schema: DataType) -> Column:
    """Parse the fields of ``text`` declared in ``schema``; missing fields are null."""
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def parse_json_field(
    text: Column, path: tuple[str, ...], data_type: DataType
) -> Column:
    """Parse the field of ``text`` at ``path`` as ``data_type``."""
    return reduce(
        getitem, path, parse_json_struct(text, _build_nested_schema(path, data_type))
    )


def _build_nested_schema(path: tuple[str, ...], leaf_type: DataType) -> DataType:
    return reduce(
        lambda inner, name: build_struct(**{name: inner}), reversed(path), leaf_type
    )


def parse_json_array(
    text: Column, field: str | tuple[str, ...], element_type: DataType
) -> Column:
    """Parse the array at ``data.<field>`` into a struct of ``valid``, ``elements`` and ``mended``.

    ``valid`` is whether ``text`` is a valid JSON object. A document that conforms to
    ``element_type`` is validated and parsed in one pass. Any other valid document falls back to
    lenient per-element parsing and sets ``mended``: non-object elements get null fields, numbers
    may be quoted or in any notation, and values that cannot be cast become null. ``elements`` is
    null unless the document is valid and contains the array.
    """
    if isinstance(element_type, VariantType):
        _allow_duplicate_keys()
    path = ("data", field) if isinstance(field, str) else ("data", *field)
    document_schema = build_struct(
        build_struct(**{END_SENTINEL_FIELD: BOOL}),
        _build_nested_schema(path, ArrayType(element_type)),
    )
    wrapper_schema = build_struct(
        documents=ArrayType(document_schema), **{CORRUPT_RECORD_FIELD: STRING}
    )
    wrapped_json = F.concat(
        F.lit('{"documents":['), text, F.lit(f',{{"{END_SENTINEL_FIELD}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped_json,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD},
    )

    def build_result(
        is_valid: Column, elements: Column, used_fallback: Column
    ) -> Column:
        return F.struct(
            is_valid.alias("valid"),
            elements.alias("elements"),
            used_fallback.alias("mended"),
        )

    def parse_fallback(is_valid: Column) -> Column:
        raw_elements = F.when(is_valid, parse_json_field(text, path, ArrayType(STRING)))
        elements = F.transform(
            raw_elements, lambda element: parse_json_lenient(element, element_type)
        )
        return build_result(is_valid, elements, is_valid)

    def resolve_result(wrapper: Column) -> Column:
        document = F.get(wrapper["documents"], 0)
        sentinels = wrapper["documents"][END_SENTINEL_FIELD]
        is_single_object = (
            sentinels.eqNullSafe(F.array(F.lit(None), F.lit(True)))
            & document.isNotNull()
        )
        strict_result = build_result(
            F.lit(True), reduce(getitem, path, document), F.lit(False)
        )
        conforms_to_schema = is_single_object & wrapper[CORRUPT_RECORD_FIELD].isNull()
        return F.when(conforms_to_schema, strict_result).otherwise(
            let(is_json_object(text), parse_fallback)
        )

    return let(parsed, resolve_result)


def parse_json_lenient(text: Column, schema: DataType) -> Column:
    """Parse ``text`` as ``schema``, allowing numbers quoted or in any notation; null on failure."""
    if isinstance(schema, VariantType):
        return parse_variant(text)
    if isinstance(schema, (StructType, ArrayType)):
        text = parse_json_struct(text, _replace_numeric_types_with_string(schema))
    return let(text, lambda value: _cast_to_type(value, schema))


def cast_variant(variant: Column, schema: StructType) -> Column:
    """Cast a variant to ``schema`` as leniently as ``parse_json_lenient``, without reparsing."""
    relaxed_struct = variant.try_cast(_replace_numeric_types_with_string(schema))
    return let(relaxed_struct, lambda struct: _cast_to_type(struct, schema))


def find_failed_cast_fields(
    variant: Column, converted: Column, schema: StructType
) -> Column:
    """Return dotted paths of schema fields that are set in ``variant`` but null in ``converted``."""

    def find_failures(
        source: Column, target: Column, data_type: DataType, path: str
    ) -> Column:
        nested_failures = F.array().cast(ArrayType(STRING))
        if isinstance(data_type, StructType):
            nested_failures = find_struct_failures(
                source, target, data_type, f"{path}."
            )
        elif isinstance(data_type, ArrayType):
            arrays = get_variant_array(source), target
            nested_failures = F.flatten(
                F.zip_with(
                    *arrays,
                    lambda a, b: find_failures(a, b, data_type.elementType, path),
                )
            )
        has_value = source.isNotNull() & ~F.is_variant_null(source)
        return (
            F.when(target.isNotNull(), nested_failures)
            .when(has_value, F.lit([path]))
            .otherwise(F.array())
        )

    def find_struct_failures(
        source: Column, target: Column, struct_type: StructType, prefix: str
    ) -> Column:
        source_values = [
            F.try_variant_get(source, f"$['{field.name}']", "variant")
            for field in struct_type
        ]
        return F.concat(
            *(
                find_failures(value, target[f.name], f.dataType, prefix + f.name)
                for value, f in zip(source_values, struct_type)
            )
        )

    return F.array_distinct(find_struct_failures(variant, converted, schema, ""))


def matches_schema(text: Column, schema: StructType) -> Column:
    """Check whether every declared field of a valid JSON object has exactly its declared type."""
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    parsed = F.from_json(
        text, build_struct(schema, **{CORRUPT_RECORD_FIELD: STRING}), options
    )
    return let(parsed, lambda record: record[CORRUPT_RECORD_FIELD].isNull())


def _replace_numeric_types_with_string(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _replace_numeric_types_with_string(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_numeric_types_with_string(data_type.elementType))
    return STRING if isinstance(data_type, (LongType, DoubleType)) else data_type


def _cast_to_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        # Access fields by position, since their names may differ only by case.
        relaxed_schema = _replace_numeric_types_with_string(data_type)
        positional_struct = value.cast(
            build_struct(**{f"_{i}": f.dataType for i, f in enumerate(relaxed_schema)})
        )
        cast_fields = [
            _cast_to_type(positional_struct[f"_{i}"], f.dataType)
            for i, f in enumerate(data_type)
        ]
        return F.when(value.isNotNull(), F.struct(*cast_fields).cast(data_type))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_to_type(element, data_type.elementType)
        )
    return (
        parse_rounded_long(value)
        if isinstance(data_type, LongType)
        else value.try_cast(data_type)
    )


def _allow_duplicate_keys() -> None:
    """Allow duplicate variant keys in the active session; Spark rejects them by default."""
    SparkSession.active().conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")


def parse_variant(text: Column) -> Column:
    """Parse any JSON value as a variant, or null if invalid. Duplicate keys keep the last value."""
    _allow_duplicate_keys()
    return F.try_parse_json(text)


def parse_variant_object(text: Column) -> Column:
    """Parse a JSON object as a variant, or return null if ``text`` is not a valid object."""
    return F.when(is_json_object(text), parse_variant(text))


def get_variant_map(variant: Column, path: str = "$") -> Column:
    """Extract the object at ``path`` as a map of variants, or null if it is not an object."""
    return F.try_variant_get(variant, path, "map<string,variant>")


def get_variant_array(variant: Column, path: Column | str = "$") -> Column:
    """Extract the array at ``path`` as an array of variants, or null if it is not an array."""
    return F.try_variant_get(variant, path, "array<variant>")


def get_json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, list, object or null."""
    types_by_prefix = {
        "STR": "string",
        "BOO": "boolean",
        "ARR": "list",
        "OBJ": "object",
        "VOI": "null",
    }
    type_map = F.create_map(
        *(F.lit(text) for pair in types_by_prefix.items() for text in pair)
    )
    type_name = F.coalesce(F.schema_of_variant(variant), F.lit("VOID"))
    return F.coalesce(
        F.try_element_at(type_map, F.substring(type_name, 1, 3)), F.lit("number")
    )


def split_non_blank_lines(text: Column) -> Column:
    """Split newline-delimited JSON into lines, dropping blank ones."""
    return F.filter(F.split(text, r"\r?\n"), lambda line: line.rlike(r"\S"))
