"""Schema inference and flattening for records whose fields are not known in advance."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from spokehouse.functions import json_text
from spokehouse.schemas import DOUBLE, STRING
from spokehouse.sources.scratch import materialize

# Matches a quoted field name or the start of an object type in a variant schema string.
QUOTED_NAME_OR_OBJECT_PATTERN = re.compile(r"(`[^`]*`)|OBJECT<")


def parse_variant_schema(variant_schema: str) -> DataType:
    """Convert the output of ``schema_of_variant_agg`` to a Spark type for parsing the records.

    Fields that were always null or had mixed types are read as strings.
    """
    ddl = QUOTED_NAME_OR_OBJECT_PATTERN.sub(
        lambda match: match.group(1) or "STRUCT<", variant_schema
    )
    return _to_parseable_type(DataType.fromDDL(ddl), in_list=False)


def _to_parseable_type(data_type: DataType, in_list: bool) -> DataType:
    if isinstance(data_type, StructType):
        # Structs inside arrays are stored unflattened, and Parquet requires them to be non-empty
        # with case-insensitively unique field names.
        if in_list and not 0 < len(data_type) == len(
            {name.lower() for name in data_type.names}
        ):
            return STRING
        return StructType(
            [
                StructField(f.name, _to_parseable_type(f.dataType, in_list))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parseable_type(data_type.elementType, in_list=True))
    if isinstance(data_type, DecimalType):
        # Fractional numbers (including 3.0) and integers that overflow a long are inferred as decimals.
        return (
            DOUBLE
            if data_type.scale > 0 or data_type.precision < 19
            else DecimalType(38, 0)
        )
    return STRING if isinstance(data_type, (NullType, VariantType)) else data_type


def extend(declared: StructType, inferred: DataType) -> StructType:
    """Merge fields present only in ``inferred`` into ``declared``, recursing into nested structs."""
    extra_fields = (
        {field.name: field.dataType for field in inferred}
        if isinstance(inferred, StructType)
        else {}
    )
    fields = []
    for field in declared:
        inferred_type = extra_fields.pop(field.name, None)
        is_struct = isinstance(field.dataType, StructType)
        fields.append(
            StructField(field.name, extend(field.dataType, inferred_type))
            if is_struct
            else field
        )
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in extra_fields.items()]
    )


def flatten(
    df: DataFrame,
    column: str,
    keep: Sequence[str] = (),
    separator: str = ".",
    skip_levels: int = 0,
) -> DataFrame:
    """Flatten the struct ``column`` into one column per leaf, followed by the columns in ``keep``.

    Nested names are joined with ``separator`` after dropping the first ``skip_levels`` levels, and
    arrays are left intact. JSON keys are case-sensitive (``Type`` vs ``type``) but Spark names are
    not, so fields are selected by position and colliding names get a numeric suffix.
    """
    schema = df.schema[column].dataType
    used_names = {name.lower() for name in keep}
    leaf_columns = [
        F.col(".".join([column, *positional_path])).alias(
            _make_unique_name(separator.join(name_path[skip_levels:]), used_names)
        )
        for name_path, positional_path in _iter_leaf_fields(schema)
    ]
    return df.withColumn(
        column, F.col(column).cast(_rename_fields_by_position(schema))
    ).select(*leaf_columns, *keep)


def _iter_leaf_fields(schema: StructType) -> Iterator[tuple[list[str], list[str]]]:
    for index, field in enumerate(schema):
        child_paths = (
            _iter_leaf_fields(field.dataType)
            if isinstance(field.dataType, StructType)
            else [([], [])]
        )
        for name_path, positional_path in child_paths:
            yield [field.name, *name_path], [f"_{index}", *positional_path]


def _rename_fields_by_position(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(f"_{i}", _rename_fields_by_position(f.dataType))
            for i, f in enumerate(data_type)
        ]
    )


def _make_unique_name(name: str, used_names: set[str]) -> str:
    candidates = (
        name if suffix == 1 and name else f"{name}_{suffix}" for suffix in count(1)
    )
    unique_name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(unique_name.lower())
    return unique_name


def explode_leaf_fields(df: DataFrame, column: str) -> DataFrame:
    """Explode the variant objects in ``column`` into one row per leaf field, at any depth.

    Other columns are preserved. ``field`` is the dotted path and ``kind`` is the JSON type; an
    array is a leaf whose ``number_value`` is its length. Each pass expands one nesting level and
    reads only the objects found by the previous pass, so documents are parsed once.
    """
    key_columns = [name for name in df.columns if name != column]
    objects = df.select(
        *key_columns, F.lit("").alias("prefix"), F.col(column).alias("value")
    )
    levels = []
    while not levels or not objects.isEmpty():
        fields_df = objects.select(
            *key_columns,
            "prefix",
            F.explode(json_text.get_variant_map(F.col("value"))).alias("name", "value"),
        )
        level_df = materialize(_describe_fields(fields_df, key_columns), "members")
        levels.append(level_df.filter(F.col("kind") != "object").drop("value"))
        objects = level_df.filter(F.col("kind") == "object").select(
            *key_columns, F.concat("field", F.lit(".")).alias("prefix"), "value"
        )
    return reduce(DataFrame.unionByName, levels)


def _describe_fields(fields_df: DataFrame, key_columns: list[str]) -> DataFrame:
    json_type, value = F.col("kind"), F.col("value")
    number_value = F.when(json_type == "number", value.cast("double")).when(
        json_type == "list", F.size(json_text.get_variant_array(value)).cast("double")
    )
    return fields_df.withColumn("kind", json_text.get_json_type(value)).select(
        *key_columns,
        F.concat("prefix", "name").alias("field"),
        json_type,
        F.when(json_type.isin("string", "boolean"), value.cast("string")).alias(
            "text_value"
        ),
        number_value.alias("number_value"),
        F.when(json_type == "object", value).alias("value"),
    )
