"""Flatten the daily static feeds into tables, discovering feeds and schemas from the data."""

from __future__ import annotations

import json
from functools import reduce
from posixpath import basename
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spokehouse.feeds import DAILY_RECORD_LIST_FIELDS
from spokehouse.functions import json_text
from spokehouse.functions.clock import DAY_PARTITION_KEYS
from spokehouse.functions.values import named
from spokehouse.operators import flatten, snapshots, widening
from spokehouse.schemas import STRING, LONG, build_struct
from spokehouse.sources import filesystem
from spokehouse.sources.quarantine import quarantine_rows
from spokehouse.sources.tables import Table, create_empty_df

LINEAGE_COLUMNS = ("poll_id", "fetched_at", *DAY_PARTITION_KEYS)
COLUMN_CATALOG_SCHEMA = build_struct(
    feed=STRING, column_name=STRING, data_type=STRING, row_count=LONG, filled_rows=LONG
)


def infer_feed_schemas(documents_df: DataFrame) -> dict[str, StructType]:
    """Infer the schema of each feed's ``data`` object in a single pass over all documents."""
    data = F.try_variant_get(
        json_text.parse_variant_object(F.col("payload")), "$.data", "variant"
    )
    objects_df = documents_df.select("feed", data.alias("data")).withColumn(
        "data",
        F.when(json_text.get_variant_map(F.col("data")).isNotNull(), F.col("data")),
    )
    schemas_df = objects_df.groupBy("feed").agg(F.schema_of_variant_agg("data"))
    feed_schemas = {
        feed: flatten.parse_variant_schema(ddl) for feed, ddl in schemas_df.collect()
    }
    return {
        feed: schema
        for feed, schema in feed_schemas.items()
        if isinstance(schema, StructType)
    }


def find_record_list_field(feed: str, schema: StructType) -> str | None:
    """Return the field of ``data`` to explode into rows, or None for one row per document.

    Known feeds use the field named in the feed specification. Unknown feeds use the first array of
    structs in name order, or an array of any type if it is the only field in ``data``.
    """
    if feed in DAILY_RECORD_LIST_FIELDS:
        return DAILY_RECORD_LIST_FIELDS[feed]
    arrays = [field for field in schema if isinstance(field.dataType, ArrayType)]
    struct_arrays = [
        field for field in arrays if isinstance(field.dataType.elementType, StructType)
    ]
    return min(
        (field.name for field in (arrays if len(schema) == 1 else struct_arrays)),
        default=None,
    )


def flatten_feed(
    documents_df: DataFrame, schema: StructType, list_field: str | None
) -> DataFrame:
    """Flatten one feed's valid documents, exploding only ``list_field``.

    With a ``list_field``, returns one row per array element and includes the other fields of
    ``data`` as ``data.<name>``. Otherwise returns one row per document.
    """
    remaining_schema = StructType(
        [field for field in schema if field.name != list_field]
    )
    documents_df = documents_df.withColumn(
        "data",
        json_text.parse_json_field(F.col("payload"), ("data",), remaining_schema),
    )
    if list_field is None:
        return flatten.flatten(
            documents_df.filter(F.col("data").isNotNull()), "data", keep=LINEAGE_COLUMNS
        )
    field_type = schema[list_field].dataType if list_field in schema.names else None
    element_type = (
        field_type.elementType if isinstance(field_type, ArrayType) else STRING
    )
    records_df = snapshots.explode_records(documents_df, list_field, element_type)
    record_struct = (
        F.col("record")
        if isinstance(element_type, StructType)
        else F.struct(F.col("record").alias(list_field))
    )
    row_struct = F.struct(record_struct.alias("own"), F.struct("data").alias("others"))
    return flatten.flatten(
        records_df.withColumn("record", row_struct),
        "record",
        keep=("list_index", *LINEAGE_COLUMNS),
        skip_levels=1,
    )


def build_feed_tables(documents_df: DataFrame, base_path: str) -> dict[str, Table]:
    """Write one table per feed under ``base_path``, overwriting the days in ``documents_df``.

    A table's grain is fixed by its first run. Schema evolution only adds columns and widens types;
    when the schema changes, existing partitions are rewritten so that all files share one schema.
    Unparseable documents are quarantined in ``invalid``.
    """
    spark = documents_df.sparkSession
    invalid_df = documents_df.filter(
        json_text.parse_variant_object(F.col("payload")).isNull()
    )
    quarantine_rows(invalid_df, f"{base_path}/invalid", "daily documents are invalid")
    tables = {}
    for feed, schema in sorted(infer_feed_schemas(documents_df).items()):
        path = f"{base_path}/feed={quote(feed, safe='')}"
        list_field = _get_or_save_record_list_field(
            spark, f"{path}/_rows", find_record_list_field(feed, schema)
        )
        tables[feed] = _write_feed_table(
            path,
            flatten_feed(
                snapshots.filter_valid_by_feed(documents_df, feed), schema, list_field
            ),
        )
    return tables


def _get_or_save_record_list_field(
    spark: SparkSession, marker_dir: str, list_field: str | None
) -> str | None:
    """Return the field saved in ``marker_dir`` by an earlier run, or save and return ``list_field``."""
    for marker in filesystem.matching(spark, f"{marker_dir}/*"):
        return json.loads(unquote(basename(marker)))
    filesystem.mark(spark, f"{marker_dir}/{quote(json.dumps(list_field), safe='')}")
    return list_field


def _write_feed_table(path: str, df: DataFrame) -> Table:
    spark = df.sparkSession
    partitions = filesystem.matching(spark, f"{path}/year=*/month=*/day=*")
    file_schema = (
        spark.read.parquet(partitions[0]).schema if partitions else StructType()
    )
    old_table = Table(
        spark,
        path,
        build_struct(file_schema, **dict.fromkeys(DAY_PARTITION_KEYS, STRING)),
        DAY_PARTITION_KEYS,
    )
    table = Table(
        spark,
        path,
        widening.widened(old_table.schema, df.schema) if partitions else df.schema,
        DAY_PARTITION_KEYS,
    )
    df = widening.conformed(df, table.schema)
    if partitions and table.schema.simpleString() != old_table.schema.simpleString():
        retained_df = old_table.read().join(
            df.select(*DAY_PARTITION_KEYS).distinct(),
            list(DAY_PARTITION_KEYS),
            "left_anti",
        )
        table.replace(df.union(widening.conformed(retained_df, table.schema)))
    else:
        table.replace_partitions(df)
    return table


def build_column_catalog(spark: SparkSession, tables: dict[str, Table]) -> DataFrame:
    """Return one row per column of each feed table, with its type, row count and non-null count."""

    def profile_columns(feed: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(feed),
                F.lit(field.name),
                F.lit(field.dataType.simpleString()),
                F.count("*"),
                F.count(named(field.name)),
            ).cast(COLUMN_CATALOG_SCHEMA)
            for field in tables[feed].schema
        ]
        return (
            tables[feed]
            .read()
            .agg(F.array(*column_stats).alias("all"))
            .select(F.inline("all"))
        )

    return reduce(
        DataFrame.unionByName,
        map(profile_columns, tables),
        create_empty_df(spark, COLUMN_CATALOG_SCHEMA),
    )
