"""Parse discovery documents, which list the feeds that a system publishes and their URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spokehouse.feeds import DYNAMIC_FEEDS
from spokehouse.functions import json_text
from spokehouse.functions.clock import (
    DAY_PARTITION_KEYS,
    HOUR_PARTITION_KEYS,
    format_compact_timestamp,
    derive_partition_columns,
)
from spokehouse.functions.values import url_path
from spokehouse.schemas import FEED_LINK

FEED_LIST_SCHEMA = ArrayType(FEED_LINK)


def is_dynamic(feed: Column) -> Column:
    """Return whether ``feed`` is polled every minute. A null feed name returns false."""
    return F.coalesce(feed.isin(*DYNAMIC_FEEDS), F.lit(False))


def _parse_feed_list(language: str) -> Column:
    return json_text.parse_json_array(F.col("payload"), (language, "feeds"), FEED_LINK)[
        "elements"
    ]


def explode_feed_list(polls: DataFrame, language: str = "en") -> DataFrame:
    """Explode each document's feed list for ``language`` into one row per entry, with its index.

    An entry that is not a JSON object keeps its index and has a null name and URL.
    """
    entries = polls.select(
        "poll_id",
        "fetched_at",
        F.posexplode(_parse_feed_list(language)).alias("list_index", "link"),
    )
    return entries.select(
        "poll_id",
        "fetched_at",
        "list_index",
        F.col("link.name").alias("feed"),
        "link.url",
    )


def find_unparseable_documents(polls: DataFrame, language: str = "en") -> DataFrame:
    """Return the documents that have no parseable feed list for ``language``, with the reason."""
    is_valid_json = json_text.is_json_object(F.col("payload"))
    reason = F.when(is_valid_json, "no_feed_list").otherwise("invalid")
    return polls.filter(_parse_feed_list(language).isNull()).withColumn(
        "reason", reason
    )


def _build_manifest(
    feeds: DataFrame, prefix: str, partition_keys: tuple[str, ...]
) -> DataFrame:
    partition_values = derive_partition_columns("fetched_at")
    partition_path = F.concat_ws(
        "/",
        *(F.concat(F.lit(f"{key}="), partition_values[key]) for key in partition_keys),
    )
    stem = F.format_string(
        f"{prefix}/%1$s/%2$s/%1$s_%3$s",
        "feed",
        partition_path,
        format_compact_timestamp("fetched_at"),
    )
    return feeds.select(
        "poll_id",
        "list_index",
        "feed",
        url_path("url").alias("endpoint"),
        F.when(F.col("feed").isNotNull(), stem).alias("object_stem"),
    ).withColumn(
        "object_name", F.concat("object_stem", F.lit("_"), F.uuid(), F.lit(".json"))
    )


def dynamic_manifest(feeds: DataFrame) -> DataFrame:
    """Return each dynamic feed's endpoint and a unique object name in its hourly partition."""
    return _build_manifest(
        feeds.filter(is_dynamic(F.col("feed"))), "dynamic", HOUR_PARTITION_KEYS
    )


def static_manifest(feeds: DataFrame) -> DataFrame:
    """Return each non-dynamic feed's endpoint and a unique object name in its daily partition."""
    return _build_manifest(
        feeds.filter(~is_dynamic(F.col("feed"))), "static", DAY_PARTITION_KEYS
    )


def build_feed_catalog(polls: DataFrame) -> DataFrame:
    """Return one row per language and feed, with listing counts and first and last seen times."""
    languages = json_text.get_variant_map(
        json_text.parse_variant_object(F.col("payload")), "$.data"
    )
    feed_lists = polls.select(
        "poll_id", "fetched_at", F.explode(languages).alias("language", "offer")
    )
    links = feed_lists.withColumn(
        "link",
        F.explode(
            F.try_variant_get("offer", "$.feeds", FEED_LIST_SCHEMA.simpleString())
        ),
    )
    return (
        links.filter(F.col("link.name").isNotNull())
        .groupBy("language", F.col("link.name").alias("feed"))
        .agg(
            F.when(is_dynamic(F.col("link.name")), "dynamic")
            .otherwise("static")
            .alias("cadence"),
            F.count_distinct("poll_id").alias("documents"),
            F.count_distinct("link.url").alias("urls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
