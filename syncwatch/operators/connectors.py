"""Parse connector listings, aggregate them by group, and compute connector dimension upserts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.documents import parse_json_object
from syncwatch.functions.rows import top_n_per_key, with_column_evaluated_once
from syncwatch.functions.times import from_micros, instant
from syncwatch.schemas import CONNECTOR_JSON, POLL_KEY

POLL_SALT_BUCKETS = 32

_LISTING_SCHEMA = "struct<data struct<items array<string>>>"


def connector_columns() -> dict[str, Column]:
    """Return expressions that flatten the `connector` struct, leaving its values unchanged."""
    paths = {
        "group_id": "group_id",
        "service": "service",
        "connector_name": "schema",
        "paused": "paused",
        "sync_frequency": "sync_frequency",
        "succeeded_at": "succeeded_at",
        "failed_at": "failed_at",
        "sync_state": "status.sync_state",
        "update_state": "status.update_state",
    }
    return {name: F.col(f"connector.{path}") for name, path in paths.items()}


def display_name() -> Column:
    """Return the connector's name for messages (even if empty), or its id if the name is null."""
    return F.coalesce("connector_name", "connector_id")


def get_latest_valid_poll_time(
    pages: DataFrame, since: datetime, until: datetime
) -> datetime | None:
    """Return the time of the latest poll in the range that has a valid listing page, or None."""
    pages_in_range = pages.filter(
        F.col("polled_at").between(instant(since), instant(until))
    )
    is_valid = (F.col("http_status") == 200) & parse_json_object(
        "body", _LISTING_SCHEMA
    ).isNotNull()
    (micros,) = (
        pages_in_range.filter(is_valid).agg(F.max(F.unix_micros("polled_at"))).first()
    )
    return None if micros is None else from_micros(micros)


def parse_connector_listings(
    pages: DataFrame, group_id: str | None = None, connector_id: str | None = None
) -> DataFrame:
    """Parse valid listing pages into one row per item, dropping items without an id.

    Duplicate listings of a connector are retained. `connector_json` holds the full item, including
    unknown fields. `group_id` and `connector_id` optionally filter the result.
    """
    items = parse_json_object("body", _LISTING_SCHEMA)["data"]["items"]
    listings = pages.filter(F.col("http_status") == 200).select(
        "page_id", "polled_at", F.posexplode(items).alias("item_pos", "connector_json")
    )
    listings = (
        with_column_evaluated_once(
            listings, "connector", F.from_json("connector_json", CONNECTOR_JSON)
        )
        .withColumns({"connector_id": F.col("connector.id"), **connector_columns()})
        .filter(F.col("connector_id") != "")
        .drop("connector")
    )
    if group_id is not None:
        listings = listings.filter(F.col("group_id") == group_id)
    if connector_id is not None:
        listings = listings.filter(F.col("connector_id") == connector_id)
    return listings


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the most recently landed listing for each poll and connector."""
    return top_n_per_key(listings, POLL_KEY, [F.desc("page_id"), F.desc("item_pos")])


def compute_group_sizes(pages: DataFrame, groups: DataFrame) -> DataFrame:
    """Count connectors, paused connectors and services per poll and known or referenced group."""
    sizes = (
        deduplicate_listings(parse_connector_listings(pages))
        .groupBy("polled_at", F.coalesce("group_id", F.lit("")).alias("group_id"))
        .agg(
            F.count("*").alias("connectors"),
            F.count_if("paused").alias("paused_connectors"),
            F.count_distinct("service").alias("services"),
        )
    )
    # Cross join groups with polls on a salt key, so that no single task processes every poll.
    salt = F.pmod(F.hash("polled_at"), F.lit(POLL_SALT_BUCKETS)).alias("lot")
    salted_groups = groups.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.lit(POLL_SALT_BUCKETS - 1)))
    )
    known_groups = (
        salted_groups.hint("merge")
        .join(pages.select("polled_at", salt).distinct(), "lot")
        .select("polled_at", "group_id", "group_name", F.lit(True).alias("known"))
    )
    return known_groups.join(sizes, ["polled_at", "group_id"], "full").fillna(
        {"known": False, "connectors": 0, "paused_connectors": 0, "services": 0}
    )


def compute_dimension_upserts(
    dimension: DataFrame, latest_snapshots: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the dimension rows to insert or update from each connector's latest snapshot.

    Snapshots that are not newer than the existing dimension row are ignored.
    """
    existing = dimension.select(
        "connector_id", "last_seen_at", F.lit("updated").alias("merge_action")
    )
    is_newer = F.col("last_seen_at").isNull() | (
        F.col("last_seen_at") < F.col("ingested_at")
    )
    return (
        latest_snapshots.join(existing, "connector_id", "left")
        .filter(is_newer)
        .select(
            "connector_id",
            "connector_name",
            "service",
            "sync_frequency",
            F.coalesce("paused", F.lit(False)).alias("paused"),
            F.col("ingested_at").alias("last_seen_at"),
            instant(as_of).alias("updated_at"),
            F.coalesce("merge_action", F.lit("inserted")).alias("merge_action"),
        )
    )
