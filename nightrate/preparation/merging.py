"""Upsert scrape records into a listing table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, when

from nightrate.functions.columns import column, get_present_columns
from nightrate.functions.parsing import parse_date
from nightrate.operators.latest import get_latest_per_key
from nightrate.preparation.cleaning import with_numeric_price
from nightrate.sources.schemas import RESCRAPED_COLUMNS

# `record_id` breaks ties: a correction has the same `scraped_at` as the original and a higher `record_id`.
SCRAPE_ORDER = ("scraped_at", "record_id")

_PROVENANCE_COLUMNS = ("action", *SCRAPE_ORDER)
_FREE_TEXT_COLUMNS = ("name", "description", "neighborhood_overview", "amenities")


def newest_visits(feed: DataFrame) -> DataFrame:
    """Return the latest scrape record for each listing."""
    return get_latest_per_key(feed, "id", SCRAPE_ORDER)


def upsert_scrapes(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each listing's latest scrape record, unless the existing row is newer.

    `listings` is a raw table or a previous merge result. Row provenance is tracked in `action`, `record_id` and
    `scraped_at`, which makes the merge idempotent and independent of how the feed is batched or ordered.
    Both sides of the join have one row per listing, so there is no key skew.
    """
    target = _with_provenance(listings)
    rescraped_cols = get_present_columns(feed, RESCRAPED_COLUMNS)
    updates = with_numeric_price(
        newest_visits(feed.select("id", *SCRAPE_ORDER, *rescraped_cols))
    )
    updates = updates.withColumn("last_scraped", to_date("scraped_at"))
    update_cols = [name for name in updates.columns if name != "id"]
    joined = _join_scrapes(
        target, updates.select("id", struct(*update_cols).alias("visit"))
    )

    update = col("visit")
    should_upsert = update.isNotNull() & when(
        col("record_id").isNotNull(),
        struct(*[update[name].alias(name) for name in SCRAPE_ORDER])
        > struct(*SCRAPE_ORDER),
    ).otherwise(coalesce(update["last_scraped"] >= col("last_scraped"), lit(True)))

    def merge_column(name: str) -> Column:
        return when(col("takes_visit"), update[name]).otherwise(
            column(name) if name in target.columns else None
        )

    action = col("action")
    new_action = when(action.isNull(), "inserted").when(
        col("takes_visit") & (action == "kept"), "updated"
    )
    return (
        joined.withColumn("takes_visit", should_upsert)
        .withColumns(
            {
                "action": new_action.otherwise(action),
                **{name: merge_column(name) for name in update_cols},
            }
        )
        .drop("visit", "takes_visit")
    )


def _join_scrapes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Full outer join on `id`, temporarily reordering the target columns to improve shuffle compression.

    A shuffled row stores an offset for each string, so one variable-length string makes all later offsets vary.
    """
    leading = get_present_columns(target, _PROVENANCE_COLUMNS)
    trailing = get_present_columns(target, _FREE_TEXT_COLUMNS)
    middle = [name for name in target.columns if name not in leading + trailing]
    joined = target.select(*map(column, leading + middle + trailing)).join(
        updates, "id", "full"
    )
    return joined.select(
        joined.columns[0], *map(column, target.drop("id").columns), "visit"
    )


def _with_provenance(listings: DataFrame) -> DataFrame:
    if "action" in listings.columns:
        return listings
    last_scraped = (
        col("last_scraped") if "last_scraped" in listings.columns else lit(None)
    )
    return with_numeric_price(listings).withColumns(
        {
            "last_scraped": parse_date(last_scraped.cast("string")),
            "action": lit("kept"),
            "record_id": lit(None).cast("bigint"),
            "scraped_at": lit(None).cast("timestamp_ntz"),
        }
    )
