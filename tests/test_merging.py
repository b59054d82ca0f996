"""Tests for upserting scrape records: shuffle column order and edge-case rows. All data is synthetic."""

import re
from datetime import date, datetime

import pytest

from nightrate.plans.limits import create_small_dataframe
from nightrate.preparation.jobs import merge_feed
from nightrate.preparation.merging import upsert_scrapes
from nightrate.sources import schemas
from nightrate.sources.data_folder import DataFolder
from nightrate.sources.tables import read_listings
from tests.helpers import assert_same_rows

LISTINGS = "name string, id bigint, last_scraped string, price string, `a.b` string"
FEED_SCHEMA = "id bigint, record_id bigint, scraped_at timestamp_ntz, price string, room_type string"
NOON = datetime(2025, 1, 2, 12)


@pytest.mark.parametrize("source", ["raw", "merged"])
def test_text_columns_are_last_in_shuffle_and_column_order_is_restored(
    spark, dirty_dir, tmp_path, capsys, source
):
    data = DataFolder(spark, dirty_dir)
    path = data.listings_path
    if source == "merged":
        path = str(tmp_path / source)
        merge_feed(spark, data.listings_path, data.feed_path, path)
    merged = upsert_scrapes(read_listings(spark, path), data.feed())
    assert merged.columns == [
        *schemas.LISTINGS_SCHEMA,
        "action",
        "record_id",
        "scraped_at",
    ]
    merged.explain("formatted")
    target_exchange_input, _ = re.findall(
        r"\) Exchange\nInput (.*)", capsys.readouterr().out
    )
    shuffled_columns = re.findall(r"(\w+)#", target_exchange_input)
    assert shuffled_columns[0] == "action"
    assert shuffled_columns[-4:] == [
        "name",
        "description",
        "neighborhood_overview",
        "amenities",
    ]


def test_handles_null_and_duplicate_ids_and_nonstandard_columns(spark):
    listings = [
        ("twice", 1, "2025-01-02", "$1.00", "x"),
        (None, 1, "2025-01-03", "$2.00", None),
        ("", 2, "junk", None, "y"),
        ("no id", None, None, "$3.00", "z"),
    ]
    feed = [(1, 7, NOON, "$1,000", "Tent")] * 2 + [
        (3, 8, NOON, None, None),
        (None, 9, NOON, "-5", "Hut"),
    ]
    merged = upsert_scrapes(
        create_small_dataframe(spark, listings, LISTINGS),
        create_small_dataframe(spark, feed, FEED_SCHEMA),
    )
    assert (
        merged.columns
        == "id name last_scraped price a.b action record_id scraped_at room_type".split()
    )
    expected = [
        (1, "twice", NOON.date(), 1000.0, "x", "updated", 7, NOON, "Tent"),
        (1, None, date(2025, 1, 3), 2.0, None, "kept", None, None, None),
        (2, "", None, None, "y", "kept", None, None, None),
        (None, "no id", None, 3.0, "z", "kept", None, None, None),
        (3, None, NOON.date(), None, None, "inserted", 8, NOON, None),
        (None, None, NOON.date(), -5.0, None, "inserted", 9, NOON, "Hut"),
    ]
    assert_same_rows(merged, expected)


@pytest.mark.parametrize(
    ("n_listings", "n_visits", "actions"),
    [(0, 0, []), (1, 0, ["kept"]), (0, 1, ["inserted"])],
)
def test_empty_tables(spark, n_listings, n_visits, actions):
    listings = create_small_dataframe(
        spark, [("one", 1, None, "$1.00", None)] * n_listings, LISTINGS
    )
    feed = create_small_dataframe(
        spark, [(1, 7, NOON, "$2.00", None)] * n_visits, FEED_SCHEMA
    )
    assert [row.action for row in upsert_scrapes(listings, feed).collect()] == actions
