"""Declared schemas for all input tables."""

from collections.abc import Mapping

LISTINGS_SCHEMA = {
    "id": "bigint",
    "listing_url": "string",
    "scrape_id": "bigint",
    "last_scraped": "string",
    "source": "string",
    "name": "string",
    "description": "string",
    "neighborhood_overview": "string",
    "picture_url": "string",
    "host_id": "bigint",
    "host_url": "string",
    "host_is_superhost": "string",
    "host_thumbnail_url": "string",
    "host_picture_url": "string",
    "neighbourhood_cleansed": "string",
    "neighbourhood_group_cleansed": "string",
    "latitude": "double",
    "longitude": "double",
    "property_type": "string",
    "room_type": "string",
    "accommodates": "int",
    "bathrooms_text": "string",
    "bedrooms": "int",
    "beds": "int",
    "amenities": "string",
    "price": "string",
    "weekly_price": "double",
    "minimum_nights": "int",
    "calendar_updated": "string",
    "availability_30": "int",
    "availability_365": "int",
    "number_of_reviews": "int",
    "last_review": "string",
    "review_scores_rating": "double",
    "review_scores_cleanliness": "double",
    "review_scores_location": "double",
    "review_scores_value": "double",
    "license": "string",
    "reviews_per_month": "double",
}

# Listing columns that preprocessing adds or casts to a different type.
ENGINEERED_SCHEMA = {
    "price": "double",
    "accommodates": "double",
    "bathrooms": "double",
    "no_review_flag": "int",
    "days_since_review": "int",
    "price_per_person": "double",
    "property_major": "string",
}

# Listing columns that are refreshed by each subsequent scrape.
RESCRAPED_COLUMNS = (
    "host_id",
    "host_is_superhost",
    "neighbourhood_cleansed",
    "latitude",
    "longitude",
    "property_type",
    "room_type",
    "accommodates",
    "bathrooms_text",
    "bedrooms",
    "price",
    "minimum_nights",
    "availability_30",
    "availability_365",
    "number_of_reviews",
    "last_review",
    "review_scores_rating",
    "reviews_per_month",
)

# Timestamps are UTC values stored without a time zone, so their dates do not depend on the session time zone.
SCRAPE_FEED_SCHEMA = {
    "record_id": "bigint",
    "id": "bigint",
    "scraped_at": "timestamp_ntz",
    "published_at": "timestamp_ntz",
    **{name: LISTINGS_SCHEMA[name] for name in RESCRAPED_COLUMNS},
}

CSV_UPLOADS_SCHEMA = {
    "upload_id": "bigint",
    "uploaded_at": "timestamp_ntz",
    "file_name": "string",
    "content": "string",
}

PRICE_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "accommodates": "int",
    "bedrooms": "int",
    "bathrooms": "double",
    "minimum_nights": "int",
    "room_type": "string",
    "availability_365": "int",
}

SAVED_FILTERS_SCHEMA = {
    "filter_id": "bigint",
    "boroughs": "array<string>",
    "months": "array<string>",
    "room_types": "array<string>",
}

MODEL_INPUTS_SCHEMA = {"feature": "string", "input_no": "int", "fill_value": "double"}

MODEL_TREES_SCHEMA = {
    "tree_id": "bigint",
    "nodes": (
        "array<struct<feature:string,threshold:double,left_child:int,right_child:int,"
        "gain:double,cover:bigint,leaf_value:double>>"
    ),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a column-to-type mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
