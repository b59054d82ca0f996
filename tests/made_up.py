"""Small test tables. All data is synthetic, including the invalid values and malformed files."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nightrate.sources import schemas

TABLE_SCHEMAS = {
    "raw_listings": schemas.LISTINGS_SCHEMA,
    "scrape_feed": schemas.SCRAPE_FEED_SCHEMA,
    "csv_uploads": schemas.CSV_UPLOADS_SCHEMA,
    "price_requests": schemas.PRICE_REQUESTS_SCHEMA,
    "saved_filters": schemas.SAVED_FILTERS_SCHEMA,
    "model_inputs": schemas.MODEL_INPUTS_SCHEMA,
    "model_trees": schemas.MODEL_TREES_SCHEMA,
}

_NODE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "gain": pa.float64(),
        "cover": pa.int64(),
        "leaf_value": pa.float64(),
    }
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    schemas.MODEL_TREES_SCHEMA["nodes"]: pa.list_(_NODE),
}

# Split thresholds per feature for the synthetic trees. The first threshold is also used to impute nulls.
THRESHOLDS = {
    "latitude": [51.5, 51.45, 0.0],
    "longitude": [-0.1, -0.2],
    "accommodates": [2.0, 3.0, 6.0],
    "bedrooms": [1.0, 2.0],
    "bathrooms": [1.0, 1.5],
    "availability_30": [8.0, 0.0],
    "days_since_review": [400.0, 100.0],
    "room_type_Private room": [0.0],
    "host_is_superhost_t": [0.0],
}
UNUSED_FEATURE = "no_review_flag"

SAVED_FILTER_ROWS = [
    {"filter_id": 1},
    {"filter_id": 2, "boroughs": [], "months": [], "room_types": []},
    {"filter_id": 3, "boroughs": ["Ash", "Ash", "St. Elm`s", None]},
    {"filter_id": 4, "boroughs": [None]},
    {
        "filter_id": 5,
        "months": ["December", "march", "February"],
        "room_types": ["Private room", "Other"],
    },
    {
        "filter_id": 6,
        "boroughs": ["ASH", ""],
        "months": ["December"],
        "room_types": ["Entire home/apt", "Tent"],
    },
    {"filter_id": 7, "boroughs": ["Nowhere"]},
]

_INVALID_PRICES = [
    None,
    "",
    "nan",
    " nan ",
    "NaN",
    "$",
    "£85.00",
    "$60-$90",
    "1e3",
    "12.",
    ".5",
    "7\n",
    "\t7",
    "٧",
    "+5",
]
_VALID_DATES = [
    "2024-12-01",
    "2024-12-31",
    "2024-02-29",
    "2023-03-05",
    "2025-08-15",
    "2019-06-30",
]
_INVALID_DATES = [
    None,
    "",
    "n/a",
    "2023-02-29",
    "2024-1-5",
    "2024-12-01 ",
    "2024-12-01\n",
    "2024-12-01T10:00",
    "0000-00-00",
]
_BATHROOMS = [
    None,
    "",
    "Half-bath",
    "1 bath",
    "1.5 shared baths",
    "1,5",
    "2. floor",
    "٣ or 4",
]
_TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "a\r\nb\nc\rd",
    'back\\slash\\"',
    "nan",
    "id",
    "🙂" * 3000,
    '"',
]
_AMENITIES = [
    None,
    "",
    '{""}',
    "[]",
    '{TV,"Hot water",Towels,"Baby\'s cot","2 pans",Glass,Glas,\'quoted\',s}',
    '["Tv", "Towel", "Pan for the oven", "CAFÉ", "24h_desk", "55\\" TVs", "Kids\' toys", "ons", "湯沸かし器"]',
]


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> str:
    """Write rows to a single Parquet file using the table's schema. Missing columns are written as null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLE_SCHEMAS[table].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a data folder. The model and saved filters default to synthetic data; other tables default to empty."""
    tables = {"saved_filters": SAVED_FILTER_ROWS, **model_tables(), **tables}
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def random_tree(
    rng: random.Random, thresholds: Mapping[str, Sequence[float]], n_leaves: int
) -> list[dict]:
    nodes = [{"cover": 10**12, "leaf_value": rng.uniform(-1, 1)}]
    for _ in range(n_leaves - 1):
        node = rng.choice([node for node in nodes if "leaf_value" in node])
        feature = rng.choice(list(thresholds))
        del node["leaf_value"]
        node.update(
            feature=feature,
            threshold=rng.choice(thresholds[feature]),
            gain=rng.uniform(0, 9),
        )
        node.update(left_child=len(nodes), right_child=len(nodes) + 1)
        left_cover = int(node["cover"] * rng.uniform(0.2, 0.8))
        nodes += [
            {"cover": n, "leaf_value": rng.uniform(-1, 1)}
            for n in (left_cover, node["cover"] - left_cover)
        ]
    return nodes


def model_tables() -> dict[str, list[dict]]:
    """Build model tables with a single-leaf tree and an unused feature. Rows are stored out of order."""
    rng = random.Random(1)
    fill_values = {name: thresholds[0] for name, thresholds in THRESHOLDS.items()} | {
        UNUSED_FEATURE: 0.0
    }
    inputs = [
        {"feature": name, "input_no": i, "fill_value": fill_values[name]}
        for i, name in enumerate(fill_values)
    ]
    trees = [
        {"tree_id": -n_leaves, "nodes": random_tree(rng, THRESHOLDS, n_leaves)}
        for n_leaves in (1, 2, 7, 16, 31)
    ]
    return {"model_inputs": inputs[::-1], "model_trees": trees}


def dirty_tables(n_listings: int = 400) -> dict[str, list[dict]]:
    rng = random.Random(2)
    ids = [-(2**63), 2**63 - 1, *range(n_listings - 2)]
    listings = [
        {
            **_dirty_scrape_record(rng),
            "id": listing_id,
            "scrape_id": 1,
            "last_scraped": rng.choice(_VALID_DATES * 4 + _INVALID_DATES),
            "name": rng.choice(_TEXTS),
            "description": rng.choice(_TEXTS),
            "amenities": rng.choice(_AMENITIES),
            "weekly_price": rng.choice([None, 700.0]),
            "review_scores_location": rng.choice([None, 4.0, 4.5]),
        }
        for listing_id in ids
    ]
    midnight = datetime(2024, 12, 1)
    timestamps = [
        midnight + timedelta(days=days, seconds=seconds)
        for days in (0, 31, 45)
        for seconds in (-1, 0, 50_000)
    ]
    records = [
        {
            **_dirty_scrape_record(rng),
            "record_id": record_id,
            "id": rng.choice(
                [0, rng.choice(ids), rng.randrange(n_listings - 20, n_listings + 20)]
            ),
            "scraped_at": rng.choice(timestamps),
            "published_at": rng.choice(timestamps),
        }
        for record_id in range(300)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": rng.choice(timestamps),
            "accommodates": rng.choice([None, 0, 1, 2, 3, 16, 17]),
            "bedrooms": rng.choice([None, -1, 0, 2, 2, 10]),
            "bathrooms": rng.choice([None, 0.4, 0.5, 1.25, 5.0, 5.0]),
            "minimum_nights": rng.choice([None, 1, 2, 30, 2**31 - 1]),
            "availability_365": rng.choice([None, 0, 100, 365, 366]),
            "room_type": rng.choice([None, "Private room", "privat"]),
        }
        for request_id in range(120)
    ]
    requests.append(
        {"request_id": 999, "requested_at": datetime(2025, 5, 5), "accommodates": 99}
    )
    uploads = [
        {
            "upload_id": upload_id,
            "uploaded_at": rng.choice(timestamps),
            "content": content,
        }
        for upload_id, content in enumerate(UPLOADED_FILES)
    ]
    return {
        "raw_listings": listings,
        "scrape_feed": _with_duplicates(rng, records),
        "price_requests": _with_duplicates(rng, requests),
        "csv_uploads": uploads,
    }


def uniform_tables() -> dict[str, list[dict]]:
    shared_fields = {
        "price": "$0.10",
        "latitude": 51.3,
        "longitude": 0.1,
        "room_type": "Private room",
        "bedrooms": 3,
    }
    timestamp = datetime(2025, 1, 1)
    return {
        "raw_listings": [
            {"id": listing_id, "scrape_id": 1, **shared_fields}
            for listing_id in range(30)
        ],
        "scrape_feed": [
            {
                "record_id": 1,
                "id": 1,
                "scraped_at": timestamp,
                "published_at": timestamp,
                "accommodates": 4,
            }
        ]
        * 3,
        "price_requests": [{"request_id": 1, "requested_at": timestamp}] * 3,
        "csv_uploads": [{"upload_id": 1, "uploaded_at": timestamp}],
    }


UPLOADED_FILES = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    "id,price",
    '\ufeff"id",price,neighbourhood_cleansed\r\n1,"$1,200.50",Ash\r\n\r\n2,-3,ASH\r\n2,-3,ASH\r\n3,0,\r\n',
    'description,id,price\n"two\r\nlines, ""quoted""",9223372036854775807,10\n6" step\\,9223372036854775808,20.5\n',
    'id,description,price\n1,"closed"tail",5\n2,"",6\n3,lone\rreturn,7\n'
    '4,short\n5,a,b,long\n \n6,"never closed,8\n7,x,9\n',
    "price,price,Weekly_PRICE,price_per_person,Price,host_id\n1,2,3,4,5,6\nnan,2,3,4,5,\n",
    "accommodates,availability_365,last_scraped,room_type\n"
    "2.0,-7,2024-02-29,Tent\n2147483648, 7,2023-02-29,\n+1,007,,x",
    "id,room_type_Hotel room,room_type_Shared room\n1,False,False\n2,True,1\n3,true,1\n4,,\n5,True\n",
    "room_type,room_type_Hotel room\nTent,True\n",
    '\n\nprice\n""\n 12 \n,\n',
    'id,"open header\n1,2\n',
    "description,price\n" + '"' + 'long ""text"",\n' * 20_000 + '",$3\n',
]


def _dirty_scrape_record(rng: random.Random) -> dict:
    amount = rng.choice(
        [100, 1000, round(rng.lognormvariate(4.5, 0.9), 2), rng.randrange(20, 300)]
    )
    valid_prices = [f"${amount:,.2f}", f"{amount}", f" ${amount:,.2f} "]
    return {
        "host_id": rng.choice([7, 7, None, -1, rng.randrange(60), rng.randrange(60)]),
        "host_is_superhost": rng.choice(["t", "f", None]),
        "neighbourhood_cleansed": rng.choice(
            ["Ash"] * 4 + ["ASH", "Ash ", "St. Elm`s", "Ärle", "ﬁr", "🌳", "", None]
        ),
        "latitude": rng.choice(
            [round(rng.gauss(51.5, 0.05), 5)] * 12
            + [51.5, 51.25, 51.7, 51.8, 90.0, None]
        ),
        "longitude": rng.choice(
            [round(rng.gauss(-0.1, 0.1), 5)] * 3 + [-0.1] * 6 + [-0.55, 0.3, 1.5, None]
        ),
        "property_type": rng.choice(
            [None, "Other", "Flat", "flat", f"Type {rng.randrange(14)}"]
        ),
        "room_type": rng.choice(
            ["Entire home/apt"] * 5 + ["Private room"] * 4 + ["Other", "Tent", None]
        ),
        "accommodates": rng.choice([None, 0, 1, 2, 2, 3, 6, 15, 16]),
        "bathrooms_text": rng.choice(_BATHROOMS),
        "bedrooms": rng.choice([None, 0, 1, 2, 3]),
        "price": rng.choice(
            valid_prices * 15
            + ["$0.00", "-$20.00", "-0", "$9,999,999.00"]
            + _INVALID_PRICES
        ),
        "minimum_nights": rng.choice([None, 1, 1000]),
        "availability_30": rng.choice([None, 0, 8, 30]),
        "availability_365": rng.choice([None, 0, rng.randrange(366)]),
        "number_of_reviews": rng.choice([None, 0, rng.randrange(500)]),
        "last_review": rng.choice(_VALID_DATES * 3 + _INVALID_DATES),
        "review_scores_rating": rng.choice([None, 5.0, round(rng.uniform(1, 5), 2)]),
        "reviews_per_month": rng.choice([None, rng.random()]),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order with duplicates, skewed so that one row makes up about a third of the result."""
    result = rows + rng.sample(rows, 20) + rows[:1] * (len(rows) // 2)
    rng.shuffle(result)
    return result
