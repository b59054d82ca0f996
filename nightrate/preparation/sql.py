"""DuckDB reference SQL for the preparation queries, run against views named after the source tables.

The statements favour readability over performance. The tests compare their results with the Spark output.
"""

from collections.abc import Iterable

from nightrate.preparation.cleaning import DISCARDED_COLUMNS
from nightrate.preparation.splitting import SCALED_COLUMNS
from nightrate.sources.schemas import LISTINGS_SCHEMA


def strip_price_formatting(price: str) -> str:
    return f"trim(regexp_replace({price}, '[$,]', '', 'g'), ' ')"


def amount(price: str) -> str:
    return rf"CASE WHEN regexp_full_match({strip_price_formatting(price)}, '-?[0-9]+(\.[0-9]+)?') THEN {strip_price_formatting(price)}::DOUBLE END"


def day(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({text} AS DATE) END"


def clipped(expr: str, bounds: str) -> str:
    lower, upper = f"{bounds}[1]", f"{bounds}[2]"
    return f"CASE WHEN {expr} < {lower} THEN {lower} WHEN {expr} > {upper} THEN {upper} ELSE {expr} END"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


BATHROOMS = r"try_cast(regexp_extract(bathrooms_text, '[0-9]+\.?[0-9]*') AS DOUBLE)"
DAYS_SINCE_REVIEW = f"coalesce(DATE '2025-07-01' - {day('last_review')}, 9999)::INT"
IS_TEST = "md5('42:' || id) < '3333'"
SPLIT = f"CASE WHEN {IS_TEST} THEN 'test' ELSE 'train' END"


def typed_subquery(table: str) -> str:
    """Build a subquery over all rows of `table` with the parsed and derived columns that need no fitted statistics."""
    return f"""(
    SELECT * REPLACE ({amount("price")} AS price), neighbourhood_cleansed AS borough, {BATHROOMS} AS bathrooms,
        (last_review IS NULL)::INT AS no_review_flag, {DAYS_SINCE_REVIEW} AS days_since_review
    FROM {table})"""


PRICED_CTE = f"listings AS {typed_subquery('raw_listings')}, priced AS (FROM listings WHERE price > 0)"
RECORDS_CTE = f"records AS {typed_subquery('(SELECT DISTINCT * FROM scrape_feed)')}"
LATEST_RECORDS_CTE = f"""{RECORDS_CTE},
newest AS (FROM records QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, record_id DESC) = 1)"""


def engineered(rows: str = "priced", fitted: str = "priced") -> str:
    """Build the `bounds`, `major` and `engineered` CTEs, which transform `rows` using statistics from `fitted`."""
    imputed_rating = f"coalesce(review_scores_rating, (SELECT median(review_scores_rating) FROM {fitted}))"
    return f"""
bounds AS (
    SELECT quantile_cont(price, [0.01, 0.99]::DOUBLE[]) AS price_bounds,
        quantile_cont(accommodates::DOUBLE, [0.01, 0.99]::DOUBLE[]) AS accommodates_bounds,
        quantile_cont({imputed_rating}, [0.01, 0.99]::DOUBLE[]) AS review_scores_rating_bounds,
        quantile_cont(bathrooms, [0.01, 0.99]::DOUBLE[]) AS bathrooms_bounds
    FROM {fitted}),
major AS (
    SELECT property_type FROM {fitted} WHERE property_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
engineered AS (
    SELECT r.* REPLACE (
            {clipped("price", "price_bounds")} AS price,
            {clipped("accommodates", "accommodates_bounds")} AS accommodates,
            {clipped(imputed_rating, "review_scores_rating_bounds")} AS review_scores_rating,
            {clipped("bathrooms", "bathrooms_bounds")} AS bathrooms),
        CASE WHEN property_type IN (FROM major) THEN property_type ELSE 'Other' END AS property_major
    FROM {rows} r, bounds)"""


ENGINEERED_CTE = f"{PRICED_CTE}, {engineered()}"
CLIPPED_CTE = f"""{PRICED_CTE},
bounds AS (SELECT quantile_cont(price, [0.01, 0.99]::DOUBLE[]) AS price_bounds FROM priced),
clipped AS (SELECT priced.* REPLACE ({clipped("price", "price_bounds")} AS price) FROM priced, bounds)"""

PREPROCESS_LISTINGS_SQL = f"""
WITH {ENGINEERED_CTE}
SELECT id, price, accommodates, bathrooms, review_scores_rating, no_review_flag, days_since_review,
    price / CASE WHEN accommodates = 0 THEN 1 ELSE accommodates END AS price_per_person, property_major
FROM engineered
"""

CLEAN_LISTINGS_SQL = f"""
WITH {PRICED_CTE}
SELECT id, price, bathrooms, host_id, borough, room_type, accommodates, last_review FROM priced
"""

PRICE_VALIDATION_SQL = f"""
SELECT id, price AS price_text,
    CASE WHEN price IS NULL OR {strip_price_formatting("price")} = 'nan' THEN 'missing'
        WHEN amount IS NULL THEN 'unreadable' ELSE 'not_positive' END AS reason,
    amount
FROM (SELECT id, price, {amount("price")} AS amount FROM raw_listings)
WHERE amount IS NULL OR amount <= 0
"""

CSV_ROUND_TRIP_SQL = """
SELECT id, nullif(name, '') AS name, nullif(description, '') AS description, nullif(amenities, '') AS amenities,
    nullif(price, '') AS price, nullif(last_review, '') AS last_review, host_id, latitude, accommodates
FROM raw_listings
"""

_STAGE_ROWS = {
    "raw": "listings",
    "with_price": "listings WHERE price IS NOT NULL",
    "positive": "priced",
    "clipped": "clipped",
    "train": f"clipped WHERE NOT {IS_TEST}",
    "test": f"clipped WHERE {IS_TEST}",
}
CLEANING_STAGE_COUNTS_SQL = f"WITH {CLIPPED_CTE}\n" + union_all(
    f"""SELECT '{stage}' AS stage, {stage_no} AS stage_no, count(*) AS n_rows, min(price) AS min_price,
        max(price) AS max_price FROM {source}"""
    for stage_no, (stage, source) in enumerate(_STAGE_ROWS.items(), start=1)
)

_REVIEW_SCORE_COLUMNS = [name for name in LISTINGS_SCHEMA if "review_scores" in name]
IMPUTE_REVIEW_SCORES_SQL = f"""
WITH {PRICED_CTE}
SELECT id, {", ".join(f"coalesce({name}, median({name}) OVER ()) AS {name}" for name in _REVIEW_SCORE_COLUMNS)},
    {" + ".join(f"({name} IS NULL AND count({name}) OVER () > 0)::INT" for name in _REVIEW_SCORE_COLUMNS)} AS n_filled
FROM priced
"""

CLIP_BOUNDS_SQL = f"""
WITH {ENGINEERED_CTE},
filled AS (
    SELECT * REPLACE (coalesce(review_scores_rating, median(review_scores_rating) OVER ()) AS review_scores_rating)
    FROM priced)
""" + union_all(
    f"""SELECT '{name}' AS column_name, count({name}) AS n_values, min({name}_bounds[1]) AS lo,
        min({name}_bounds[2]) AS hi, count(*) FILTER ({name} < {name}_bounds[1]) AS n_below,
        count(*) FILTER ({name} > {name}_bounds[2]) AS n_above,
        avg({name}) AS mean_before, avg({clipped(name, f"{name}_bounds")}) AS mean_after
    FROM filled, bounds"""
    for name in ("price", "accommodates", "review_scores_rating", "bathrooms")
)

PROPERTY_TYPE_BUCKETS_SQL = f"""
WITH {ENGINEERED_CTE},
types AS (SELECT property_type, property_major, count(*) AS n_listings FROM engineered GROUP BY ALL)
SELECT property_type, n_listings,
    CASE WHEN property_type IS NOT NULL THEN
        row_number() OVER (PARTITION BY property_type IS NULL ORDER BY n_listings DESC, property_type)::INT
    END AS rank_no,
    property_major, sum(n_listings) OVER (PARTITION BY property_major)::BIGINT AS n_in_bucket
FROM types
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {ENGINEERED_CTE},
cells AS (
    SELECT id, unnest([1, 2, 3, 4]) AS variable_no,
        unnest(['room_type', 'neighbourhood_cleansed', 'property_major', 'host_is_superhost']) AS variable,
        unnest([room_type, borough, property_major, host_is_superhost]) AS level
    FROM engineered),
encoded AS (FROM cells QUALIFY level > min(level) OVER (PARTITION BY variable))
SELECT id, (dense_rank() OVER (ORDER BY variable_no, level) - 1)::INT AS indicator_no,
    variable || '_' || level AS indicator
FROM encoded
"""

INDICATOR_VECTORS_SQL = f"""
WITH {ENGINEERED_CTE}, {RECORDS_CTE},
keyed AS (
    SELECT 'listing' AS origin, id AS row_id, * FROM priced
    UNION ALL BY NAME SELECT 'scrape' AS origin, record_id AS row_id, * FROM records),
cells AS (
    SELECT origin, row_id, unnest([1, 2, 3, 4, 5]) AS variable_no,
        unnest([room_type, borough, CASE WHEN property_type IN (FROM major) THEN property_type ELSE 'Other' END,
            host_is_superhost, host_id::VARCHAR]) AS level
    FROM keyed),
levels AS (SELECT DISTINCT variable_no, level FROM cells WHERE origin = 'listing'),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY variable_no, level) - 1 AS position
    FROM (FROM levels QUALIFY level > min(level) OVER (PARTITION BY variable_no)))
SELECT origin AS source, row_id, (SELECT count(*) FROM numbered)::INT AS n_positions,
    coalesce(string_agg(position, ',' ORDER BY position), '') AS positions
FROM cells LEFT JOIN numbered USING (variable_no, level)
GROUP BY origin, row_id
"""


def _column_profile(name: str) -> str:
    role_expr = f"CASE WHEN count({name}) = 0 THEN 'empty' ELSE 'feature' END"
    range_expr = name
    if name == "price":
        role_expr = "'label'"
    elif name in DISCARDED_COLUMNS:
        role_expr, range_expr = "'discarded'", "NULL"
    elif "price" in name:
        role_expr, range_expr = "'leak'", "NULL"
    elif LISTINGS_SCHEMA[name] == "string":
        role_expr, range_expr = "'not_numeric'", "NULL"
    return f"""SELECT '{name}' AS column_name, {role_expr} AS role, count({name}) AS n_values,
        min({range_expr})::DOUBLE AS min_value, max({range_expr})::DOUBLE AS max_value FROM priced"""


SELECT_MODEL_FEATURES_SQL = f"WITH {PRICED_CTE}\n" + union_all(
    map(_column_profile, LISTINGS_SCHEMA)
)


def _z_score(name: str) -> str:
    mean = f"(SELECT avg({name}) FROM training)"
    stddev = f"(SELECT CASE WHEN min({name}) < max({name}) THEN stddev_pop({name}) ELSE 1 END FROM training)"
    return f"({name} - {mean}) / {stddev} AS {name}_z"


SPLIT_AND_SCALE_SQL = f"""
WITH {ENGINEERED_CTE}, training AS (FROM engineered WHERE NOT {IS_TEST})
SELECT id, {SPLIT} AS split, price, {_z_score("accommodates")}, {_z_score("bathrooms")}, {_z_score("days_since_review")}
FROM engineered
"""

APPLY_SAVED_SCALER_SQL = f"""
WITH {ENGINEERED_CTE}, {RECORDS_CTE}, training AS (FROM engineered WHERE NOT {IS_TEST}),
visits AS (
    SELECT record_id, id, days_since_review, {clipped("accommodates", "accommodates_bounds")} AS accommodates,
        {clipped("bathrooms", "bathrooms_bounds")} AS bathrooms
    FROM records, bounds),
scaled AS (SELECT *, {", ".join(map(_z_score, SCALED_COLUMNS))} FROM visits)
SELECT record_id, id, COLUMNS('_z$'),
    {", ".join(f"CASE WHEN {name}_z IS NOT NULL THEN {name}::DOUBLE END AS {name}_back" for name in SCALED_COLUMNS)}
FROM scaled
"""

TRAIN_FITTED_FEATURES_SQL = f"""
WITH {PRICED_CTE}, training AS (FROM priced WHERE NOT {IS_TEST}), {engineered(fitted="training")}
SELECT id, {SPLIT} AS split, price, accommodates, bathrooms, review_scores_rating, property_major FROM engineered
"""

TRANSFORM_NEW_SCRAPES_SQL = f"""
WITH {PRICED_CTE}, {RECORDS_CTE}, {engineered(rows="(FROM records WHERE price > 0)")},
boroughs AS (
    SELECT borough, (row_number() OVER (ORDER BY borough) - 1)::INT AS borough_no
    FROM priced WHERE borough IS NOT NULL GROUP BY borough)
SELECT record_id, id, price, accommodates, bathrooms, review_scores_rating, property_major, borough_no
FROM engineered LEFT JOIN boroughs USING (borough)
"""

MERGE_SCRAPES_SQL = f"""
WITH {PRICED_CTE}, {LATEST_RECORDS_CTE},
taken AS (
    SELECT id, CASE WHEN l.id IS NULL THEN 'inserted' ELSE 'updated' END AS action, record_id,
        scraped_at::DATE AS last_scraped, n.host_id, n.price, n.room_type, n.availability_365, l.name
    FROM newest n LEFT JOIN listings l USING (id)
    WHERE coalesce(scraped_at::DATE >= {day("l.last_scraped")}, true))
FROM taken
UNION ALL
SELECT id, 'kept', NULL, {day("last_scraped")}, host_id, price, room_type, availability_365, name
FROM listings ANTI JOIN taken USING (id)
"""
