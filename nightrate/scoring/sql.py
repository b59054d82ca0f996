"""DuckDB reference SQL for the scoring queries, run against views named after the source tables.

The statements favour readability over performance. The tests compare their results with the Spark output.
"""

from nightrate.preparation.sql import CLIPPED_CTE, IS_TEST, PRICED_CTE

_ROOM_TYPES = {
    f"room_type_{room_type}": f"room_type IS NOT DISTINCT FROM '{room_type}'"
    for room_type in ("Hotel room", "Private room", "Shared room")
}
_FORM_FIELDS = (
    "accommodates",
    "bedrooms",
    "bathrooms",
    "minimum_nights",
    "availability_365",
)
_FORM_CONSTANTS = {
    "days_since_review": "100",
    "no_review_flag": "0",
    "review_scores_rating": "4.7",
    "number_of_reviews": "10",
    "reviews_per_month": "1",
}

LISTING_FEATURES = {
    **{
        name: name
        for name in (
            "latitude",
            "longitude",
            "availability_30",
            *_FORM_FIELDS,
            *_FORM_CONSTANTS,
        )
    },
    **_ROOM_TYPES,
    "host_is_superhost_t": "host_is_superhost IS NOT DISTINCT FROM 't'",
}


def scored_cte(
    rows: str,
    key: str,
    features: dict[str, str] = LISTING_FEATURES,
    fill: str = "fill_value",
) -> str:
    """Build the `scored` CTE, which adds `predicted` and `n_filled` to `rows`. Requires WITH RECURSIVE."""
    map_entries = ", ".join(
        f"'{name}': ({expr})::DOUBLE" for name, expr in features.items()
    )
    return f"""
inputs AS MATERIALIZED (
    SELECT row_key, list(coalesce(given[feature], {fill}) ORDER BY input_no) AS x,
        count(*) FILTER (given[feature] IS NULL)::INT AS n_filled
    FROM (SELECT {key} AS row_key, MAP {{{map_entries}}} AS given FROM {rows}), model_inputs GROUP BY row_key),
nodes AS MATERIALIZED (
    FROM (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true) FROM model_trees)
    LEFT JOIN model_inputs USING (feature)),
visits AS (
    SELECT row_key, tree_id, 0 AS node_no FROM inputs, model_trees
    UNION ALL
    SELECT row_key, tree_id, if(x[input_no + 1] <= threshold, left_child, right_child)
    FROM visits JOIN nodes USING (tree_id, node_no) JOIN inputs USING (row_key) WHERE feature IS NOT NULL),
outputs AS (SELECT row_key, sum(leaf_value) AS output FROM visits JOIN nodes USING (tree_id, node_no) GROUP BY row_key),
scored AS (
    SELECT r.*, 120 + 85 * output AS predicted, n_filled
    FROM {rows} r JOIN (FROM outputs JOIN inputs USING (row_key)) ON row_key = {key})"""


ERROR_METRICS = """avg(price - predicted) AS bias, avg(abs(price - predicted)) AS mae,
    sqrt(avg((price - predicted) ** 2)) AS rmse"""
_R2 = "CASE WHEN count(DISTINCT price) > 1 THEN 1 - sum((price - predicted) ** 2) / regr_sxx(price, price) END AS r2"
_SCORED_TEST_CTE = (
    f"{CLIPPED_CTE}, test AS (FROM clipped WHERE {IS_TEST}), {scored_cte('test', 'id')}"
)


def _request_predictions_cte(
    extra_features: dict[str, str], fill: str, room_type_predicate: str = "true"
) -> str:
    features = {name: name for name in _FORM_FIELDS} | _FORM_CONSTANTS | extra_features
    return f"""
requests AS (
    SELECT DISTINCT request_id, requested_at, coalesce(room_type, 'Entire home/apt') AS room_type,
        coalesce(accommodates, 2) AS accommodates,
        coalesce(bedrooms, 1) AS bedrooms, coalesce(bathrooms, 1) AS bathrooms,
        coalesce(minimum_nights, 1) AS minimum_nights, coalesce(availability_365, 180) AS availability_365
    FROM price_requests),
{scored_cte("requests", "request_id", features, fill)},
answers AS (
    SELECT request_id, requested_at,
        accommodates BETWEEN 1 AND 16 AND bedrooms BETWEEN 0 AND 10 AND bathrooms BETWEEN 0.5 AND 5
            AND minimum_nights BETWEEN 1 AND 30 AND availability_365 BETWEEN 0 AND 365 AND {room_type_predicate} AS accepted,
        CASE WHEN accepted THEN predicted END AS predicted_price
    FROM scored)"""


REQUEST_PREDICTIONS_CTE = _request_predictions_cte({}, fill="0")

EVALUATE_SAVED_MODEL_SQL = f"""
WITH RECURSIVE {_SCORED_TEST_CTE}
SELECT n_test, mae, rmse, r2, mae / 85 AS mae_scaled, rmse / 85 AS rmse_scaled
FROM (SELECT count(*) AS n_test, {ERROR_METRICS}, {_R2} FROM scored)
"""

SCORE_LISTINGS_SQL = f"""
WITH RECURSIVE {PRICED_CTE}, {scored_cte("listings", "id")}
SELECT id, predicted, n_filled, CASE WHEN price > 0 THEN price END AS asking_price, asking_price - predicted AS gap
FROM scored
"""

PREDICT_PRICE_REQUESTS_SQL = f"WITH RECURSIVE {REQUEST_PREDICTIONS_CTE} SELECT request_id, accepted, predicted_price FROM answers"

_IS_VALID_ROOM_TYPE = (
    "room_type IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')"
)
TYPICAL_PRICE_REQUESTS_SQL = f"""
WITH RECURSIVE {_request_predictions_cte(_ROOM_TYPES, "fill_value", _IS_VALID_ROOM_TYPE)}
SELECT request_id, accepted, predicted_price FROM answers
"""

_GRID_FEATURES = {
    **{name: name for name in ("latitude", "longitude", "accommodates", "bedrooms")},
    **{"bathrooms": "1", "minimum_nights": "1", "availability_365": "180"},
    **_FORM_CONSTANTS,
    **_ROOM_TYPES,
}
WHAT_IF_PRICE_GRID_SQL = f"""
WITH RECURSIVE {PRICED_CTE},
centres AS (
    SELECT borough, quantile_disc(latitude, 0.5) AS latitude, quantile_disc(longitude, 0.5) AS longitude
    FROM listings WHERE borough IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY borough),
grid AS MATERIALIZED (
    SELECT *, row_number() OVER () AS scenario_no
    FROM centres, range(1, 17) a(accommodates), range(0, 11) b(bedrooms),
        unnest(['Entire home/apt', 'Private room', 'Shared room', 'Hotel room']) r(room_type)),
{scored_cte("grid", "scenario_no", _GRID_FEATURES)}
SELECT borough, accommodates::INT AS accommodates, bedrooms::INT AS bedrooms, room_type, predicted AS predicted_price
FROM scored
"""

WHAT_IF_EXTRA_GUEST_SQL = f"""
WITH RECURSIVE {PRICED_CTE},
variants AS MATERIALIZED (
    SELECT * REPLACE (accommodates + extra AS accommodates), row_number() OVER () AS variant_no
    FROM listings, range(2) t(extra) WHERE listings.accommodates BETWEEN 1 AND 15),
{scored_cte("variants", "variant_no")}
SELECT id, arg_min(predicted, extra) AS predicted_now, arg_max(predicted, extra) AS predicted_more,
    predicted_more - predicted_now AS uplift
FROM scored GROUP BY id
"""

PARITY_POINTS_SQL = f"""
WITH RECURSIVE {_SCORED_TEST_CTE}
SELECT id, price AS actual, predicted, price - predicted AS residual,
    min(least(price, predicted)) OVER () AS axis_lo, max(greatest(price, predicted)) OVER () AS axis_hi
FROM scored
"""

ERRORS_BY_SEGMENT_SQL = f"""
WITH RECURSIVE {_SCORED_TEST_CTE}
SELECT borough, room_type, count(*) AS n_test, {ERROR_METRICS}, {_R2} FROM scored GROUP BY ALL
"""

SAVED_MODEL_IMPORTANCE_SQL = """
WITH features AS (
    SELECT feature, input_no, coalesce(sum(gain), 0) AS total_gain, count(gain) AS n_splits
    FROM model_inputs LEFT JOIN (SELECT unnest(nodes, recursive := true) FROM model_trees) USING (feature) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY total_gain DESC, input_no)::INT AS rank_no, feature, total_gain,
    total_gain / nullif(sum(total_gain) OVER (), 0) AS gain_share, n_splits,
    row_number() OVER (ORDER BY n_splits DESC, input_no)::INT AS split_rank_no
FROM features QUALIFY rank_no <= 15
"""
