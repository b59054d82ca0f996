"""Reference implementations of the analytics queries in DuckDB SQL, run against views named after the tables.

The statements favor readability over performance. Tests compare the Spark query results against them.
"""

from itertools import product

from nightrate.analytics.prices import CORRELATED_COLUMNS
from nightrate.functions.dates import WEEKDAY_NAMES
from nightrate.preparation.sql import (
    CLIPPED_CTE,
    ENGINEERED_CTE,
    PRICED_CTE,
    day,
    union_all,
)

MONTHS = "months AS (SELECT m::INT AS month_no, monthname(make_date(2000, m, 1)) AS month_name FROM range(1, 13) t(m))"

_PROJECTABLE = "longitude IS NOT NULL AND latitude > -90 AND latitude < 90"
_IN_BBOX = "longitude BETWEEN -0.55 AND 0.30 AND latitude BETWEEN 51.25 AND 51.70"
_X = "6378137 * radians(longitude)"
_Y = "6378137 * ln(tan(radians(45 + latitude / 2)))"
_POOLED_ROOM_TYPE = "CASE WHEN count(room_type) OVER (PARTITION BY room_type) >= 50 THEN room_type ELSE 'Other' END"


def price_bins_cte(rows: str, key: str, n: int) -> str:
    """Build the `bins` CTE: a price histogram for each value of `key`."""
    return f"""
ranges AS (
    SELECT {key} AS k, min(price) - (min(price) = max(price))::INT / 2 AS a,
        max(price) + (min(price) = max(price))::INT / 2 AS b
    FROM {rows} WHERE price IS NOT NULL GROUP BY k),
counts AS (
    SELECT k, least({n}, 1 + floor({n} * (price - a) / (b - a))) AS bin_no, count(*) AS n
    FROM {rows} JOIN ranges ON k = {key} WHERE price IS NOT NULL GROUP BY ALL),
bins AS (
    SELECT k, bin_no::INT AS bin_no, a + (bin_no - 1) * (b - a) / {n} AS lo, a + bin_no * (b - a) / {n} AS hi,
        coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(1, {n} + 1)) AS bin_no FROM ranges) LEFT JOIN counts USING (k, bin_no))"""


def room_type_box_stats_cte(rows: str, key: str) -> str:
    """Build the `boxes` CTE: price box plot statistics by room type for each value of `key`."""
    return f"""
quartiles AS (
    SELECT {key} AS k, room_type, price, quantile_cont(price, [0.25, 0.5, 0.75]) OVER (PARTITION BY k, room_type) AS q
    FROM {rows}),
boxes AS (
    SELECT k, room_type, row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, room_type)::INT AS order_no,
        count(*) AS n_listings, q[1] AS q1, q[2] AS median, q[3] AS q3,
        least(q[1], min(price) FILTER (price >= q[1] - 1.5 * (q[3] - q[1]))) AS whisker_lo,
        greatest(q[3], max(price) FILTER (price <= q[3] + 1.5 * (q[3] - q[1]))) AS whisker_hi
    FROM quartiles GROUP BY k, room_type, q)"""


def ranked_hosts_cte(rows: str) -> str:
    """Build the `hosts` CTE: all hosts ranked by listing count."""
    return f"""
hosts AS (
    SELECT host_id, count(*) AS n_listings, row_number() OVER by_size AS rank_no,
        sum(count(*)) OVER by_size::BIGINT AS cum_listings,
        100 * sum(count(*)) OVER by_size / sum(count(*)) OVER () AS cum_share_pct,
        100 * row_number() OVER by_size / count(*) OVER () AS host_share_pct
    FROM {rows} WHERE host_id IS NOT NULL GROUP BY host_id
    WINDOW by_size AS (ORDER BY count(*) DESC, host_id))"""


def _hexbin_ctes(rows: str) -> str:
    return f"""
points AS (SELECT *, {_X} AS x, {_Y} AS y FROM {rows} WHERE {_PROJECTABLE}),
extent AS (SELECT min(x) AS x0, max(x) - min(x) AS dx, min(y) AS y0, max(y) - min(y) AS dy FROM points),
scaled AS (
    SELECT *, if(dx = 0, 0, round((x - x0) / dx * 80, 9)) AS u, if(dy = 0, 0, round((y - y0) / dy * 46, 9)) AS v
    FROM points, extent),
hexagons AS (
    SELECT *,
        (u - floor(u + 0.5)) ** 2 + 3 * (v - floor(v + 0.5)) ** 2
            < (u - floor(u) - 0.5) ** 2 + 3 * (v - floor(v) - 0.5) ** 2 AS at_corner,
        if(at_corner, 2 * floor(u + 0.5), 2 * floor(u) + 1)::INT AS hx,
        if(at_corner, 2 * floor(v + 0.5), 2 * floor(v) + 1)::INT AS hy
    FROM scaled)"""


_USABLE_BY_FIGURE = {
    1: "true",
    2: "true",
    3: f"{day('last_scraped')} IS NOT NULL AND availability_365 IS NOT NULL",
    4: _PROJECTABLE,
    5: _IN_BBOX,
    6: "accommodates IS NOT NULL",
    7: "host_id IS NOT NULL",
    8: "true",
    9: f"{day('last_review')} IS NOT NULL",
    10: """translate(amenities, '{}"', '') <> ''""",
}
EXPORT_FIGURE_TABLES_SQL = f"WITH {PRICED_CTE}\n" + union_all(
    f"""SELECT {figure_no} AS figure_no, count(*) AS n_listings, count(*) < {100 if figure_no == 9 else 1} AS skipped
    FROM priced WHERE {predicate}"""
    for figure_no, predicate in _USABLE_BY_FIGURE.items()
)

REPLICATED_GROUP_SUMMARY_SQL = f"""
WITH {PRICED_CTE}
SELECT borough, room_type, 4 * count(*) AS n_rows, 4 * count(*) AS n_keys, avg(price) AS mean_price,
    median(price) AS median_price
FROM priced GROUP BY ALL
"""

PRICE_HISTOGRAM_SQL = f"""
WITH {CLIPPED_CTE}, {price_bins_cte("clipped", "true", 60)}
SELECT bin_no, lo, hi, n AS n_listings, CASE WHEN lo + hi > 0 THEN log10((lo + hi) / 2) END AS log10_mid FROM bins
"""

PRICE_BOX_BY_ROOM_TYPE_SQL = f"""
WITH {CLIPPED_CTE},
pooled AS (SELECT {_POOLED_ROOM_TYPE} AS room_type, price FROM clipped), {room_type_box_stats_cte("pooled", "true")}
SELECT * EXCLUDE (k) FROM boxes
"""

CAPACITY_PRICE_COUNTS_SQL = f"""
WITH {ENGINEERED_CTE}, pooled AS (SELECT {_POOLED_ROOM_TYPE} AS room_type, accommodates, price FROM engineered)
SELECT room_type, floor(accommodates)::INT AS guests, floor(20 * log10(price))::INT AS price_band,
    count(*) AS n_listings, avg(price) AS mean_price
FROM pooled WHERE accommodates IS NOT NULL GROUP BY ALL
"""

CORRELATION_MATRIX_SQL = f"WITH {ENGINEERED_CTE}\n" + union_all(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_pairs,
        CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS r
    FROM engineered WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product(CORRELATED_COLUMNS, repeat=2)
)

AVAILABILITY_BY_MONTH_SQL = f"""
WITH {PRICED_CTE}, {MONTHS}
SELECT month_no, month_name, count(availability_365) AS n_values, median(availability_365) AS median_availability
FROM months LEFT JOIN priced ON month_no = month({day("last_scraped")}) GROUP BY ALL
"""

_WEEKDAY_COUNTS = ", ".join(
    f"sum((isodow(reviewed) = {day_no})::INT)::BIGINT AS {name}"
    for day_no, name in enumerate(WEEKDAY_NAMES, start=1)
)
REVIEW_HEATMAP_SQL = f"""
WITH {PRICED_CTE}, {MONTHS}, reviews AS (SELECT {day("last_review")} AS reviewed FROM priced)
SELECT month_no, month_name, {_WEEKDAY_COUNTS}
FROM months LEFT JOIN reviews ON month_no = month(reviewed)
WHERE (SELECT count(reviewed) FROM reviews) >= 100 GROUP BY ALL
"""

AMENITY_WORD_WEIGHTS_SQL = rf"""
WITH {PRICED_CTE},
runs AS (
    SELECT unnest(regexp_extract_all(translate(lower(amenities), '{{}}"', ''), '[\pL\pN_'']+')) AS run FROM priced),
words AS (
    SELECT regexp_replace(ltrim(run, ''''), '''s$', '') AS word, count(*) AS n FROM runs
    WHERE NOT regexp_full_match(word, '\pN*|a|an|and|at|by|for|in|of|on|or|own|the|to|with') GROUP BY word),
merged AS (
    SELECT if(word LIKE '%s' AND word NOT LIKE '%ss' AND word[:-2] IN (SELECT word FROM words), word[:-2], word)
        AS word, n
    FROM words)
SELECT word, sum(n)::BIGINT AS n_uses, sum(n) / max(sum(n)) OVER () AS weight
FROM merged GROUP BY word ORDER BY n_uses DESC, word LIMIT 200
"""

TOP_HOST_SHARE_SQL = f"""
WITH {PRICED_CTE}, {ranked_hosts_cte("priced")}
SELECT rank_no::INT AS rank_no, host_id, 'H' || host_id AS label, n_listings, cum_share_pct
FROM hosts WHERE rank_no <= 20
"""

HOST_CONCENTRATION_CURVE_SQL = (
    f"WITH {PRICED_CTE}, {ranked_hosts_cte('priced')} SELECT * FROM hosts"
)

PROJECT_LISTINGS_SQL = f"""
WITH {PRICED_CTE} SELECT id, {_X} AS x_m, {_Y} AS y_m, {_IN_BBOX} AS in_box FROM priced WHERE {_PROJECTABLE}
"""

HEXBIN_MEAN_PRICE_SQL = f"""
WITH {CLIPPED_CTE}, {_hexbin_ctes("clipped")}
SELECT hx, hy, x0 + dx * hx / 160 AS x_m, y0 + dy * hy / 92 AS y_m, count(*) AS n_listings, avg(price) AS mean_price
FROM hexagons GROUP BY ALL HAVING count(*) >= 4
"""

HEXBIN_MEDIAN_BY_ROOM_TYPE_SQL = f"""
WITH {PRICED_CTE}, {_hexbin_ctes("priced")}
SELECT room_type, hx, hy, count(*) AS n_listings, median(price) AS median_price
FROM hexagons WHERE room_type IS NOT NULL GROUP BY ALL HAVING count(*) >= 4
"""

ROOM_TYPE_PRICE_RATIO_SQL = f"""
WITH {PRICED_CTE}, homes AS (FROM priced WHERE room_type = 'Entire home/apt'),
equivalents AS (SELECT borough, accommodates, median(price) AS home_price FROM homes GROUP BY ALL)
SELECT room_type, count(*) AS n_listings, median(price) AS median_price,
    median(price) / (SELECT median(price) FROM homes) AS ratio,
    count(home_price) AS n_matched, median(price / home_price) AS matched_ratio
FROM priced LEFT JOIN equivalents USING (borough, accommodates) WHERE room_type IS NOT NULL GROUP BY room_type
"""

BOROUGH_PRICE_PREMIUM_SQL = f"""
WITH {PRICED_CTE},
compared AS (SELECT *, price / median(price) OVER (PARTITION BY room_type, accommodates) AS ratio FROM priced)
SELECT borough, count(*) AS n_listings, median(price) AS median_price,
    rank() OVER (ORDER BY round(median(price), 4) DESC)::INT AS rank_no, median(ratio) AS like_for_like
FROM compared WHERE borough IS NOT NULL GROUP BY borough
"""

PRICE_BY_DEMAND_AND_RECENCY_SQL = f"""
WITH {CLIPPED_CTE},
bands AS (
    SELECT 'availability_30' AS factor, availability_30 AS band, price FROM clipped
    UNION ALL
    SELECT 'review_age', floor((DATE '2025-07-01' - {day("last_review")}) / 30)::INT, price FROM clipped)
SELECT factor, band, count(*) AS n_listings, avg(price) AS mean_price, median(price) AS median_price
FROM bands WHERE band IS NOT NULL GROUP BY ALL
"""

GUEST_PREMIUM_BY_BOROUGH_SQL = f"""
WITH {CLIPPED_CTE}
SELECT borough, room_type, count(*) AS n_listings,
    CASE WHEN count(DISTINCT accommodates) > 1 THEN regr_slope(price, accommodates) END AS per_guest,
    CASE WHEN count(DISTINCT accommodates) > 1 THEN regr_intercept(price, accommodates) END AS intercept,
    CASE WHEN count(DISTINCT accommodates) > 1 AND count(DISTINCT price) > 1 THEN regr_r2(price, accommodates) END AS r2
FROM clipped WHERE accommodates IS NOT NULL GROUP BY ALL
"""
