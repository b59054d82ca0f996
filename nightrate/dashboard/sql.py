"""Reference implementations of the dashboard queries in DuckDB SQL, run against views named after the tables.

The statements favor readability over performance. Tests compare the Spark query results against them.
"""

from nightrate.analytics.sql import MONTHS, price_bins_cte, room_type_box_stats_cte
from nightrate.preparation.sql import PRICED_CTE, day

_VIEW = f"""{PRICED_CTE},
viewed AS (SELECT *, monthname({day("last_scraped")}) AS month_name, month({day("last_scraped")}) AS month_no
    FROM listings)"""

_SHOWN = f"""{_VIEW},
shown AS (
    SELECT filter_id, viewed.* FROM saved_filters JOIN viewed
    ON (coalesce(len(boroughs), 0) = 0 OR list_contains(boroughs, borough))
        AND (coalesce(len(months), 0) = 0 OR list_contains(months, month_name))
        AND (coalesce(len(room_types), 0) = 0 OR list_contains(room_types, room_type)))"""

FILTER_OPTIONS_SQL = f"""
WITH {_VIEW},
choices AS (
    SELECT 'borough' AS facet, borough AS choice, NULL AS month_no FROM viewed
    UNION ALL SELECT 'month', month_name, month_no::INT FROM viewed
    UNION ALL SELECT 'room_type', room_type, NULL FROM viewed)
SELECT facet, choice, row_number() OVER (PARTITION BY facet ORDER BY choice)::INT AS order_no, month_no,
    count(*) AS n_listings
FROM choices WHERE choice IS NOT NULL GROUP BY facet, choice, month_no
"""

FILTERED_LISTINGS_SQL = f"WITH {_SHOWN} SELECT filter_id, id, price FROM shown"

DASHBOARD_KPIS_SQL = f"""
WITH {_SHOWN}
SELECT filter_id, (SELECT count(*) FROM listings) AS n_total, count(id) AS n_listings, median(price) AS median_price,
    avg(price) AS mean_price, count(DISTINCT borough) AS n_boroughs
FROM saved_filters LEFT JOIN shown USING (filter_id) GROUP BY filter_id
"""

KPI_CUBE_SQL = f"""
WITH {_VIEW}
SELECT grouping(borough) = 0 AS by_borough, grouping(month_name) = 0 AS by_month,
    grouping(room_type) = 0 AS by_room_type, borough, month_name, room_type,
    count(*) AS n_listings, count(DISTINCT borough) AS n_boroughs, median(price) AS median_price,
    avg(price) AS mean_price
FROM viewed GROUP BY CUBE (borough, month_name, room_type) HAVING count(*) > 0
"""

DASHBOARD_ROOM_TYPE_BOXES_SQL = f"""
WITH {_SHOWN}, {room_type_box_stats_cte("shown WHERE room_type IS NOT NULL", "filter_id")}
SELECT * RENAME (k AS filter_id) FROM boxes
"""

DASHBOARD_REPORT_SQL = f"""
WITH {_SHOWN}, {MONTHS}, {price_bins_cte("shown", "filter_id", 50)}
SELECT k AS filter_id, 'price' AS chart, bin_no AS slot, lo, hi, n::DOUBLE AS amount FROM bins
UNION ALL
SELECT filter_id, 'availability', month_no, NULL, NULL, median(availability_365)
FROM (SELECT filter_id, month_no FROM saved_filters, months m) LEFT JOIN shown USING (filter_id, month_no) GROUP BY ALL
"""
