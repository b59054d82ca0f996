"""DuckDB reference SQL for the final results of the streaming queries, over views named after the tables.

The statements favour readability over speed. The tests compare the Spark results against them.
"""

from nightrate.analytics.sql import ranked_hosts_cte
from nightrate.preparation.sql import (
    CLIPPED_CTE,
    LATEST_RECORDS_CTE,
    RECORDS_CTE,
    clipped,
)
from nightrate.scoring.sql import REQUEST_PREDICTIONS_CTE, ERROR_METRICS, scored_cte

_MONTH_START = "date_trunc('month', scraped_at)::DATE AS month_start"

STREAM_CLEAN_SCRAPES_SQL = f"""
WITH {RECORDS_CTE}
SELECT record_id, id, scraped_at::DATE AS scrape_day, price, bathrooms, no_review_flag, days_since_review
FROM records WHERE price > 0
"""

STREAM_LATEST_LISTINGS_SQL = f"""
WITH {LATEST_RECORDS_CTE}
SELECT id, record_id, scraped_at::DATE AS scrape_day, host_id, room_type, price, availability_365 FROM newest
"""

STREAM_MONTHLY_KPIS_SQL = f"""
WITH {RECORDS_CTE}
SELECT {_MONTH_START}, borough, count(*) AS n_records, count(*) FILTER (price > 0) AS n_priced,
    avg(price) FILTER (price > 0) AS mean_price, min(price) FILTER (price > 0) AS min_price,
    max(price) FILTER (price > 0) AS max_price, median(availability_365) AS median_availability
FROM records GROUP BY ALL
"""

STREAM_TOP_HOSTS_SQL = f"""
WITH {LATEST_RECORDS_CTE},
owners AS (SELECT host_id FROM newest UNION ALL SELECT host_id FROM raw_listings ANTI JOIN newest USING (id)),
{ranked_hosts_cte("owners")}
SELECT rank_no::INT AS rank_no, host_id, n_listings, cum_share_pct FROM hosts WHERE rank_no <= 20
"""

STREAM_MODEL_ERROR_SQL = f"""
WITH RECURSIVE {CLIPPED_CTE}, {RECORDS_CTE},
observed AS (
    SELECT records.* REPLACE ({clipped("price", "price_bounds")} AS price)
    FROM records, bounds WHERE records.price > 0),
{scored_cte("observed", "record_id")}
SELECT {_MONTH_START}, count(*) AS n_records, {ERROR_METRICS} FROM scored GROUP BY ALL
"""

STREAM_PRICE_REQUESTS_SQL = f"""
WITH RECURSIVE {REQUEST_PREDICTIONS_CTE}
SELECT requested_at::DATE AS request_day, count(*) AS n_requests, count(*) FILTER (NOT accepted) AS n_rejected,
    avg(predicted_price) AS mean_price, max(predicted_price) AS max_price
FROM answers GROUP BY ALL
"""
