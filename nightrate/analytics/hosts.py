"""Host market share. Hosts are ranked by listing count descending, with ties broken by ascending id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat, count, desc, lit

from nightrate.functions.numeric import percent
from nightrate.operators.ranking import top_rows, with_running_totals
from nightrate.plans.staging import checkpoint_and_measure

TOP_HOSTS = 20


def count_listings_by_host(listings: DataFrame) -> DataFrame:
    """Return `n_listings` per host. With partial aggregation, even a skewed host shuffles only one row per task."""
    return (
        listings.filter(col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(count("*").alias("n_listings"))
    )


def get_top_hosts(
    host_counts: DataFrame, n: int = TOP_HOSTS, n_total: int | None = None
) -> DataFrame:
    """Return the top `n` hosts with their cumulative share of `n_total`, which defaults to the sum of `host_counts`."""
    total_listings = (
        host_counts.agg(F.sum("n_listings")).scalar() if n_total is None else n_total
    )
    return top_rows(
        host_counts, n, _host_rank_order(), {"cum_listings": col("n_listings")}
    ).select(
        "rank_no",
        "host_id",
        concat(lit("H"), col("host_id").cast("string")).alias("label"),
        "n_listings",
        percent(col("cum_listings"), total_listings).alias("cum_share_pct"),
    )


def top_hosts(listings: DataFrame) -> DataFrame:
    """Build the table for the host market share figure."""
    return get_top_hosts(count_listings_by_host(listings))


def compute_concentration_curve(listings: DataFrame) -> DataFrame:
    """Rank all hosts and compute the cumulative share of listings and of hosts at each rank."""
    host_counts = checkpoint_and_measure(count_listings_by_host(listings))
    totals = {"rank_no": lit(1), "cum_listings": col("n_listings")}
    return with_running_totals(host_counts, totals, _host_rank_order()).withColumns(
        {
            "cum_share_pct": percent(
                col("cum_listings"), host_counts.frame.agg(F.sum("n_listings")).scalar()
            ),
            "host_share_pct": percent(col("rank_no"), host_counts.n_rows),
        }
    )


def _host_rank_order() -> list[Column]:
    return [desc("n_listings"), asc("host_id")]
