"""Price driver analysis: room type, location, demand, review age and capacity. Input listings must have a price."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, floor, lit, when

from nightrate.functions.dates import DEFAULT_AS_OF
from nightrate.functions.parsing import parse_date
from nightrate.operators.correlation import pearson, slope
from nightrate.operators.distribution import Distribution
from nightrate.operators.ranking import with_rank
from nightrate.plans.joins import lookup_join
from nightrate.preparation.cleaning import BOROUGH
from nightrate.preparation.encoding import ENTIRE_HOME

REVIEW_AGE_BAND_DAYS = 30


def compute_room_type_ratios(
    listings: DataFrame, base_type: str = ENTIRE_HOME
) -> DataFrame:
    """Compute each room type's median price relative to `base_type`, overall and against matched peers.

    A listing's peers are the base-type listings with the same borough and capacity. Matching controls for
    differences in size and location between rooms and entire homes.
    """
    prices = _prices_by_segment(listings.filter(col("room_type").isNotNull()))
    is_base = col("room_type") == base_type
    join_keys = ["borough", "accommodates"]
    peers = prices.summary(peer_price=0.5).filter(is_base).dropna(subset=join_keys)
    room_type_stats = _compare_medians_to_peers(prices, "room_type", peers, join_keys)
    baseline = room_type_stats.filter(is_base).select(
        col("median_price").alias("base_price")
    )
    return lookup_join(room_type_stats, baseline, keys=(), how="left").select(
        "room_type",
        "n_listings",
        "median_price",
        (col("median_price") / col("base_price")).alias("ratio"),
        "n_matched",
        "matched_ratio",
    )


def compute_borough_premiums(listings: DataFrame) -> DataFrame:
    """Rank boroughs by median price. `like_for_like` is the median ratio of a listing's price to the citywide
    median for the same room type and capacity."""
    prices = _prices_by_segment(listings)
    join_keys = ["room_type", "accommodates"]
    peers = prices.regroup(join_keys).summary(peer_price=0.5)
    borough_stats = _compare_medians_to_peers(
        prices, "borough", peers, join_keys
    ).filter(col("borough").isNotNull())
    return with_rank(borough_stats, "rank_no", F.round("median_price", 4)).select(
        "borough",
        "n_listings",
        "median_price",
        "rank_no",
        col("matched_ratio").alias("like_for_like"),
    )


def aggregate_by_demand_and_recency(
    listings: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute mean and median price by 30-day availability, and by age of the latest review in 30-day bands."""
    review_age = datediff(lit(as_of), parse_date(col("last_review")))
    bands = listings.select(
        "price",
        "availability_30",
        floor(review_age / REVIEW_AGE_BAND_DAYS).cast("int").alias("review_age"),
    ).unpivot("price", ["availability_30", "review_age"], "factor", "band")
    return (
        Distribution.of(
            bands.filter(col("band").isNotNull()), "price", ["factor", "band"]
        )
        .summary(median_price=0.5)
        .withColumnsRenamed({"n_rows": "n_listings", "mean": "mean_price"})
        .select("factor", "band", "n_listings", "mean_price", "median_price")
    )


def fit_guest_premiums(listings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on capacity per borough and room type, in a single aggregation."""
    per_guest = slope("accommodates", "price")
    return (
        listings.filter(col("accommodates").isNotNull())
        .groupBy(col(BOROUGH).alias("borough"), "room_type")
        .agg(
            count("*").alias("n_listings"),
            per_guest.alias("per_guest"),
            (avg("price") - per_guest * avg("accommodates")).alias("intercept"),
            F.pow(pearson("accommodates", "price"), 2).alias("r2"),
        )
    )


def _prices_by_segment(listings: DataFrame) -> Distribution:
    df = listings.withColumnRenamed(BOROUGH, "borough")
    return Distribution.of(df, "price", ["borough", "room_type", "accommodates"])


def _compare_medians_to_peers(
    prices: Distribution, group_col: str, peers: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Compute the median price and median price-to-`peer_price` ratio per group, with their counts.

    The join input is pre-aggregated to one row per segment and distinct price, rather than one per listing.
    """
    ratios = lookup_join(
        prices.counts.frame, peers.select(*join_keys, "peer_price"), join_keys, "left"
    ).select(
        group_col,
        "weight",
        col("value").alias("price"),
        (col("value") / col("peer_price")).alias("ratio"),
    )
    measures = ratios.unpivot(
        [group_col, "weight"], ["price", "ratio"], "measure", "amount"
    )

    def pivot_statistic(measure: str, statistic: str) -> Column:
        return F.max(when(col("measure") == measure, col(statistic)))

    return (
        Distribution.of(measures, "amount", [group_col, "measure"], "weight")
        .summary(median=0.5)
        .groupBy(group_col)
        .agg(
            pivot_statistic("price", "n_values").alias("n_listings"),
            pivot_statistic("price", "median").alias("median_price"),
            pivot_statistic("ratio", "n_values").alias("n_matched"),
            pivot_statistic("ratio", "median").alias("matched_ratio"),
        )
    )
