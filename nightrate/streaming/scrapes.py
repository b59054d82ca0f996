"""Streaming jobs over the listing scrape feed. Duplicates are counted once, and late records are never dropped."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, sqrt, to_date, trunc, try_divide, when

from nightrate.analytics.hosts import TOP_HOSTS, count_listings_by_host, get_top_hosts
from nightrate.functions.dates import DEFAULT_AS_OF
from nightrate.functions.parsing import parse_price
from nightrate.models.base import PriceModel
from nightrate.operators.distribution import Distribution
from nightrate.plans.joins import join_null_safe
from nightrate.plans.limits import create_small_dataframe
from nightrate.plans.staging import checkpoint
from nightrate.preparation import cleaning
from nightrate.preparation.features import FeatureStatistics
from nightrate.preparation.merging import SCRAPE_ORDER, newest_visits
from nightrate.sources import files, schemas
from nightrate.sources.publishing import publish, published_versions
from nightrate.sources.tables import LISTINGS_TABLE, QUARANTINE_TABLE
from nightrate.streaming.base import StreamJob, deduplicate_stream
from nightrate.streaming.tables import COMPACT_EVERY, sum_by

MAX_CANDIDATE_HOSTS = 500

_HOST_COUNTS_SCHEMA = "host_id bigint, n_listings bigint"
_RANKING_FILE = "standings.json"


class CleanScrapesJob(StreamJob):
    """Append cleaned records with a valid price to `records`, and the rest to `quarantine` with a rejection reason."""

    source_columns = schemas.SCRAPE_FEED_SCHEMA

    def __init__(
        self, spark: SparkSession, work_dir: str, as_of: date = DEFAULT_AS_OF
    ) -> None:
        super().__init__(spark, work_dir)
        self.as_of = as_of
        self.records = self.table("records")
        self.quarantine = self.table(QUARANTINE_TABLE)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, "record_id")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        cleaned_df = cleaning.with_review_recency(cleaning.clean(batch_df), self.as_of)
        self.records.add(
            cleaned_df.withColumn("scrape_day", to_date("scraped_at")), batch_no
        )
        self.quarantine.add(
            cleaning.get_rejected_prices(batch_df, keys=["record_id", "id"]), batch_no
        )

    def result(self) -> DataFrame:
        return self.records.read()


class LatestListingsJob(StreamJob):
    """Maintain the latest record per listing. The merge is order-independent, so no streaming state is needed."""

    source_columns = schemas.SCRAPE_FEED_SCHEMA

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(spark, work_dir)
        self.listings = self.table(LISTINGS_TABLE, merge=newest_visits)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return cleaning.with_numeric_price(stream_df).withColumn(
            "scrape_day", to_date("scraped_at")
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.listings.add(newest_visits(batch_df), batch_no)

    def result(self) -> DataFrame:
        return self.listings.read()


class MonthlyKpisJob(StreamJob):
    """Maintain price and availability KPIs by scrape month and borough.

    Partial aggregates are stored per `availability_365` value, so they are mergeable and still give an exact median.
    """

    source_columns = schemas.SCRAPE_FEED_SCHEMA
    _KEYS = ("month_start", "borough")

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(spark, work_dir)
        self.totals = self.table(
            "totals", merge=lambda df: self._add_up(df, "availability_365")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        borough = col(cleaning.BOROUGH).alias("borough")
        records_df = stream_df.select(
            "record_id", _month_start(), borough, "availability_365", "price"
        )
        return deduplicate_stream(records_df, "record_id")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        valid_price = when(col("price") > 0, col("price"))
        records_df = batch_df.withColumn(
            "price", parse_price(col("price"))
        ).withColumns(
            {
                "n_records": lit(1),
                "n_priced": valid_price.isNotNull().cast("int"),
                **dict.fromkeys(("total_price", "min_price", "max_price"), valid_price),
            }
        )
        self.totals.add(self.totals.merge(records_df), batch_no)

        totals_df = self.totals.unmerged()
        medians_df = Distribution.of(
            totals_df, "availability_365", self._KEYS, "n_records"
        ).summary(median_availability=0.5)
        kpis_df = join_null_safe(
            self._add_up(totals_df), medians_df, self._KEYS
        ).select(
            *self._KEYS,
            "n_records",
            "n_priced",
            try_divide("total_price", "n_priced").alias("mean_price"),
            "min_price",
            "max_price",
            "median_availability",
        )
        self.publish_result(kpis_df, batch_no)

    def _add_up(self, totals_df: DataFrame, *extra_keys: str) -> DataFrame:
        return totals_df.groupBy(*self._KEYS, *extra_keys).agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_records", "n_priced", "total_price")
            ],
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )


class ModelErrorJob(StreamJob):
    """Score records with a valid price and maintain the model's monthly error metrics.

    Prices are clipped using `statistics`. Features missing from a scrape are imputed with the model's fill values.
    """

    source_columns = schemas.SCRAPE_FEED_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        model: PriceModel,
        statistics: FeatureStatistics,
    ) -> None:
        super().__init__(spark, work_dir)
        self.model = model
        self.statistics = statistics
        self.totals = self.table("totals", merge=sum_by("month_start"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(cleaning.filter_valid_prices(stream_df), "record_id")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        residual = self.statistics.clipped("price") - col("predicted")
        errors_df = self.model.predict(batch_df, self.model.inputs.typical).select(
            _month_start(),
            lit(1).alias("n_records"),
            residual.alias("error"),
            F.abs(residual).alias("absolute_error"),
            (residual * residual).alias("squared_error"),
        )
        self.totals.add(self.totals.merge(errors_df), batch_no)
        n_records = col("n_records")
        monthly_metrics_df = self.totals.read().select(
            "month_start",
            n_records,
            (col("error") / n_records).alias("bias"),
            (col("absolute_error") / n_records).alias("mae"),
            sqrt(col("squared_error") / n_records).alias("rmse"),
        )
        self.publish_result(monthly_metrics_df, batch_no)


class TopHostsJob(StreamJob):
    """Rank hosts by listing count, seeded from `listings` and updated as listings are added or change owner.

    Each batch looks up owners only for its own listings, and listing counts only for the affected hosts.
    The ranking is computed from a bounded list of candidates that are known to outrank all other hosts. All hosts
    are rescanned only when too few candidates remain to fill the ranking.
    """

    source_columns = schemas.SCRAPE_FEED_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        listings: DataFrame,
        max_candidates: int = MAX_CANDIDATE_HOSTS,
    ) -> None:
        super().__init__(spark, work_dir)
        self.listings = listings
        self.n_contenders = max(max_candidates, TOP_HOSTS)
        self.owners = self.table("owners", merge=newest_visits, key="id")
        self.sizes = self.table("host_sizes", merge=sum_by("host_id"), key="host_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("id", "host_id", *SCRAPE_ORDER)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        if batch_no == 1:
            # Seed part 0 from the listings file. Its rows have no scrape timestamp, so any feed record supersedes them.
            self.owners.add(
                batch_df.limit(0).unionByName(
                    self.listings.select("id", "host_id"), True
                ),
                0,
            )
            self.sizes.add(count_listings_by_host(self.listings), 0)
        latest_df = checkpoint(newest_visits(batch_df))
        previous_df = checkpoint(self.owners.rows_for(latest_df, up_to=batch_no - 1))
        retractions_df = count_listings_by_host(previous_df).withColumn(
            "n_listings", -col("n_listings")
        )
        deltas_df = self.sizes.merge(
            count_listings_by_host(
                newest_visits(previous_df.unionByName(latest_df))
            ).union(retractions_df)
        )
        deltas_df = checkpoint(deltas_df.filter(col("n_listings") != 0))
        self.sizes.add(deltas_df, batch_no)
        self.owners.add(latest_df, batch_no)

        ranking = self._updated_standings(
            deltas_df, batch_no
        ) or self._counted_standings(batch_no)
        with publish(self.spark, self._standings_dir(batch_no), batch_no) as output_dir:
            files.write_json(self.spark, f"{output_dir}/{_RANKING_FILE}", ranking)
        candidates_df = create_small_dataframe(
            self.spark, ranking["contenders"], _HOST_COUNTS_SCHEMA
        )
        self.publish_result(
            get_top_hosts(candidates_df, n_total=ranking["n_total"]).drop("label"),
            batch_no,
        )

    def _standings_dir(self, batch_no: int) -> str:
        """Return a batch's ranking directory. Each holds only a few batches, so a lookup never lists all of them."""
        return f"{self.work_dir}/standings/group{batch_no // COMPACT_EVERY}"

    def _updated_standings(self, deltas_df: DataFrame, batch_no: int) -> dict | None:
        """Apply the deltas to the previous batch's ranking. Return None if it is missing or too few candidates remain."""
        previous_dir = published_versions(
            self.spark, self._standings_dir(batch_no - 1)
        ).get(batch_no - 1)
        if previous_dir is None:
            return None
        previous = files.read_json(self.spark, f"{previous_dir}/{_RANKING_FILE}")
        unchanged_df = create_small_dataframe(
            self.spark, previous["contenders"], _HOST_COUNTS_SCHEMA
        ).join(deltas_df, "host_id", "anti")
        host_counts_df = unchanged_df.union(
            self.sizes.rows_for(deltas_df, up_to=batch_no)
        )
        n_total = previous["n_total"] + (
            deltas_df.agg(F.sum("n_listings")).first()[0] or 0
        )
        ranking = self._standings(host_counts_df, n_total, previous["cutoff"])
        return (
            ranking
            if len(ranking["contenders"]) >= TOP_HOSTS or not ranking["cutoff"]
            else None
        )

    def _counted_standings(self, batch_no: int) -> dict:
        host_counts_df = self.sizes.read(up_to=batch_no)
        return self._standings(
            host_counts_df, host_counts_df.agg(F.sum("n_listings")).first()[0] or 0
        )

    def _standings(
        self,
        host_counts_df: DataFrame,
        n_total: int,
        cutoff: Sequence[int] | None = None,
    ) -> dict:
        """Select the top candidates down to `cutoff`, a (host_id, n_listings) pair that outranks all other hosts."""
        ranked_df = host_counts_df.filter(col("n_listings") > 0).orderBy(
            desc("n_listings"), "host_id"
        )
        candidates = [
            (host_id, n_listings)
            for host_id, n_listings in ranked_df.take(self.n_contenders)
            if not cutoff or (-n_listings, host_id) <= (-cutoff[1], cutoff[0])
        ]
        cutoff = candidates[-1] if len(candidates) == self.n_contenders else cutoff
        return {"n_total": n_total, "cutoff": cutoff, "contenders": candidates}


def _month_start() -> Column:
    return trunc(to_date("scraped_at"), "month").alias("month_start")
