"""Jobs that read a listing file and publish prepared tables. Rerunning a job fully replaces its previous output."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, when

from nightrate.errors import InputError
from nightrate.functions.columns import column, get_present_columns, require_columns
from nightrate.functions.dates import DEFAULT_AS_OF
from nightrate.functions.hashing import SEED, TEST_SHARE, is_test_row, split_name
from nightrate.plans.parallel import run_concurrently
from nightrate.plans.staging import checkpoint
from nightrate.preparation import cleaning
from nightrate.preparation.encoding import CATEGORICAL_COLUMNS, Levels, unpivot_levels
from nightrate.preparation.features import (
    FeatureStatistics,
    most_frequent_types,
    property_bucket,
)
from nightrate.preparation.merging import upsert_scrapes
from nightrate.preparation.selection import feature_columns, profile_columns
from nightrate.preparation.splitting import Scaler
from nightrate.sources import files, schemas
from nightrate.sources.listing_files import raise_on_malformed_records
from nightrate.sources.publishing import current_version, publish
from nightrate.sources.tables import (
    LISTINGS_TABLE,
    QUARANTINE_TABLE,
    is_engineered,
    read_with_schema,
    read_listings,
    read_listings_with_errors,
    write_table,
)

logger = logging.getLogger(__name__)

LEVELS_TABLE = "levels"
MALFORMED_TABLE = "malformed"
STAGES_FILE = "stages.json"
SCALER_FILE = "scaler.json"


def load_listings(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Load a listing file without the discarded columns. CSV is staged as Parquet to avoid reparsing on each pass."""
    return _select_usable_columns(read_listings(spark, path, file_format), path)


def build_model_table(listings: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Build the `preprocess` output table without writing it. Engineered input is only filtered to valid prices."""
    return fit_model_table(listings, as_of)[0]


def fit_model_table(
    listings: DataFrame, as_of: date = DEFAULT_AS_OF
) -> tuple[DataFrame, FeatureStatistics | None]:
    """Return the `build_model_table` result and its fitted statistics, which are None for engineered input."""
    cleaned = cleaning.clean(listings)
    if is_engineered(listings):
        return cleaned, None
    statistics, levels = _fit_statistics_and_levels(cleaned, as_of)
    return levels.with_indicators(statistics.transform(cleaned)), statistics


def load_model_table(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> tuple[DataFrame, FeatureStatistics | None]:
    """Run `fit_model_table` on a listing file. For engineered input, load its published statistics, if any."""
    table, statistics = fit_model_table(load_listings(spark, path), as_of)
    return table, statistics or FeatureStatistics.load(
        spark, current_version(spark, path) or path
    )


def preprocess(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    as_of: date = DEFAULT_AS_OF,
    strict: bool = False,
    fit_on_training_rows: bool = False,
    input_format: str | None = None,
    output_format: str = "parquet",
    layout: str = "columns",
) -> DataFrame:
    """Transform the raw listing file into the engineered table used for training, evaluation and charts.

    Publishes `listings` (which is returned), the rejected rows as `quarantine`, the fitted `statistics.json` and
    `levels`, and the row and column counts of each stage as `stages.json`. Malformed CSV files and records with an
    unparseable id are skipped and reported in `malformed`. With `strict`, any of those or an unparseable price fails
    the job before anything is published.

    With `fit_on_training_rows`, test rows are excluded from all fitted statistics. Indicators are columns by default,
    as training requires; `layout="vector"` writes a single sparse vector of any size instead.
    """
    source_df, errors = read_listings_with_errors(spark, input_path, input_format)
    raw = _select_usable_columns(source_df, input_path)
    if errors is not None and (strict or raw.isEmpty()):
        raise_on_malformed_records(errors)
    if strict:
        cleaning.raise_on_unparseable_prices(cleaning.get_rejected_prices(raw))
    cleaned = cleaning.clean(raw)
    fit_df = (
        cleaned.filter(~is_test_row(col("id"))) if fit_on_training_rows else cleaned
    )
    with publish(spark, output_dir) as folder:
        if errors is not None and (
            n_errors := write_table(errors, f"{folder}/{MALFORMED_TABLE}").count()
        ):
            logger.warning(
                "left out %d malformed files or records; see %s/%s",
                n_errors,
                folder,
                MALFORMED_TABLE,
            )

        def write_engineered() -> DataFrame:
            statistics, levels = _fit_and_save(fit_df, as_of, folder)
            engineered = levels.encode(statistics.transform(cleaned), layout)
            return write_table(engineered, f"{folder}/{LISTINGS_TABLE}", output_format)

        written, n_rejected = run_concurrently(
            spark,
            [
                write_engineered,
                lambda: _quarantine_rejected_prices(raw, folder).count(),
            ],
        )
        n_priced = written.count()
        stages = [
            {
                "stage": "loaded",
                "n_rows": n_priced + n_rejected,
                "n_columns": len(source_df.columns),
            },
            {"stage": "cleaned", "n_rows": n_priced, "n_columns": len(cleaned.columns)},
            {
                "stage": "engineered",
                "n_rows": n_priced,
                "n_columns": len(written.columns),
            },
        ]
        for stage in stages:
            logger.info("%(stage)s: %(n_rows)d rows, %(n_columns)d columns", stage)
        files.write_json(spark, f"{folder}/{STAGES_FILE}", stages)
    return written


def clean_file(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Publish the priced listings with numeric prices and bathrooms, without applying fitted statistics."""
    with publish(spark, output_dir) as folder:
        return write_table(
            cleaning.clean(read_listings(spark, input_path)),
            f"{folder}/{LISTINGS_TABLE}",
        )


def validate_prices(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Publish rejected listings with their reasons. With `strict`, fail afterwards if any price is unparseable."""
    with publish(spark, output_dir) as folder:
        rejected = _quarantine_rejected_prices(
            cleaning.with_id(read_listings(spark, input_path)), folder
        )
    if strict:
        cleaning.raise_on_unparseable_prices(rejected)
    return rejected


def export_csv(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Publish a listing table as CSV after reading the files back to verify the row count."""
    listings = read_listings(spark, input_path)
    observation = Observation()
    observed = listings.observe(observation, count("*").alias("rows"))
    with publish(spark, output_dir) as folder:
        exported = write_table(observed, f"{folder}/{LISTINGS_TABLE}", "csv")
        # Spark reports observed metrics asynchronously after the write, so read the files back while waiting.
        n_written, n_read = run_concurrently(
            spark, [lambda: observation.get["rows"], exported.count]
        )
        if n_written != n_read:
            raise InputError(
                f"wrote {n_written:,} listings as CSV but read {n_read:,} back"
            )
    return exported


def encode_categories(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Publish the cleaned, one-hot encoded listings and their `levels`. Return the active indicators in long format."""
    cleaned = cleaning.clean(load_listings(spark, input_path))
    require_columns(cleaned, ["property_type"], "encoding")
    bucket_stats, levels = _fit_categories(cleaned)
    with publish(spark, output_dir) as folder:
        levels, bucketed = levels.save(
            f"{folder}/{LEVELS_TABLE}"
        ), bucket_stats.with_property_major(cleaned)
        encoded = write_table(
            levels.with_indicators(bucketed), f"{folder}/{LISTINGS_TABLE}"
        )
    return levels.set_indicators(encoded, "id")


def encode_vectors(
    spark: SparkSession,
    input_path: str,
    feed_path: str,
    output_dir: str,
    variables: Sequence[str] = (*CATEGORICAL_COLUMNS, "host_id"),
) -> DataFrame:
    """Encode variables of any cardinality as one sparse vector per priced listing and per scrape record.

    Publishes the `levels` fitted on the listings, with their positions, and the `vectors` built from those saved
    levels. Returns the vectors.
    """
    cleaned = cleaning.clean(load_listings(spark, input_path))
    bucket_stats, levels = _fit_categories(cleaned, variables)

    def prepare_source(df: DataFrame, source: str, key: str) -> DataFrame:
        df = bucket_stats.with_property_major(df)
        return df.select(
            lit(source).alias("source"),
            col(key).alias("row_id"),
            *get_present_columns(df, variables),
        )

    records = prepare_source(
        read_with_schema(spark, feed_path, schemas.SCRAPE_FEED_SCHEMA),
        "scrape",
        "record_id",
    ).distinct()
    combined = prepare_source(cleaned, "listing", "id").unionByName(
        records, allowMissingColumns=True
    )
    with publish(spark, output_dir) as folder:
        bucket_stats.save(spark, folder)
        vectors = levels.save(f"{folder}/{LEVELS_TABLE}").with_vectors(combined)
        return write_table(
            vectors.select("source", "row_id", "n_positions", "positions"),
            f"{folder}/vectors",
        )


def select_features(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Publish the features and label of the priced listings, plus a `profile` of all columns. Return the profile."""
    priced = cleaning.filter_valid_prices(read_listings(spark, input_path))
    with publish(spark, output_dir) as folder:
        profile = write_table(profile_columns(priced), f"{folder}/profile")
        selected = {
            row.column_name
            for row in profile.collect()
            if row.role in ("label", "feature")
        }
        write_table(
            priced.select(
                [column(name) for name in priced.columns if name in selected]
            ),
            f"{folder}/features",
        )
    return profile


def split_and_scale_file(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Split the listings into train and test sets and standardise features with a scaler fitted on the train set.

    Publishes the label and all features under `sets/split=train` and `sets/split=test`. Also publishes `scaler.json`
    and the feature engineering `statistics.json` for use by `scale_scrapes`.
    """
    table, statistics = load_model_table(spark, input_path, as_of)
    split = split_name(col("id"), test_share, seed)
    features, scaler = run_concurrently(
        spark,
        [
            lambda: feature_columns(table, exclude=["id"]),
            lambda: Scaler.fit(table.filter(split == "train")),
        ],
    )
    scaled = scaler.transform(
        table.select("id", "price", *map(column, features), split.alias("split"))
    )
    with publish(spark, output_dir) as folder:
        scaled.write.partitionBy("split").parquet(f"{folder}/sets")
        scaler.save(spark, f"{folder}/{SCALER_FILE}")
        if statistics:
            statistics.save(spark, folder)
    return spark.read.schema(scaled.schema).parquet(f"{folder}/sets")


def load_scaler(spark: SparkSession, sets_dir: str) -> Scaler:
    """Load the scaler published by `split_and_scale_file`."""
    path = f"{current_version(spark, sets_dir) or sets_dir}/{SCALER_FILE}"
    if not files.exists(spark, path):
        raise InputError(f"no scaler has been published in {sets_dir}")
    return Scaler.load(spark, path)


def scale_scrapes(
    spark: SparkSession, sets_dir: str, feed_path: str, output_dir: str
) -> DataFrame:
    """Apply the saved feature statistics and scaler to all scrape records, priced or not, and publish `records`."""
    _, statistics = _load_published_statistics(spark, sets_dir)
    feed = read_with_schema(spark, feed_path, schemas.SCRAPE_FEED_SCHEMA).distinct()
    engineered = statistics.transform(
        cleaning.with_bathrooms(cleaning.with_numeric_price(feed))
    )
    with publish(spark, output_dir) as folder:
        return write_table(
            load_scaler(spark, sets_dir).transform(engineered), f"{folder}/records"
        )


def fit_features(
    spark: SparkSession, input_path: str, output_dir: str, as_of: date = DEFAULT_AS_OF
) -> None:
    """Fit on a listing file and publish only `statistics.json` and `levels`, for use by `transform_scrapes`."""
    with publish(spark, output_dir) as folder:
        _fit_and_save(cleaning.clean(load_listings(spark, input_path)), as_of, folder)


def transform_scrapes(
    spark: SparkSession, fitted_dir: str, feed_path: str
) -> DataFrame:
    """Transform the priced scrape records with the statistics published by `preprocess` or `fit_features`.

    Records get the same columns and indicators as the fitted listings, plus the level index of their borough.
    """
    folder, statistics = _load_published_statistics(spark, fitted_dir)
    levels = Levels.load(spark, f"{folder}/{LEVELS_TABLE}")
    records = cleaning.clean(
        read_with_schema(spark, feed_path, schemas.SCRAPE_FEED_SCHEMA)
    ).distinct()
    encoded = levels.with_indicators(statistics.transform(records))
    return levels.with_level_number(encoded, cleaning.BOROUGH, "borough_no")


def merge_feed(
    spark: SparkSession, listings_path: str, feed_path: str, output_dir: str
) -> DataFrame:
    """Upsert the scrape feed into a listing table and publish the result.

    To update a table incrementally, pass its `output_dir` as `listings_path` too.
    """
    merged = upsert_scrapes(
        read_listings(spark, listings_path),
        read_with_schema(spark, feed_path, schemas.SCRAPE_FEED_SCHEMA),
    )
    with publish(spark, output_dir) as folder:
        return write_table(merged, f"{folder}/{LISTINGS_TABLE}")


def _select_usable_columns(source_df: DataFrame, path: str) -> DataFrame:
    require_columns(source_df, ["price"], f"reading the listings in {path}")
    return cleaning.with_id(source_df).drop(*cleaning.DISCARDED_COLUMNS)


def _fit_statistics_and_levels(
    cleaned: DataFrame, as_of: date
) -> tuple[FeatureStatistics, Levels]:
    """Fit the numeric statistics and categorical levels concurrently, each in one pass."""
    fit_tasks = [
        lambda: FeatureStatistics.fit(cleaned.drop("property_type")),
        lambda: _fit_categories(cleaned),
    ]
    numeric_stats, (bucket_stats, levels) = run_concurrently(
        cleaned.sparkSession, fit_tasks
    )
    return (
        replace(
            numeric_stats,
            major_property_types=bucket_stats.major_property_types,
            as_of=as_of,
        ),
        levels,
    )


def _fit_categories(
    cleaned: DataFrame, variables: Sequence[str] = CATEGORICAL_COLUMNS
) -> tuple[FeatureStatistics, Levels]:
    """Fit the property buckets and levels. Types are counted in the same pass as the other variables, then bucketed."""
    has_types = "property_type" in cleaned.columns
    df = (
        cleaned.withColumn("property_major", col("property_type"))
        if has_types
        else cleaned
    )
    counts = checkpoint(
        unpivot_levels(df, variables).groupBy("variable", "level").count()
    )
    is_type = (col("variable") == "property_major") & lit(has_types)
    level = col("level")
    major_types = most_frequent_types(
        counts.filter(is_type).withColumnRenamed("level", "property_type")
    )
    bucketed = counts.withColumn(
        "level", when(is_type, property_bucket(level, major_types)).otherwise(level)
    )
    return FeatureStatistics({}, {}, major_types, DEFAULT_AS_OF), Levels.fit(
        bucketed, variables
    )


def _load_published_statistics(
    spark: SparkSession, fitted_dir: str
) -> tuple[str, FeatureStatistics]:
    """Return the path of a job's current output version and the feature statistics saved there."""
    folder = current_version(spark, fitted_dir)
    statistics = folder and FeatureStatistics.load(spark, folder)
    if not statistics:
        raise InputError(
            f"no fitted feature statistics have been published in {fitted_dir}"
        )
    return folder, statistics


def _fit_and_save(
    cleaned: DataFrame, as_of: date, folder: str
) -> tuple[FeatureStatistics, Levels]:
    statistics, levels = _fit_statistics_and_levels(cleaned, as_of)
    statistics.save(cleaned.sparkSession, folder)
    return statistics, levels.save(f"{folder}/{LEVELS_TABLE}")


def _quarantine_rejected_prices(listings: DataFrame, folder: str) -> DataFrame:
    return write_table(
        cleaning.get_rejected_prices(listings), f"{folder}/{QUARANTINE_TABLE}"
    )
