"""Data preparation queries over a data folder. Jobs run from here publish to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from nightrate.functions.hashing import split_name
from nightrate.plans.staging import new_scratch_path
from nightrate.preparation import audits, jobs, loading
from nightrate.preparation.cleaning import BOROUGH, clean, filter_valid_prices
from nightrate.preparation.splitting import SCALED_COLUMNS, with_exact_holdout
from nightrate.sources.data_folder import DataFolder

_CLIPPED_COLUMNS = ("price", "accommodates", "bathrooms", "review_scores_rating")


def preprocess_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engineered features of every priced listing."""
    engineered = jobs.preprocess(
        spark,
        DataFolder(spark, data_dir).listings_path,
        new_scratch_path(spark, "engineered"),
    )
    return engineered.select(
        "id",
        *_CLIPPED_COLUMNS,
        "no_review_flag",
        "days_since_review",
        "price_per_person",
        "property_major",
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with a valid price, with prices and bathrooms parsed as numbers."""
    cleaned = jobs.clean_file(
        spark,
        DataFolder(spark, data_dir).listings_path,
        new_scratch_path(spark, "cleaned"),
    )
    borough = col(BOROUGH).alias("borough")
    return cleaned.select(
        "id",
        "price",
        "bathrooms",
        "host_id",
        borough,
        "room_type",
        "accommodates",
        "last_review",
    )


def price_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that fail price validation, each with its rejection reason."""
    return jobs.validate_prices(
        spark,
        DataFolder(spark, data_dir).listings_path,
        new_scratch_path(spark, "rejected"),
    )


def load_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's load status or rejection reason, and its listing count."""
    return loading.load_uploads(
        spark,
        DataFolder(spark, data_dir).uploads_path,
        new_scratch_path(spark, "loaded"),
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings as CSV and read them back."""
    exported = jobs.export_csv(
        spark,
        DataFolder(spark, data_dir).listings_path,
        new_scratch_path(spark, "exported"),
    )
    return exported.select(
        "id",
        "name",
        "description",
        "amenities",
        "price",
        "last_review",
        "host_id",
        "latitude",
        "accommodates",
    )


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and price range after each stage from loading to splitting."""
    return audits.audit_stage_counts(DataFolder(spark, data_dir).listings())


def impute_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review scores of the priced listings, with nulls imputed using the column median."""
    return audits.audit_review_score_imputation(
        clean(DataFolder(spark, data_dir).listings())
    )


def clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact outlier bounds and the number of clipped values for each clipped column."""
    return audits.audit_clipping(clean(DataFolder(spark, data_dir).listings()))


def property_type_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank property types by frequency, grouping all but the top ten into one bucket."""
    return audits.audit_property_buckets(clean(DataFolder(spark, data_dir).listings()))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indicators for each priced listing."""
    return jobs.encode_categories(
        spark,
        DataFolder(spark, data_dir).listings_path,
        new_scratch_path(spark, "encoded"),
    )


def indicator_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse one-hot vector, including `host_id`, of each priced listing and each scrape record."""
    data = DataFolder(spark, data_dir)
    vectors = jobs.encode_vectors(
        spark, data.listings_path, data.feed_path, new_scratch_path(spark, "vectors")
    )
    return vectors.withColumn(
        "positions", array_join(col("positions").cast("array<string>"), ",")
    )


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's modelling role, non-null count and range."""
    return jobs.select_features(
        spark,
        DataFolder(spark, data_dir).listings_path,
        new_scratch_path(spark, "selected"),
    )


def split_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced listing's split and its features, standardised with training set statistics."""
    scaled = jobs.split_and_scale_file(
        spark,
        DataFolder(spark, data_dir).listings_path,
        new_scratch_path(spark, "sets"),
    )
    z_scores = [
        (col(name) if name in scaled.columns else lit(None))
        .cast("double")
        .alias(f"{name}_z")
        for name in SCALED_COLUMNS
    ]
    return scaled.select("id", "split", "price", *z_scores)


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrape record's features standardised by the saved scaler, along with their inverse transform."""
    data = DataFolder(spark, data_dir)
    sets_dir = new_scratch_path(spark, "sets")
    jobs.split_and_scale_file(spark, data.listings_path, sets_dir)
    scaled = jobs.scale_scrapes(
        spark, sets_dir, data.feed_path, new_scratch_path(spark, "scaled")
    )
    z_scores = {f"{name}_z": col(name) for name in SCALED_COLUMNS}
    unscaled = jobs.load_scaler(spark, sets_dir).inverse(scaled.withColumns(z_scores))
    return unscaled.select(
        "record_id",
        "id",
        *z_scores,
        *[col(name).alias(f"{name}_back") for name in SCALED_COLUMNS],
    )


def exact_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the priced listings into a seeded test set of exactly 20% and five equal folds of the remainder."""
    return with_exact_holdout(
        filter_valid_prices(DataFolder(spark, data_dir).listings()).select(
            "id", "price"
        ),
        "id",
    )


def train_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of all priced listings, engineered with statistics fitted on the training rows only."""
    listings_path = DataFolder(spark, data_dir).listings_path
    engineered = jobs.preprocess(
        spark,
        listings_path,
        new_scratch_path(spark, "engineered"),
        fit_on_training_rows=True,
    )
    return engineered.select(
        "id", split_name(col("id")).alias("split"), *_CLIPPED_COLUMNS, "property_major"
    )


def transform_new_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of new scrape records, engineered with saved statistics fitted on the listing file."""
    data = DataFolder(spark, data_dir)
    fitted_dir = new_scratch_path(spark, "fitted")
    jobs.fit_features(spark, data.listings_path, fitted_dir)
    records = jobs.transform_scrapes(spark, fitted_dir, data.feed_path)
    return records.select(
        "record_id", "id", *_CLIPPED_COLUMNS, "property_major", "borough_no"
    )


def merge_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scrape feed and return each listing's latest values and merge action (kept, updated or inserted)."""
    data = DataFolder(spark, data_dir)
    merged = jobs.merge_feed(
        spark, data.listings_path, data.feed_path, new_scratch_path(spark, "merged")
    )
    return merged.select(
        "id",
        "action",
        "record_id",
        "last_scraped",
        "host_id",
        "price",
        "room_type",
        "availability_365",
        "name",
    )
