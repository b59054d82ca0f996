"""Jobs that publish analytics tables."""

import logging
import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from nightrate.analytics.figures import FIGURES, FigureSource
from nightrate.analytics.prices import CORRELATED_COLUMNS
from nightrate.analytics.replication import COPIES, replicate, summarise_corpus
from nightrate.functions.columns import get_missing_columns, column, get_present_columns
from nightrate.operators.distribution import Distribution
from nightrate.plans.limits import create_small_dataframe
from nightrate.plans.staging import stage_table
from nightrate.preparation.cleaning import clean, drop_leakage_columns
from nightrate.preparation.encoding import ROOM_TYPE_PREFIX, with_room_type
from nightrate.preparation.features import FeatureStatistics
from nightrate.preparation.jobs import load_listings
from nightrate.sources import files
from nightrate.sources.publishing import publish
from nightrate.sources.tables import (
    is_engineered,
    read_listings,
    write_table,
    write_tables,
)

logger = logging.getLogger(__name__)

FIGURE_INDEX_TABLE = "index"


def export_figures(spark: SparkSession, data_path: str, output_dir: str) -> DataFrame:
    """Publish all figure tables as `figNN_<name>`, from a raw or feature-engineered listings table.

    Figures with missing columns or too few usable listings are skipped; the rest are still written.
    Returns the published `index` table with each figure's usable listing count, skipped flag and missing columns.
    """
    listings = _prepare_figure_listings(load_listings(spark, data_path))
    source = FigureSource(
        listings,
        Distribution.of(
            listings, "price", get_present_columns(listings, ["room_type"])
        ),
    )
    missing_columns = {
        figure.number: get_missing_columns(listings, figure.columns)
        for figure in FIGURES
    }
    [usable_counts] = listings.agg(
        *[
            count_if(lit(False) if missing_columns[figure.number] else figure.usable())
            for figure in FIGURES
        ]
    ).collect()
    index, tables = [], {}
    for figure, n_listings in zip(FIGURES, usable_counts, strict=True):
        skipped = n_listings < figure.min_listings
        index.append(
            (figure.number, n_listings, skipped, missing_columns[figure.number])
        )
        if skipped:
            logger.warning(
                "figure %d skipped: %d usable listings, absent columns %s",
                figure.number,
                n_listings,
                missing_columns[figure.number],
            )
        else:
            for name, build_table in figure.tables.items():
                tables[f"fig{figure.number:02d}_{name}"] = partial(build_table, source)

    with publish(spark, output_dir) as folder:
        write_tables(spark, folder, tables)
        schema = "figure_no int, n_listings bigint, skipped boolean, absent_columns array<string>"
        return write_table(
            create_small_dataframe(spark, index, schema).coalesce(1),
            f"{folder}/{FIGURE_INDEX_TABLE}",
        )


def benchmark_aggregation(
    spark: SparkSession, input_path: str, output_dir: str, copies: int = COPIES
) -> DataFrame:
    """Publish a `corpus` of replicated cleaned listings, its `summary`, and the aggregation time in `timing.json`."""
    with publish(spark, output_dir) as folder:
        corpus = write_table(
            replicate(clean(read_listings(spark, input_path)), copies),
            f"{folder}/corpus",
        )
        start_time = time.perf_counter()
        summary = write_table(summarise_corpus(corpus), f"{folder}/summary")
        timing = {
            "seconds": time.perf_counter() - start_time,
            "copies": copies,
            "n_rows": corpus.count(),
        }
        logger.info("summarised %(n_rows)d rows in %(seconds).2f s", timing)
        files.write_json(spark, f"{folder}/timing.json", timing)
    return summary


def _prepare_figure_listings(listings: DataFrame) -> DataFrame:
    """Return the engineered columns the figures require, staged so the source is read and parsed only once."""
    required = {
        *CORRELATED_COLUMNS,
        *(name for figure in FIGURES for name in figure.columns),
    }
    cleaned = clean(drop_leakage_columns(listings))
    projection = [
        column(name)
        for name in cleaned.columns
        if name in required or name.startswith(ROOM_TYPE_PREFIX)
    ]
    staged = with_room_type(stage_table(cleaned.select(projection), "figure-listings"))
    return (
        staged
        if is_engineered(listings)
        else FeatureStatistics.fit(staged).transform(staged)
    )
