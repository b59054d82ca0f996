"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the output of the previous stage, and the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last preserves its input columns, regardless of their names,
and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from nightrate.llm.decontamination import drop_contaminated
from nightrate.llm.near_duplicates import drop_near_duplicates
from nightrate.llm.quality import fit_quality_model, filter_by_quality
from nightrate.llm.queries import read_table, build_standard_mix, load_training_labels
from nightrate.llm.sharding import shard_documents, write_shards
from nightrate.plans.staging import stage_table
from nightrate.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`. Drops null and blank texts."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir)
    )
    return filter_by_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null ids are dropped and repeated ids are deduplicated."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts and duplicate rows are preserved."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their targets by duplicating, keeping, truncating or dropping documents. Drops empty ones."""
    mixed = build_standard_mix(docs).documents()
    return (
        mixed.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else mixed
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to a shard, including nulls and duplicates. Adds `shard`, `shard_depth` and `n_bytes`."""
    return shard_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into training shards."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="where to publish the shards and their manifest")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output).show()


if __name__ == "__main__":
    main()
