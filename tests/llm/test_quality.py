import numpy as np
import pytest
from pyspark.sql.functions import col, when

from nightrate.llm import queries
from nightrate.llm.boosting import fit_boosted_classifier
from nightrate.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from nightrate.llm.text_statistics import STATISTICS, text_statistics
from nightrate.plans.limits import create_small_dataframe
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    edge_case_documents,
    generate_text,
    read_test_table,
    make_documents_df,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_labelled_documents(spark, n_documents=80):
    """Return document and label DataFrames, with clean prose labelled 1 and deliberately corrupted prose labelled 0."""
    texts = [
        generate_text(seed, 40 + seed).replace(" ", " " if seed % 2 else "$$$ ")
        for seed in range(n_documents)
    ]
    return make_documents_df(spark, texts), create_small_dataframe(
        spark, [(seed, seed % 2) for seed in range(n_documents)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(*make_labelled_documents(spark))


def test_boosting_learns_feature_interaction_and_predictions_match_tree_traversal():
    examples = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((examples[:, 0] > 0.3) ^ (examples[:, 1] > -0.2)).astype(float)
    fitted_model = fit_boosted_classifier(examples[:3000], labels[:3000])
    probabilities = fitted_model.probabilities(examples[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97
    for example, probability in zip(examples[3000:3020], probabilities, strict=False):
        log_odds = fitted_model.prior
        for features, thresholds, leaf_values in zip(
            fitted_model.features,
            fitted_model.thresholds,
            fitted_model.leaf_values,
            strict=True,
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if example[features[node]] > thresholds[node] else 1
                )
            log_odds += leaf_values[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_text_statistics_match_expected_values():
    statistics = dict(
        zip(STATISTICS, text_statistics("GO go go 東京.\n12 $\n12 $"), strict=True)
    )
    expected = {
        "mean_word_length": 15 / 8,
        "upper_share": 2 / 22,
        "lower_share": 6 / 22,
        "digit_share": 4 / 22,
        "symbol_share": 2 / 22,
        "distinct_word_share": 5 / 8,
        "doubled_word_share": 1 / 8,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: statistics[name] for name in expected} == pytest.approx(expected)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    held_out_labels = [
        label
        for label in read_test_table(sample_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert len(rows_by_id) == len(read_test_table(sample_dir, "documents")) and {
        label["quality"] for label in held_out_labels
    } == {0, 1}
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.95
    )


def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, small_dir, tmp_path
):
    flipped_quality = when(
        queries.is_held_out(col("doc_id")), 1 - col("quality")
    ).otherwise(col("quality"))
    labels, documents = (
        queries.read_table(spark, small_dir, name) for name in ("labels", "documents")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual, expected = (
        sorted(queries.quality_scores(spark, data_dir).collect())
        for data_dir in (tmp_path, small_dir)
    )
    assert actual == expected


def test_max_examples_limits_training_sample(spark):
    assert abs(
        fit_quality_model(*make_labelled_documents(spark), max_examples=1).prior
    ) == pytest.approx(np.log(2))


def test_handles_edge_case_rows_and_empty_input(spark, model):
    documents = edge_case_documents(spark)
    rows = assert_preserves_edge_case_rows(score_quality(documents, model), ["score"])
    assert all(
        0 < row.score < 1 if (row.text or "").strip() else row.score == 0
        for row in rows
    )
    filtered_rows = filter_by_quality(documents, model).collect()
    assert [row.text for row in filtered_rows] == [
        row.text for row in rows if row.score >= 0.3
    ]
    assert {row.score for row in filtered_rows} == {"mine"}
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_edge_case_and_empty_labels_produce_neutral_score(spark):
    labels = create_small_dataframe(
        spark, [(1, 1), (1, 0), (2, None), (None, 1), (3, 7), (404, 1)], LABELS_SCHEMA
    )
    for training_labels in (labels, labels.limit(0)):
        fitted_model = fit_quality_model(edge_case_documents(spark), training_labels)
        assert (
            score_quality(make_documents_df(spark, ["any text"]), fitted_model)
            .first()
            .score
            == 0.5
        )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    save_quality_model(spark, model, f"{tmp_path}/model.json")
    examples = np.array(
        [
            text_statistics(generate_text(seed, 50).replace(" ", "$ ", seed))
            for seed in range(50)
        ]
    )
    loaded_model = load_quality_model(spark, f"{tmp_path}/model.json")
    assert (loaded_model.probabilities(examples) == model.probabilities(examples)).all()
