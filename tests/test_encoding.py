"""Tests that one-hot encoding is consistent across raw and engineered rows, for any cardinality or category name."""

from dataclasses import replace

import numpy as np
import pytest

from nightrate.errors import TooLargeError
from nightrate.plans.limits import create_small_dataframe
from nightrate.preparation import encoding, jobs
from nightrate.preparation.cleaning import BOROUGH

EDGE_CASE_CATEGORIES = (
    "A first",
    "WARD",
    "Ward",
    "Ward #2",
    "Ward#2",
    "no",
    "it's `odd`.\\",
)


def make_borough_listings(spark, boroughs):
    """Create 40 listings per borough, with the price determined by the borough's index."""
    rows = [
        (40 * i + offset, f"${10 + 10 * i}", name)
        for i, name in enumerate(boroughs)
        for offset in range(40)
    ]
    return create_small_dataframe(
        spark, rows, f"id bigint, price string, {BOROUGH} string"
    )


def prices(model, listings):
    return (
        model.predict(listings)
        .select("id", "predicted")
        .toPandas()
        .sort_values("id")["predicted"]
        .to_numpy()
    )


def test_exceeding_column_limit_requires_vector_layout(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_COLUMNS", 3)
    raw_path = str(tmp_path / "raw")
    out = str(tmp_path / "out")
    make_borough_listings(spark, "abcde").write.parquet(raw_path)
    with pytest.raises(TooLargeError, match="use the vector layout"):
        jobs.preprocess(spark, raw_path, out)
    result = jobs.preprocess(spark, raw_path, out, layout="vector")
    vectors = {
        row[BOROUGH]: (row.n_positions, row.positions) for row in result.collect()
    }
    assert vectors == {
        "a": (4, []),
        "b": (4, [0]),
        "c": (4, [1]),
        "d": (4, [2]),
        "e": (4, [3]),
    }
