"""Brute-force reference implementations of the library's computations, written from the definitions without Spark."""

import hashlib
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pandas as pd

from nightrate.preparation.sql import CLIPPED_CTE
from nightrate.scoring.sql import LISTING_FEATURES
from tests.helpers import sql_to_pandas
from tests.made_up import read_rows


def price(text: str | None) -> float | None:
    cleaned = (text or "").replace("$", "").replace(",", "").strip(" ")
    return float(cleaned) if is_plain_decimal(cleaned) else None


def is_plain_decimal(text: str) -> bool:
    return re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) is not None


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def parse_integer(text: str | None, bits: int) -> int | None:
    is_valid = re.fullmatch(r"-?[0-9]+", text or "") and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def fold(listing_id: int) -> int:
    """Return 0 for a test row, otherwise its cross-validation fold from 1 to 5."""
    digest = hashlib.md5(f"42:{listing_id}".encode()).hexdigest()
    return 0 if digest < "3333" else 1 + int(digest[-4:], 16) % 5


def r_squared(actual: Sequence[float], predicted: Sequence[float]) -> float:
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    return float(1 - np.mean((actual - predicted) ** 2) / actual.var())


class Upload(NamedTuple):
    header: list[str]
    records: dict[int, dict[str, str | None]]
    malformed: list[int]


def read_upload(content: str | None) -> Upload:
    """Parse a CSV upload into its header, well-formed records keyed by number, and malformed record numbers."""
    (header, _), *rows = parse_csv_records(content) or [([], True)]
    records = {
        record_no: {name: fields[header.index(name)] or None for name in header}
        for record_no, (fields, quotes_closed) in enumerate(rows, start=1)
        if quotes_closed and len(fields) == len(header)
    }
    return Upload(
        header,
        records,
        [
            record_no
            for record_no in range(1, len(rows) + 1)
            if record_no not in records
        ],
    )


def parse_csv_records(content: str | None) -> list[tuple[list[str], bool]]:
    return list(_iter_csv_records((content or "").removeprefix("\N{BYTE ORDER MARK}")))


def _iter_csv_records(text: str) -> Iterator[tuple[list[str], bool]]:
    """Parse CSV one character at a time, yielding each record's fields and whether its quotes are closed."""
    fields, state, is_empty = [""], "start", True
    for character in re.findall(r"\r\n|.", text, re.DOTALL):
        if state == "quoted":
            if character == '"':
                state = "after quote"
            else:
                fields[-1] += character
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "after quote")
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character in ("\n", "\r\n"):
            if not is_empty:
                yield fields, True
            fields, state, is_empty = [""], "start", True
            continue
        else:
            fields[-1] += character
            state = "plain"
        is_empty = False
    if not is_empty:
        yield fields, state != "quoted"


def bandwidth(values: np.ndarray) -> float:
    return values.std(ddof=1) * len(values) ** -0.2


def kde_1d(values: np.ndarray, eval_points: np.ndarray) -> np.ndarray:
    width = bandwidth(values)
    return np.exp(-0.5 * ((eval_points[:, None] - values) / width) ** 2).mean(
        axis=1
    ) / (width * math.sqrt(math.tau))


def kde_2d(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the longitudes, latitudes and Gaussian kernel density estimates for a 200 by 200 grid."""
    covariance = np.cov(positions.T) * (0.4 * len(positions) ** (-1 / 6)) ** 2
    margins = 3 * np.sqrt(np.diag(covariance))
    precision = np.linalg.inv(covariance)
    xs, ys = np.linspace(
        positions.min(axis=0) - margins, positions.max(axis=0) + margins, 200
    ).T
    dy = ys[:, None] - positions[:, 1]
    sq_distances = (
        precision[0, 0] * dx**2
        + 2 * precision[0, 1] * dx * dy
        + precision[1, 1] * dy**2
        for dx in xs[:, None] - positions[:, 0]
    )
    kernel_means = np.array(
        [np.exp(-0.5 * sq_distance).mean(axis=1) for sq_distance in sq_distances]
    )
    return xs, ys, kernel_means / (math.tau * math.sqrt(np.linalg.det(covariance)))


def fill_values(data_dir: str) -> dict[str, float]:
    """Return the saved model's fill value for each feature, in input order."""
    inputs = sorted(
        read_rows(data_dir, "model_inputs"), key=lambda row: row["input_no"]
    )
    return {row["feature"]: row["fill_value"] for row in inputs}


def listings_with_features(
    data_dir: str, source_table: str = "clipped"
) -> pd.DataFrame:
    """Return `id`, `borough`, `price`, `fold` and the saved model's unimputed features from `clipped` or `listings`."""
    feature_exprs = ", ".join(
        f'({LISTING_FEATURES[name]})::DOUBLE AS "{name}"'
        for name in fill_values(data_dir)
    )
    listings = sql_to_pandas(
        data_dir,
        f"WITH {CLIPPED_CTE} SELECT id, borough, price, {feature_exprs} FROM {source_table} ORDER BY id",
    )
    return listings.assign(fold=listings["id"].map(fold))


def expected_tree_output(
    nodes: Sequence[Mapping],
    listings: pd.DataFrame,
    in_subset: Mapping,
    node_no: int = 0,
) -> np.ndarray:
    """Return a tree's expected output per feature subset and listing. `in_subset[feature]` is a membership mask."""
    node = nodes[node_no]
    if node.get("feature") is None:
        return np.array(node["leaf_value"])
    cover_ratio = nodes[node["left_child"]]["cover"] / node["cover"]
    left_weight = np.where(
        in_subset[node["feature"]],
        listings[node["feature"]].to_numpy() <= node["threshold"],
        cover_ratio,
    )
    child_outputs = [
        expected_tree_output(nodes, listings, in_subset, node[side])
        for side in ("left_child", "right_child")
    ]
    return left_weight * child_outputs[0] + (1 - left_weight) * child_outputs[1]


def exact_shapley_values(
    trees: Sequence[Sequence[Mapping]], listings: pd.DataFrame
) -> tuple[pd.DataFrame, float]:
    """Compute each listing's Shapley values and the base price by enumerating all feature subsets."""
    n_features = listings.shape[1]
    subsets = np.arange(2 ** listings.shape[1])
    in_subset = {
        name: (subsets >> i & 1 == 1)[:, None] for i, name in enumerate(listings)
    }
    outputs = sum(
        (expected_tree_output(nodes, listings, in_subset) for nodes in trees),
        np.zeros((len(subsets), len(listings))),
    )
    expected_prices = 120 + 85 * outputs
    contributions = {}
    for i, name in enumerate(listings):
        without_feature = subsets[~in_subset[name][:, 0]]
        weights = np.array(
            [
                1 / (n_features * math.comb(n_features - 1, int(subset).bit_count()))
                for subset in without_feature
            ]
        )
        contributions[name] = weights @ (
            expected_prices[without_feature | 1 << i] - expected_prices[without_feature]
        )
    return pd.DataFrame(contributions, listings.index), float(expected_prices[0].mean())


class LinearFit(NamedTuple):
    medians: pd.Series
    means: pd.Series
    coefficients: pd.Series
    mean_price: float

    def contributions(self, listings: pd.DataFrame) -> pd.DataFrame:
        return (
            listings[self.medians.index].fillna(self.medians) - self.means
        ) * self.coefficients


def fit_least_squares(train_df: pd.DataFrame, features: Sequence[str]) -> LinearFit:
    medians = train_df[list(features)].median().fillna(0)
    imputed = train_df[list(features)].fillna(medians)
    centred = (imputed - imputed.mean()) * (imputed.nunique() > 1)
    coefficients = np.linalg.lstsq(centred, train_df["price"])[0]
    return LinearFit(
        medians,
        imputed.mean(),
        pd.Series(coefficients, medians.index),
        float(train_df["price"].mean()),
    )
