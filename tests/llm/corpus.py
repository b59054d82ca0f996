"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nightrate.plans.limits import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row result id count size score label labels host path rule verdict key code entry bucket page shard n_bytes block "
    "start end slot epoch whole group node profile component_id n_words n_hit matches n_tokens fingerprint a.b"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic text from random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ren", "tu", "sha", "é", "vo", "ni", "pel")
    words = [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 2, 1))[0] for word in words
    ).rstrip()


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, unusual characters, and duplicate rows and ids."""
    return [
        (1, generate_text(1, 80), "en", "web", 0),
        (1, generate_text(1, 80), "en", "web", 0),
        (2, generate_text(1, 80), None, "web", None),
        (3, generate_text(3, 60), "en", None, 0),
        (3, generate_text(4, 70), "en", "books", 0),
        (4, None, "en", "web", 0),
        (5, "", "en", "", 0),
        (6, " \t\r\n ", "en", "web", 0),
        (7, generate_text(7, 30_000), "en", "books", 0),
        (8, "x" * 100_000, "en", "web", 0),
        (-9, "İ K ß \x00     東京 🦩 é", "ja", "Ünï", 0),
        (2**63 - 1, "one", "en", "web", 0),
        (None, generate_text(10, 50), "en", "web", 0),
        (None, None, None, None, None),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from `edge_case_rows`, with each of `CONFLICTING_COLUMNS` set to the sentinel `mine`."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_small_dataframe(
        spark,
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in edge_case_rows()],
        f"{DOCUMENTS_SCHEMA}, {extra_schema}",
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def read_test_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_preserves_edge_case_rows(
    result_df: DataFrame, output_columns: Sequence[str]
) -> list:
    """Assert that the row count is preserved and only conflicting columns in `output_columns` are overwritten."""
    rows = result_df.collect()
    assert len(rows) == len(edge_case_rows())
    assert len(set(result_df.columns)) == len(result_df.columns) and set(
        output_columns
    ) <= set(result_df.columns)
    assert all(
        (row[name] == "mine") == (name not in output_columns)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )
    return rows
