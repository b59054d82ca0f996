"""One-hot encoding with the first level dropped, and its inverse for room types.

Two layouts are supported: a 0/1 column per indicator, or one sparse vector per row. Use the vector layout for
high-cardinality variables, because it never collects the levels to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    when,
)

from nightrate.functions.columns import column, get_present_columns, make_unique_names
from nightrate.operators.ranking import with_row_number
from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import MAX_COLUMNS, collect_at_most
from nightrate.preparation.cleaning import BOROUGH
from nightrate.sources.tables import read_with_schema, write_table

# Columns to encode. Their order determines the indicator positions.
CATEGORICAL_COLUMNS = ("room_type", BOROUGH, "property_major", "host_is_superhost")
LAYOUTS = ("columns", "vector")

ROOM_TYPE_PREFIX = "room_type_"
ENTIRE_HOME = "Entire home/apt"

_LEVEL_COLUMNS = {
    "variable": "string",
    "level": "string",
    "level_no": "int",
    "position": "int",
}


class Indicator(NamedTuple):
    """The variable and level an indicator encodes, stored as column metadata to avoid parsing column names."""

    variable: str
    level: str


def get_indicators(rows: DataFrame) -> dict[str, Indicator]:
    """Return the metadata of each indicator column, keyed by column name."""
    indicator_fields = [
        field
        for field in rows.schema
        if field.metadata.keys() >= set(Indicator._fields)
    ]
    return {
        field.name: Indicator(field.metadata["variable"], field.metadata["level"])
        for field in indicator_fields
    }


@dataclass(frozen=True)
class Levels:
    """Lookup table of non-null categorical levels, with columns `variable`, `level`, `level_no` and `position`.

    Each variable's levels are indexed from 0 in code point order. Every level except level 0 has an indicator, and
    `position` is its 0-based index, ordered by variable and then by level. Levels are kept in a DataFrame because
    their cardinality is unbounded.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls, long_df: DataFrame, variables: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> "Levels":
        """Fit on `variable` and `level` columns, e.g. from `unpivot_levels`. Nulls and duplicates are ignored."""
        levels = long_df.select("variable", "level").dropna().distinct()
        numbered = with_row_number(levels, "level_no", ["level"], within=["variable"])
        n_levels = dict(numbered.groupBy("variable").count().collect())
        offsets = accumulate(
            (n_levels.get(variable, 1) - 1 for variable in variables), initial=0
        )
        start = coalesce(
            *[
                when(col("variable") == name, offset)
                for name, offset in zip(variables, offsets)
            ]
        )
        level_no = col("level_no") - 1
        return cls(
            numbered.withColumns(
                {
                    "level_no": level_no,
                    "position": when(level_no > 0, start + level_no - 1),
                }
            )
        )

    def save(self, path: str) -> "Levels":
        """Write the levels to `path` and return an instance backed by the saved table."""
        return Levels(write_table(self.table, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Levels":
        return cls(read_with_schema(spark, path, _LEVEL_COLUMNS))

    def encode(self, rows: DataFrame, layout: str) -> DataFrame:
        """One-hot encode using `with_indicators` for the `columns` layout or `with_vectors` for `vector`."""
        if layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
        return (
            self.with_indicators(rows)
            if layout == "columns"
            else self.with_vectors(rows)
        )

    def with_indicators(self, rows: DataFrame) -> DataFrame:
        """Add a 0/1 column `<variable>_<level>` per indicator. Null and unseen values encode as all zeros.

        Case-insensitive name collisions are resolved with the suffixes `#2`, `#3` and so on. Raises an error if the
        number of indicators exceeds `MAX_COLUMNS`.
        """
        variables = get_present_columns(rows, CATEGORICAL_COLUMNS)
        encoded = self._encoded().filter(col("variable").isin(variables))
        levels = collect_at_most(
            encoded,
            MAX_COLUMNS,
            "indicators, too many for columns; use the vector layout",
        )
        levels.sort(key=lambda row: row.position)
        level_indices = {
            f"_{variable}_no": _level_index(variable, levels) for variable in variables
        }
        names = make_unique_names(
            [f"{row.variable}_{row.level}" for row in levels], taken=rows.columns
        )
        indicators = [
            expr(f"int(_{variable}_no = {level_no})").alias(
                name, metadata=Indicator(variable, level)._asdict()
            )
            for name, (variable, level, level_no, _) in zip(names, levels, strict=True)
        ]
        return rows.withColumns(level_indices).select(
            *map(column, rows.columns), *indicators
        )

    def with_vectors(self, rows: DataFrame) -> DataFrame:
        """Add a sparse vector as `n_positions` (its size) and `positions` (its non-zero indices, ascending)."""
        sizes = (
            self._encoded()
            .groupBy("variable")
            .agg(count("*").alias("n"), F.min("position").alias("first"))
        )
        variables = {
            row.variable: row.n
            for row in sorted(sizes.collect(), key=lambda row: row.first)
        }
        position_cols = {
            f"_{variable}_position": variable
            for variable in get_present_columns(rows, variables)
        }
        for name, variable in position_cols.items():
            rows = self._with_level_value(rows, variable, "position", name)
        positions = array_compact(array(*map(column, position_cols)).cast("array<int>"))
        return rows.withColumns(
            {"n_positions": lit(sum(variables.values())), "positions": positions}
        ).drop(*position_cols)

    def with_level_number(self, rows: DataFrame, variable: str, name: str) -> DataFrame:
        """Add the level index of `variable` as column `name`. Null and unseen values map to null."""
        return self._with_level_value(rows, variable, "level_no", name)

    def set_indicators(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the encoding in long format: the key, `indicator_no` and `indicator` of each active indicator."""
        return lookup_join(
            unpivot_levels(rows, CATEGORICAL_COLUMNS, key),
            self._encoded(),
            ["variable", "level"],
        ).select(
            key,
            col("position").alias("indicator_no"),
            concat_ws("_", "variable", "level").alias("indicator"),
        )

    def _encoded(self) -> DataFrame:
        return self.table.filter(col("level_no") > 0)

    def _with_level_value(
        self, rows: DataFrame, variable: str, value_col: str, name: str
    ) -> DataFrame:
        levels = self.table.filter(col("variable") == variable)
        lookup = levels.select(col("level").alias("_level"), col(value_col).alias(name))
        keyed = rows.withColumn("_level", column(variable).cast("string"))
        return lookup_join(keyed, lookup, ["_level"], "left").drop("_level")


def with_room_type(listings: DataFrame, dropped_level: str = ENTIRE_HOME) -> DataFrame:
    """Decode `room_type` from its indicators if the column is missing or entirely null.

    Each row gets the level of its first active indicator, or `dropped_level` if none is active.
    """
    names = [name for name in listings.columns if name.startswith(ROOM_TYPE_PREFIX)]
    if not names or (
        "room_type" in listings.columns
        and not listings.dropna(subset="room_type").isEmpty()
    ):
        return listings
    metadata = get_indicators(listings)
    levels = {
        name: (
            metadata[name].level
            if name in metadata
            else name.removeprefix(ROOM_TYPE_PREFIX)
        )
        for name in names
    }
    active_levels = [
        when(column(name).try_cast("boolean"), level) for name, level in levels.items()
    ]
    return listings.withColumn(
        "room_type", coalesce(*active_levels, lit(dropped_level))
    )


def unpivot_levels(rows: DataFrame, variables: Sequence[str], *keys: str) -> DataFrame:
    """Unpivot `variables` into rows of `keys`, `variable` and `level`. Missing columns yield a null level."""
    values = [
        (column(name) if name in rows.columns else lit(None)).cast("string").alias(name)
        for name in variables
    ]
    return rows.select(*keys, *values).unpivot(
        list(keys), list(map(column, variables)), "variable", "level"
    )


def _level_index(variable: str, levels: Sequence) -> Column:
    """Return the 1-based index of a row's value among the variable's entries in `levels`, or 0 if not found."""
    variable_levels = lit(
        [row.level for row in levels if row.variable == variable]
    ).cast("array<string>")
    return coalesce(
        array_position(variable_levels, col(variable).cast("string")), lit(0)
    )
