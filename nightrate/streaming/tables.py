"""Parquet tables with exactly-once micro-batch appends."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightrate.errors import InputError
from nightrate.plans.joins import lookup_join
from nightrate.plans.staging import checkpoint_and_measure
from nightrate.sources import files
from nightrate.sources.publishing import publish, published_versions

COMPACT_EVERY = 16
# Maximum number of lookup keys pushed down to the Parquet reader. More would touch most pages anyway.
MAX_PUSHED_KEYS = 2000

_ROWS_PER_PAGE = 1000


def sum_by(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by `key` and sums all other columns."""
    return lambda rows: rows.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name != key]
    )


@dataclass(frozen=True)
class BatchTable:
    """A table with one published part per batch. Writes are idempotent, so a batch can be replayed after a restart.

    Batches are numbered consecutively from 1; part 0 may hold seed rows. Every `compact_every` parts at one level
    are compacted into one part at the next. This keeps both write amplification and the number of parts that a
    reader lists and opens logarithmic in the number of batches.

    If `merge` is set, reads apply it across all parts. It must be associative and commutative (sums, latest row per
    key). If an integer `key` column is set, parts are sorted by it so that `rows_for` can skip Parquet pages.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    key: str | None = None
    compact_every: int = COMPACT_EVERY

    def add(self, rows: DataFrame, batch_no: int) -> None:
        self._write_once(0, batch_no, rows)
        level = 1
        while batch_no and batch_no % self.compact_every**level == 0:
            parts_df = self.spark.read.parquet(
                *published_versions(
                    self.spark, self._group(level - 1, batch_no)
                ).values()
            )
            self._write_once(
                level,
                batch_no,
                self.merge(parts_df) if self.merge else parts_df.hint("rebalance"),
            )
            level += 1

    def read(self, up_to: float = math.inf) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot as of batch `up_to`."""
        rows = self.unmerged(up_to)
        return self.merge(rows) if self.merge else rows

    def unmerged(self, up_to: float = math.inf) -> DataFrame:
        """Read the rows without applying `merge`, so that callers can filter them first."""
        list_versions = cache(
            lambda group_dir: published_versions(self.spark, group_dir)
        )
        part_dirs = list(list_versions(self._group(0, 0)).values())
        n_covered = 0
        for level in reversed(range(len(files.list_names(self.spark, self.path)))):
            batches_per_part = self.compact_every**level
            while (last_batch_no := n_covered + batches_per_part) <= up_to and (
                part_dir := list_versions(self._group(level, last_batch_no)).get(
                    last_batch_no
                )
            ):
                part_dirs.append(part_dir)
                n_covered = last_batch_no
        if not part_dirs:
            raise InputError(f"no batch has been written to {self.path} yet")
        return self.spark.read.parquet(*part_dirs)

    def rows_for(self, keys_df: DataFrame, up_to: float = math.inf) -> DataFrame:
        """Return the rows of `read` whose key appears in `keys_df`."""
        keys = checkpoint_and_measure(keys_df.select(self.key).dropna().distinct())
        rows = self.unmerged(up_to)
        if keys.n_rows <= MAX_PUSHED_KEYS:
            rows = rows.filter(
                col(self.key).isin([key for (key,) in keys.frame.collect()])
            )
        else:
            rows = lookup_join(rows, keys, [self.key])
        return self.merge(rows) if self.merge else rows

    def _group(self, level: int, last_batch_no: int) -> str:
        """Return the directory of the compaction group that the given part belongs to at `level`."""
        return f"{self.path}/level{level}/group{-(-last_batch_no // self.compact_every ** (level + 1))}"

    def _write_once(self, level: int, last_batch_no: int, rows: DataFrame) -> None:
        group_dir = self._group(level, last_batch_no)
        if last_batch_no in published_versions(self.spark, group_dir):
            return
        with publish(self.spark, group_dir, last_batch_no) as output_dir:
            if self.key:
                rows.orderBy(self.key).write.option(
                    "parquet.page.row.count.limit", _ROWS_PER_PAGE
                ).parquet(output_dir)
            else:
                rows.write.parquet(output_dir)
