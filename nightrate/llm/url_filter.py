"""Match URLs against allow and block rules with a sort-merge range join. Neither side has to fit in memory.

Keys use reverse domain notation, so `blog.example.org/en/7` has the key `org.example.blog.?/en/7`. All keys matched by
a rule have the rule's key as a prefix and form one interval, and any two intervals are either nested or disjoint.
Rules and URLs are sorted together, and a sweep-line pass keeps the open intervals on a stack.

A rule with a path also matches subdomains, whose keys fall outside its interval. Each URL therefore gets an extra
probe key for every parent domain with the same label count as the host of such a rule.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    unhex,
    when,
)

from nightrate.errors import InputError
from nightrate.llm.key_ranges import sample_range_boundaries, range_partition_id
from nightrate.llm.rows import collection_literal, text_of, unpack_row, pack_row
from nightrate.llm.words import ascii_lower
from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import shuffle_partitions
from nightrate.plans.staging import stage_table

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LOGIN_PORT_OR_FINAL_DOT = r"(?s)^.*@|\.?(:[0-9]*)?\z"
_RANGE_BOUNDARY_CHARS = 512
_MATCHES_SCHEMA = (
    "host string, path string, rule string, rule_labels int, verdict string"
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    literal_hosts: bool = False,
) -> DataFrame:
    """Add or replace `host`, `path`, `rule` (the matched rule's host and path, or null) and `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path; a null or empty rule path matches any path. The longest rule takes precedence, with ties
    broken by the longer host, then by `block`. Unmatched URLs get the `default` verdict. Rules without a host are
    ignored, and duplicate rules count once.

    Hosts are ASCII-lowercased, and userinfo, port and trailing dot are stripped unless `literal_hosts` is set. A URL
    that is null or lacks `://` gets an empty host and path. All rows are preserved, including duplicates. Each distinct
    (host, path) is evaluated once, and the URLs of a large host are spread across tasks to avoid skew.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    host = ascii_lower(regexp_extract(text_of(url), _HOST_AND_PATH, 1))
    parsed = pages.select(
        pack_row(pages),
        (
            host
            if literal_hosts
            else regexp_replace(host, _LOGIN_PORT_OR_FINAL_DOT, "")
        ).alias("host"),
        regexp_extract(text_of(url), _HOST_AND_PATH, 2).alias("path"),
    )
    intervals = _build_rule_intervals(rules)
    distinct_urls = stage_table(parsed.select("host", "path").distinct(), "addresses")
    precedence = struct(length("rule"), "rule_labels", "verdict", "rule")
    best_matches = (
        _range_join(_build_probe_keys(distinct_urls, intervals), intervals)
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    with_verdicts = lookup_join(parsed, best_matches, ["host", "path"], "left").fillna(
        {"verdict": default}
    )
    return unpack_row(with_verdicts, "host", "path", "rule", "verdict")


def _reversed_host_labels(host: str) -> Column:
    return reverse(split(host, r"\."))


def _host_key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("."))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each usable rule with its interval's start key. Paths with `?` or `#` never match and are dropped."""
    normalized = rules.select(
        ascii_lower(text_of("host")).alias("host"),
        text_of("path").alias("path"),
        "verdict",
    )
    if invalid := normalized.filter(~text_of("verdict").isin(*VERDICTS)).first():
        raise InputError(
            f"the rule for {invalid.host}{invalid.path} has the verdict {invalid.verdict!r}"
        )
    path_key = when(col("path") == "", "").otherwise(concat(lit("?"), "path"))
    return normalized.filter(
        col("host").rlike(r"^[^/?#]+\z") & ~col("path").rlike("[?#]")
    ).select(
        concat(_host_key(_reversed_host_labels("host")), path_key).alias("key"),
        concat("host", "path").alias("rule"),
        size(_reversed_host_labels("host")).alias("rule_labels"),
        "verdict",
    )


def _build_probe_keys(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build each URL's probe keys. The full-host suffix makes them unique, so a range boundary can fall anywhere."""
    [(depths,)] = (
        intervals.filter(col("key").contains("?"))
        .agg(collect_set("rule_labels"))
        .collect()
    )
    n_labels = size(_reversed_host_labels("host"))
    parent_depths = F.filter(
        collection_literal(depths, "array<int>"), lambda depth: depth < n_labels
    )
    domain = _host_key(F.slice(_reversed_host_labels("host"), 1, col("depth")))
    return urls.withColumn(
        "depth", explode(array_append(parent_depths, n_labels))
    ).select(
        concat(domain, lit("?"), "path", lit("#"), "host").alias("key"), "host", "path"
    )


def _range_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Range-partition by key, replicate each rule to every partition it overlaps, and sweep each partition."""
    key = col("key")
    keys = (
        probes.select(key)
        .union(intervals.select(key))
        .select(left(key, lit(_RANGE_BOUNDARY_CHARS)).alias("key"))
    )
    boundaries = sample_range_boundaries(
        keys, "key", shuffle_partitions(probes.sparkSession)
    )
    first_range = range_partition_id(key, boundaries, "string")
    # Strings sort by their UTF-8 bytes, which never include 0xFF, so appending it gives the prefix's upper bound.
    last_range = range_partition_id(
        concat(key, unhex(lit("FF")).cast("string")), boundaries, "string"
    )
    return (
        intervals.distinct()
        .withColumn("range_no", explode(sequence(first_range, last_range)))
        .unionByName(
            probes.withColumn("range_no", first_range), allowMissingColumns=True
        )
        .repartitionById(len(boundaries) + 1, "range_no")
        .sortWithinPartitions("key", "verdict")
        .select("key", "host", "path", "rule", "rule_labels", "verdict")
        .mapInArrow(_sweep_intervals, _MATCHES_SCHEMA)
    )


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each probe to the innermost rule interval that contains its key."""
    open_rules: list[tuple[str, list]] = []
    for batch in batches:
        matches = []
        for key, host, path, *rule in zip(*batch.to_pydict().values(), strict=True):
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if host is None:
                open_rules.append((key, rule))
            elif open_rules:
                matches.append((host, path, *open_rules[-1][1]))
        if matches:
            yield pa.record_batch(
                list(zip(*matches, strict=True)), schema=batch.schema.remove(0)
            )
