"""Spark session setup for the CLI, and a codegen setting that wide tables need in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM does not JIT-compile larger methods, making projections with many indicator columns three times slower.
    METHOD_LIMIT_SETTING: "8000",
    # Lets Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("nightrate").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def wide_projections(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the codegen method limit from `DEFAULT_SETTINGS`, unless the session already sets one."""
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, DEFAULT_SETTINGS[METHOD_LIMIT_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)
