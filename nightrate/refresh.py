"""Full refresh pipeline that builds the feature table, the best model and all reports from the raw listings file."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightrate.analytics.jobs import export_figures
from nightrate.errors import InputError
from nightrate.functions.dates import DEFAULT_AS_OF
from nightrate.functions.hashing import FOLDS
from nightrate.plans.limits import create_small_dataframe
from nightrate.plans.staging import new_scratch_path
from nightrate.preparation.jobs import preprocess
from nightrate.scoring.jobs import evaluate
from nightrate.session import wide_projections
from nightrate.sources import files
from nightrate.sources.data_folder import DataFolder
from nightrate.sources.publishing import current_version, publish
from nightrate.training.jobs import train
from nightrate.training.leaderboard import DECIMALS
from nightrate.training.learners import LEARNERS, QUICK_LEARNERS, Learner

logger = logging.getLogger(__name__)

STAGES = ("preprocess", "train", "evaluate", "figures")

_PROGRESS_FOLDER = "progress"
_PROGRESS_FILE = "progress.json"


def refresh(
    spark: SparkSession,
    raw_path: str,
    work_dir: str,
    as_of: date = DEFAULT_AS_OF,
    folds: int = FOLDS,
    learners: Sequence[Learner] = LEARNERS,
    stop_after: str = STAGES[-1],
) -> DataFrame:
    """Run the pending stages up to and including `stop_after`, publishing each output to `<work_dir>/<stage>`.

    A stage is marked complete only after its output is published, and downstream stages read only published outputs.
    After any interruption, the same call therefore resumes from the first incomplete stage. `work_dir` is tied to a
    single refresh, so use a new directory for new data. Returns one row per completed stage.
    """
    settings = {
        "raw_path": raw_path,
        "as_of": as_of.isoformat(),
        "folds": folds,
        "learners": [repr(learner) for learner in learners],
    }
    progress = _load_progress(spark, work_dir) or {
        "settings": settings,
        "n_runs": 0,
        "stages": {},
    }
    if progress["settings"] != settings:
        raise InputError(
            f"{work_dir} holds a refresh with other settings: {progress['settings']}"
        )
    progress["n_runs"] += 1
    _save_progress(spark, work_dir, progress)
    listings_dir, models_dir, evaluation_dir, figures_dir = (
        f"{work_dir}/{stage}" for stage in STAGES
    )

    def run_stage(stage: str) -> tuple[int, float | None]:
        """Run one stage and return its row count and, where applicable, the model's R-squared."""
        if stage == "preprocess":
            return preprocess(spark, raw_path, listings_dir, as_of).count(), None
        if stage == "train":
            best_result = (
                train(spark, listings_dir, models_dir, folds, learners)
                .filter("is_best")
                .first()
            )
            return best_result.n_train, best_result.r2
        if stage == "evaluate":
            metrics = evaluate(spark, models_dir, listings_dir, evaluation_dir).first()
            return metrics.n_test, metrics.r2 and round(metrics.r2, DECIMALS)
        return (
            export_figures(spark, listings_dir, figures_dir)
            .filter("figure_no = 1")
            .first()
            .n_listings,
            None,
        )

    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        if stage in progress["stages"]:
            logger.info("keeping stage %s", stage)
            continue
        logger.info("running stage %s", stage)
        with wide_projections(spark):
            n_rows, r2 = run_stage(stage)
        progress["stages"][stage] = {
            "finished_in_run": progress["n_runs"],
            "n_rows": n_rows,
            "r2": r2,
        }
        _save_progress(spark, work_dir, progress)
    rows = [(stage, *result.values()) for stage, result in progress["stages"].items()]
    return create_small_dataframe(
        spark, rows, "stage string, finished_in_run int, n_rows bigint, r2 double"
    )


def full_refresh_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: refresh with the quick learners, stop after training, then resume in a second run."""
    raw_path = DataFolder(spark, data_dir).listings_path
    work_dir = new_scratch_path(spark, "refresh")
    refresh(spark, raw_path, work_dir, learners=QUICK_LEARNERS, stop_after="train")
    return refresh(spark, raw_path, work_dir, learners=QUICK_LEARNERS)


def _load_progress(spark: SparkSession, work_dir: str) -> dict | None:
    version_dir = current_version(spark, f"{work_dir}/{_PROGRESS_FOLDER}")
    return (
        files.read_json(spark, f"{version_dir}/{_PROGRESS_FILE}")
        if version_dir
        else None
    )


def _save_progress(spark: SparkSession, work_dir: str, progress: dict) -> None:
    with publish(spark, f"{work_dir}/{_PROGRESS_FOLDER}") as version_dir:
        files.write_json(spark, f"{version_dir}/{_PROGRESS_FILE}", progress)
