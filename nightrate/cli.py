"""Command-line interface with one subcommand per job. Each option maps to the corresponding job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from nightrate.analytics import jobs as analytics
from nightrate.catalog import get_all_queries
from nightrate.dashboard import jobs as dashboard
from nightrate.errors import InputError
from nightrate.preparation import jobs as preparation
from nightrate.preparation.encoding import LAYOUTS
from nightrate.preparation.loading import load_folder
from nightrate.refresh import STAGES, refresh
from nightrate.scoring import jobs as scoring
from nightrate.scoring.pricing import FORM_ROOM_TYPES
from nightrate.session import build_session
from nightrate.sources.publishing import publish
from nightrate.sources.tables import FORMATS, write_table
from nightrate.streaming.jobs import STREAM_JOBS, run_stream
from nightrate.training.jobs import train
from nightrate.training.learners import QUICK_LEARNERS

MAX_DISPLAY_ROWS = 20


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a named query on a directory of tables and publish the full result to `output_dir`, if given."""
    result = get_all_queries()[name](spark, data_dir)
    if output_dir is None:
        return result
    with publish(spark, output_dir) as version_dir:
        return write_table(result, f"{version_dir}/{name}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "nightrate", description="Price analytics and models for rental listings."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., DataFrame], **path_options: str
    ) -> Callable[..., argparse.Action]:
        """Add a subcommand with required path options and return its `add_argument` method.

        Omitted options fall back to the job's defaults.
        """
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for flag, param_name in path_options.items():
            subparser.add_argument(
                f"--{flag}", dest=param_name, required=True, metavar="PATH"
            )
        return subparser.add_argument

    as_of = {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the day up to which review ages count",
    }
    quick = {
        "dest": "learners",
        "action": "store_const",
        "const": QUICK_LEARNERS,
        "help": "train small tree models",
    }
    typical = {
        "action": "store_true",
        "help": "use the room type, and typical values for inputs that the form lacks",
    }

    add_option = add_command("load", load_folder, data="input_path", out="output_dir")
    add_option("--strict", action="store_true")

    add_option = add_command(
        "preprocess", preparation.preprocess, data="input_path", out="output_dir"
    )
    add_option("--as-of", **as_of)
    add_option("--strict", action="store_true")
    add_option("--fit-on-training-rows", action="store_true")
    add_option("--input-format", choices=FORMATS, help="by default, told from the name")
    add_option("--output-format", choices=FORMATS)
    add_option(
        "--layout", choices=LAYOUTS, help="a column per indicator, or one sparse vector"
    )

    add_option = add_command(
        "vectors",
        preparation.encode_vectors,
        data="input_path",
        feed="feed_path",
        out="output_dir",
    )
    add_option("--variables", nargs="+", metavar="COLUMN")

    add_option = add_command(
        "split", preparation.split_and_scale_file, data="input_path", out="output_dir"
    )
    add_option("--test-share", type=float)
    add_option("--seed", type=int)

    add_command(
        "scale",
        preparation.scale_scrapes,
        sets="sets_dir",
        feed="feed_path",
        out="output_dir",
    )

    add_option = add_command("train", train, data="data_path", out="output_dir")
    add_option("--folds", type=int)
    add_option("--quick", **quick)

    add_command(
        "evaluate",
        scoring.evaluate,
        model="model_path",
        data="data_path",
        out="output_dir",
    )
    add_command("figures", analytics.export_figures, data="data_path", out="output_dir")

    add_option = add_command("refresh", refresh, data="raw_path", out="work_dir")
    add_option("--as-of", **as_of)
    add_option("--folds", type=int)
    add_option("--quick", **quick)
    add_option("--stop-after", choices=STAGES)

    add_option = add_command(
        "dashboard", dashboard.export_page, data="listings_path", out="output_dir"
    )
    for facet_flag in ("--boroughs", "--months", "--room-types"):
        add_option(facet_flag, nargs="+", metavar="NAME")

    add_command(
        "reports",
        dashboard.export_reports,
        data="listings_path",
        filters="filters_path",
        out="output_dir",
    )
    add_command(
        "pages",
        dashboard.export_upload_pages,
        uploads="uploads_path",
        filters="filters_path",
        out="output_dir",
    )
    add_command("ingest", dashboard.ingest, uploads="uploads_path", out="output_dir")
    add_command(
        "score",
        scoring.score_file,
        model="model_path",
        data="data_path",
        out="output_dir",
    )

    add_option = add_command(
        "answer",
        scoring.answer_requests,
        model="model_path",
        requests="requests_path",
        out="output_dir",
    )
    add_option("--typical", **typical)

    add_option = add_command("quote", scoring.quote, model="model_path")
    for field_flag in (
        "--accommodates",
        "--bedrooms",
        "--minimum-nights",
        "--availability-365",
    ):
        add_option(field_flag, type=int)
    add_option("--bathrooms", type=float)
    add_option("--room-type", choices=FORM_ROOM_TYPES)
    add_option("--typical", **typical)

    add_option = add_command(
        "validate", preparation.validate_prices, data="input_path", out="output_dir"
    )
    add_option("--strict", action="store_true")

    add_command(
        "merge",
        preparation.merge_feed,
        data="listings_path",
        feed="feed_path",
        out="output_dir",
    )
    add_command(
        "export-csv", preparation.export_csv, data="input_path", out="output_dir"
    )

    add_option = add_command(
        "benchmark",
        analytics.benchmark_aggregation,
        data="input_path",
        out="output_dir",
    )
    add_option("--copies", type=int)

    add_option = add_command("stream", run_stream, source="source", out="work_dir")
    add_option("name", choices=STREAM_JOBS)
    add_option("--model", dest="model_path", metavar="PATH")
    add_option("--data", dest="listings_path", metavar="PATH")
    add_option("--as-of", **as_of)
    add_option(
        "--interval",
        help="keep running and look for new files this often, such as '1 minute'",
    )

    add_option = add_command("query", run_query, tables="data_dir")
    add_option(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    add_option("--out", dest="output_dir", metavar="PATH")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and show the first result rows. On invalid input, print the error and return exit code 2."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightrate").setLevel(logging.INFO)
    try:
        job(spark or build_session(master), **options).show(MAX_DISPLAY_ROWS)
    except (InputError, AnalysisException) as error:
        print(f"nightrate: {error}", file=sys.stderr)
        return 2
    return 0
