"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from loglens.operators.splits import DEFAULT_FOLDS, DEFAULT_SEED, DEFAULT_TEST_SHARE
from loglens.plans import end_to_end, experiments, preparation, reports, stores
from loglens.session import build_session

COMMANDS: dict[str, Callable] = {
    "event-summary": reports.run_event_summary,
    "profile": reports.run_profile,
    "activity": reports.run_activity_report,
    "time-forms": reports.run_time_form_report,
    "value-summary": reports.run_value_summary,
    "load-files": preparation.run_load_files,
    "quarantine": preparation.run_quarantine,
    "clean": preparation.run_clean,
    "repair-events": preparation.run_repair_events,
    "export": preparation.run_export,
    "store-by-date": preparation.run_store_by_date,
    "features": preparation.run_features,
    "cleaned-features": preparation.run_cleaned_features,
    "train": experiments.run_training,
    "sweep": experiments.run_seed_sweep,
    "history": experiments.run_history,
    "score": experiments.run_scoring,
    "evaluate": experiments.run_evaluation,
    "files-to-detector": end_to_end.run_files_to_detector,
    "merge-clean": stores.run_merge_clean,
    "refresh-features": stores.run_refresh_features,
    "upsert-files": stores.run_upsert_files,
    "stream": stores.run_stream,
    "stream-score": stores.run_stream_scoring,
    "snapshot": stores.run_snapshot,
    "compact": stores.run_compact,
}

# argparse options for each job parameter. Parameters without a default become positional arguments.
PARAMETERS = {
    "input_path": {"help": "file or folder, CSV with a header or Parquet"},
    "output_path": {"help": "folder of the output table; earlier output is replaced"},
    "output_dir": {"help": "folder for the job's outputs"},
    "output_root": {"help": "folder in which each run gets a new subfolder"},
    "store_path": {"help": "folder of the tables that are kept between loads"},
    "model_path": {"help": "folder of a saved model"},
    "job": {"choices": list(stores.STREAMING_JOBS)},
    "result": {"choices": list(stores.RESULT_READERS)},
    "label_column": {
        "help": "column with the true label; without it the proxy label is used"
    },
    "keep": {"nargs": "+", "help": "input columns to save beside the scores"},
    "test_share": {
        "type": float,
        "help": f"share of rows held out (default {DEFAULT_TEST_SHARE})",
    },
    "seed": {
        "type": int,
        "help": f"seed of the split and the folds (default {DEFAULT_SEED})",
    },
    "seeds": {
        "type": int,
        "nargs": "+",
        "help": f"one run per seed (default {DEFAULT_SEED})",
    },
    "folds": {"type": int, "help": f"cross-validation folds (default {DEFAULT_FOLDS})"},
    "time_forms": {
        "nargs": "+",
        "help": "further timestamp patterns, such as 'M/d/yyyy H:mm'",
    },
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's arguments from its job's signature."""
    parser = argparse.ArgumentParser(
        prog="loglens", description="Security-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            options = PARAMETERS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **options)
    return parser


def run(spark: SparkSession, argv: Sequence[str] | None = None) -> object:
    """Run the job specified by `argv` in an existing Spark session and return its result."""
    args = vars(build_parser().parse_args(argv))
    logging.getLogger("loglens").setLevel(logging.INFO)
    return COMMANDS[args.pop("command")](spark, **args)


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, start a Spark session and run the job."""
    build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        run(build_session(), argv)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"loglens: {error}") from error
