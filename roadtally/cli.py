"""Command-line interface for the four pipeline stages: ``python -m roadtally <stage> ...``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadtally.errors import InvalidInputError, MissingInputError
from roadtally.plans.explore import explore
from roadtally.plans.full_study import run_all_stages, run_from_files
from roadtally.plans.prepare import prepare_from_feed, prepare_from_files
from roadtally.plans.score import score_requests
from roadtally.plans.train import train_and_evaluate
from roadtally.sources.csv_export import export_table

_ARGUMENTS = {
    "folder": {"help": "folder of delivered CSV files"},
    "raw_path": {"help": "Parquet table of raw reports"},
    "hours_path": {
        "help": "cleaned hours, as a Parquet table or a folder of CSV files"
    },
    "requests_path": {"help": "Parquet table of scenario requests"},
    "store_path": {"help": "model store, or Parquet table of saved models"},
    "table_path": {"help": "Parquet table that a stage has published"},
    "output": {"help": "folder to publish to"},
    "--station-id": {"type": int, "help": "station of the files whose name gives none"},
    "--strict": {
        "action": "store_true",
        "help": "stop if any hour has conflicting counts",
    },
    "--include-held-out": {
        "action": "store_true",
        "help": "look at validation and test hours too",
    },
    "--fast": {"action": "store_true", "help": "fewer trees and fewer network passes"},
    "--max-depth": {
        "type": int,
        "help": "bound the depth of the trees, and so the size of the forest",
    },
    "--neural-network": {
        "action": "store_true",
        "help": "add the neural network as a candidate",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the stages that an earlier run has finished",
    },
}

_TRAINING_OPTIONS = ("--fast", "--neural-network", "--max-depth")

_SUBCOMMANDS = {
    "prepare": (prepare_from_files, "folder", "output", "--strict", "--station-id"),
    "clean": (prepare_from_feed, "raw_path", "output", "--strict"),
    "explore": (explore, "hours_path", "output", "--include-held-out"),
    "train": (train_and_evaluate, "hours_path", "output", *_TRAINING_OPTIONS),
    "score": (score_requests, "requests_path", "store_path", "output"),
    "run": (run_all_stages, "raw_path", "output", *_TRAINING_OPTIONS, "--resume"),
    "study": (
        run_from_files,
        "folder",
        "output",
        *_TRAINING_OPTIONS,
        "--resume",
        "--station-id",
    ),
    "export": (export_table, "table_path", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadtally")
    subparsers = parser.add_subparsers(required=True)
    for name, (job, *arguments) in _SUBCOMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("``", "")
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    try:
        job(SparkSession.builder.appName("roadtally").getOrCreate(), **options)
    except (InvalidInputError, MissingInputError) as error:
        parser.exit(1, f"roadtally: {error}\n")
