"""Command-line interface with one subcommand per job, plus `query` for running reports."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cellweave.learning.models import FULL_WIDTHS
from cellweave.learning.settings import Settings
from cellweave.plans import (
    deployment,
    evaluation,
    features,
    history,
    importing,
    matrix,
    predictions,
    recovery,
    samples,
    submission,
    training,
)
from cellweave.plans.inputs import Inputs
from cellweave.sources.result_file import read_refusals
from cellweave.sources.tables import write_table
from cellweave.streaming import jobs
from cellweave.streaming.sinks import StreamTrigger

EXIT_REFUSED = 3

_STREAMS = {
    "cells": jobs.follow_cells,
    "blends": jobs.follow_blends,
    "daily-scores": jobs.follow_daily_scores,
    "gene-totals": jobs.follow_gene_totals,
    "training-logs": jobs.follow_training_logs,
}


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `plans` functions whose first parameters are `spark` and `data_dir`."""
    modules = (
        importing,
        matrix,
        samples,
        features,
        predictions,
        evaluation,
        history,
        training,
    )
    return {
        name: function
        for module in (*modules, submission, deployment)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def _run_query(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None
) -> None:
    """Run a named query and write the result to `out_dir`, or print the first rows if unset."""
    query = named_queries()[name]
    if out_dir is None:
        query(spark, data_dir).show()
        return
    kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(query).parameters else {}
    )
    write_table(query(spark, data_dir, **kwargs), out_dir, name)


def _run_stream(
    spark: SparkSession, stream: str, data_dir: str, out_dir: str, **pace: object
) -> None:
    """Run a streaming job, resuming where an earlier run with the same `out_dir` stopped."""
    _STREAMS[stream](
        Inputs(spark, data_dir), out_dir, StreamTrigger(**pace)
    ).query.awaitTermination()


def _parse_settings(text: str) -> Settings:
    return Settings(**json.loads(text))


def _parse_widths(text: str) -> dict:
    return FULL_WIDTHS if text == "full" else json.loads(text)


_ARGUMENTS = {
    "data_dir": {"help": "folder of the input tables"},
    "out_dir": {"help": "folder for the job's tables; a rerun replaces them"},
    "matrix_dir": {"help": "output folder of `preprocess`"},
    "blocks_dir": {"help": "output folder of `features`"},
    "train_dir": {"help": "folder of the input tables"},
    "model_dir": {"help": "folder of the fitted predictor"},
    "delivery_dir": {
        "help": "folder with matrix_rows, matrix_entries and cell_metadata"
    },
    "path": {"help": "CSV file, or folder of them"},
    "train_inputs": {"help": "wide matrix, CSV or *.parquet"},
    "test_inputs": {"help": "wide matrix with the same columns"},
    "train_targets": {"help": "wide matrix of protein levels"},
    "metadata": {"help": "CSV with cell_id, donor, cell_type and technology"},
    "template": {"help": "CSV with row_id and target"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "stream": {"choices": list(_STREAMS)},
    "--out-dir": {"help": "folder in which to store the result"},
    "--model-dir": {
        "help": "output folder of `train`, instead of the table fold_models"
    },
    "--run": {"help": "the run whose delivered predictions are blended"},
    "--stage": {"choices": submission.STAGES, "help": "run only this stage"},
    "--blocks": {
        "nargs": "+",
        "choices": features.THREE_BLOCKS,
        "help": "blocks to fuse",
    },
    "--folds": {
        "nargs": "+",
        "type": int,
        "help": "train only these folds and keep the others",
    },
    "--fold": {"type": int, "help": "the fold whose donors are held out"},
    "--epochs-per-session": {"type": int},
    "--n-sessions": {"type": int},
    "--clustered": {
        "action": "store_true",
        "help": "lay the rows out for slices and gathers",
    },
    "--settings": {
        "type": _parse_settings,
        "help": 'JSON, such as {"learning_rate": 0.001}',
    },
    "--widths": {
        "type": _parse_widths,
        "help": '`full`, or JSON such as {"channels": 8}',
    },
    "--interval": {"help": "keep running at this pace, such as '1 minute'"},
    "--max-files-per-batch": {"type": int},
}
_TRAINING_ARGUMENTS = ("data_dir", "out_dir", "--settings", "--widths")
_COMMANDS = {
    "import": (
        importing.import_files,
        (
            "train_inputs",
            "test_inputs",
            "train_targets",
            "metadata",
            "template",
            "data_dir",
        ),
    ),
    "recover": (recovery.recover_records, ("path", "out_dir")),
    "preprocess": (matrix.preprocess_matrix, ("data_dir", "out_dir", "--clustered")),
    "features": (features.build_features, ("matrix_dir", "out_dir", "--blocks")),
    "fuse": (features.fuse_stored_blocks, ("blocks_dir", "out_dir", "--blocks")),
    "train": (training.cross_validate_network, (*_TRAINING_ARGUMENTS, "--folds")),
    "train-full-size": (
        training.train_full_size_network,
        (*_TRAINING_ARGUMENTS, "--fold", "--epochs-per-session", "--n-sessions"),
    ),
    "fit-predictor": (
        deployment.fit_predictor,
        ("train_dir", "model_dir", "--settings", "--widths"),
    ),
    "predict": (deployment.predict_delivery, ("model_dir", "delivery_dir", "out_dir")),
    "score": (submission.score_and_submit, ("data_dir", "out_dir", "--model-dir")),
    "train-and-submit": (
        submission.train_and_submit,
        (*_TRAINING_ARGUMENTS, "--folds"),
    ),
    "export": (submission.export_submission, ("data_dir", "out_dir", "--run")),
    "all": (
        submission.raw_matrix_to_submission,
        (*_TRAINING_ARGUMENTS, "--stage", "--blocks"),
    ),
    "follow": (
        _run_stream,
        ("stream", "data_dir", "out_dir", "--interval", "--max-files-per-batch"),
    ),
    "query": (_run_query, ("name", "data_dir", "--out-dir")),
}
_EXPORT_COMMANDS = ("score", "train-and-submit", "export", "all")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cellweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, arguments) in _COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return `EXIT_REFUSED` if the result file fails validation, otherwise 0."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cellweave").setLevel(logging.INFO)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    job, _ = _COMMANDS[command]
    job(spark, **options)
    exported = command in _EXPORT_COMMANDS and options.get("stage") in (
        None,
        submission.STAGES[-1],
    )
    return EXIT_REFUSED if exported and read_refusals(spark, options["out_dir"]) else 0
