"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from riskloom.ml.imputation import ImputerForestConfig
from riskloom.ml.learners import CANDIDATES, override_candidates
from riskloom.plans import (
    end_to_end,
    explore,
    features,
    history,
    ingest,
    prepare,
    score,
    train,
    uploads,
)
from riskloom.session import build_session
from riskloom.sources.csv_files import CsvLayout
from riskloom.streaming import arrivals, payments
from riskloom.streaming.runner import Pace, RunningStream

JOBS: dict[str, Callable] = {
    "ingest-export": ingest.ingest_export,
    "prune-export": ingest.prune_export,
    "prepare": prepare.prepare_stage,
    "fill-categories": prepare.fill_categories,
    "explore": explore.explore,
    "export-timelines": explore.export_timelines,
    "derive-features": features.derive_features,
    "build-feature-table": features.build_feature_table,
    "one-hot-encode": features.one_hot_encode,
    "label-encode": features.label_encode,
    "fit": train.fit_model,
    "fit-any-layout": train.fit_model_any_schema,
    "tune": train.tune_model,
    "compare": train.compare_candidates,
    "train": train.train_model,
    "train-from-payments": train.train_from_payments,
    "train-from-export": end_to_end.train_from_export,
    "ingest-uploads": uploads.ingest_uploads,
    "clean-uploads": uploads.clean_uploads,
    "quarantine": uploads.quarantine_records,
    "light-features": uploads.build_light_features,
    "score-uploads": score.score_uploads,
    "score-with-history": score.score_with_history,
    "score-with-trained-model": score.score_with_trained_model,
    "score-any-uploads": score.score_uploads_any_schema,
    "explain-flags": score.explain_flagged_records,
    "score-payments": score.score_payments,
    "start-history": history.init_history,
    "merge-uploads": history.merge_uploads,
    "start-customer-features": history.init_customer_features,
    "refresh-customer-features": history.refresh_customer_features,
    "follow-export": payments.stream_deduplicated_export,
    "follow-channel-rates": payments.stream_channel_rates,
    "follow-customer-profiles": payments.follow_customer_profiles,
    "score-arrivals": arrivals.score_arrivals,
    "score-arrivals-with-history": arrivals.score_arrivals_with_history,
    "monitor-arrivals": arrivals.monitor_arrivals,
}

_FOREST_SIZE = {
    "type": lambda text: ImputerForestConfig(**json.loads(text)),
    "help": 'JSON, such as {"depth": 10}',
}

# argparse settings for parameters that are not plain strings or boolean flags.
_OPTIONS = {
    "candidate": {"choices": list(CANDIDATES)},
    "candidates": {
        "type": lambda text: override_candidates(json.loads(text)),
        "help": 'JSON, such as {"boosted_plain": {"rounds": 200}, "logistic": {"grid": {"c": [0.1, 1]}}}',
    },
    "size": _FOREST_SIZE,
    "imputer_size": _FOREST_SIZE,
    "pace": {
        "type": lambda text: Pace(**json.loads(text)),
        "help": 'JSON, such as {"interval": "1 minute", "files_per_batch": 100}',
    },
    "csv": {
        "type": lambda text: CsvLayout(**json.loads(text)),
        "help": 'JSON, such as {"multi_line": false}',
    },
    "timestamp_formats": {
        "nargs": "+",
        "help": "Spark datetime patterns, such as 'MM/dd/yyyy HH:mm'",
    },
    "extra_inputs": {"nargs": "+"},
    "identifiers": {"nargs": "*"},
    "model_names": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace contains ``job`` and only the options that were passed."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Payment fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"action": "store_true"}
                if parameter.default is False
                else _OPTIONS.get(parameter.name, {})
            )
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                option, required=parameter.default is parameter.empty, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Batch jobs print their report as JSON; streaming jobs block until the query terminates."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = JOBS[job_name](build_session(f"riskloom {job_name}"), **options)
    if isinstance(result, RunningStream):
        result.query.awaitTermination()
    else:
        print(json.dumps(result.report, indent=2, default=str))
