"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from tardiline.model.boosting import Boosting
from tardiline.plans import datasets, ingest, serving, training, warehouse
from tardiline.plans.job import Outcome
from tardiline.session import build_session
from tardiline.streaming import completions, live_stops, predictions, priors

JOBS = (
    ingest.extract_completed_stops,
    ingest.backfill_completed_stops,
    ingest.publish_delay_log,
    ingest.store_schedules,
    ingest.convert_weather,
    datasets.import_training_files,
    warehouse.clean_history,
    warehouse.build_daily_facts,
    warehouse.refresh_daily_facts,
    warehouse.build_warehouse,
    warehouse.measure_adherence,
    training.build_priors,
    training.train_model,
    training.retrain_model,
    training.switch_model,
    training.compare_presets,
    training.measure_importance,
    serving.predict_requests,
    serving.answer_forms,
    serving.run_backtest,
    completions.stream_archives,
    completions.stream_completed_stops,
    completions.stream_daily_facts,
    live_stops.stream_stop_states,
    priors.stream_edge_priors,
    predictions.stream_predictions,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand from its job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="tardiline", description="Measure and predict public-transport delay."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, input_param, output_param, *option_params = inspect.signature(
            job
        ).parameters.values()
        subparser.add_argument(input_param.name, help="the folder to read")
        subparser.add_argument(output_param.name, help="the folder to write into")
        for param in option_params:
            if param.annotation is Boosting:
                for field in fields(Boosting):
                    # Leave preset-derived fields unset, since the preset can also be overridden.
                    default = (
                        None
                        if field.default is None
                        else getattr(param.default, field.name)
                    )
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def main(
    argv: Sequence[str] | None = None,
    session_factory: Callable[[], SparkSession] = build_session,
) -> int:
    """Run the selected job, printing the report of a batch job or awaiting termination of a streaming query.

    Returns exit code 1 if the job reports any failures.
    """
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = Boosting(
            **{field.name: options.pop(field.name) for field in fields(Boosting)}
        )
    logging.basicConfig(level=logging.WARNING)
    result = job(session_factory(), **options)
    if isinstance(result, Outcome):
        print(json.dumps(result.report, indent=2, default=str))
        return int(result.has_failures)
    result.awaitTermination()
    return 0


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    value_type, *_ = get_args(annotation) or [annotation]
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    converter = (
        value_type.fromisoformat if value_type in (date, datetime) else value_type
    )
    nargs = "+" if get_origin(annotation) is tuple else None
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, type=converter, nargs=nargs, required=True)
    else:
        parser.add_argument(
            flag,
            type=converter,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )
