"""Command-line interface: ``python -m leafcast JOB --data DIR [--output DIR] [job options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from leafcast.domain import normalize_crop_name, normalize_pest_name
from leafcast.plans import (
    benchmarks,
    clustering,
    datasets,
    experiments,
    exploration,
    feature_study,
    forecasting,
    gradings,
    ingest,
    preparation,
    scoring,
    series,
    sites,
    weather,
)
from leafcast.runtime import build_session
from leafcast.sources.output import Output
from leafcast.streaming import forecasts as forecast_streams
from leafcast.streaming import gradings as grading_streams
from leafcast.streaming import weather as weather_streams

JOB_MODULES = (
    ingest,
    datasets,
    gradings,
    sites,
    series,
    weather,
    preparation,
    benchmarks,
    forecasting,
    experiments,
    feature_study,
    scoring,
    exploration,
    clustering,
    grading_streams,
    weather_streams,
    forecast_streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _normalize_spelling(value: Any) -> Any:
    """Normalize crop and pest names. Accents are optional because not all shells preserve them."""
    if isinstance(value, list):
        return [_normalize_spelling(item) for item in value]
    return (
        normalize_pest_name(normalize_crop_name(value))
        if isinstance(value, str)
        else value
    )


def _option_value(text: str) -> Any:
    """Parse an option value as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leafcast", description="Run a crop-disease job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="where to publish; without it, rows are shown"
        )
        for option in inspect.signature(job).parameters.values():
            if option.kind is option.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=_option_value,
                    default=argparse.SUPPRESS,
                    help=f"default: {json.dumps(option.default, ensure_ascii=False, default=list)}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to the output directory under the job's name, or show it."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    options |= {
        key: _normalize_spelling(options[key])
        for key in options.keys() & {"crop", "pest", "pests"}
    }
    name = options.pop("job")
    data_dir = options.pop("data")
    output_dir = options.pop("output")
    job = discover_jobs()[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("leafcast").setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = job(spark, data_dir, **options)
    except ValueError as exc:
        parser.error(str(exc))
    if output_dir:
        Output(spark, output_dir).table(name, result_df)
    else:
        result_df.show(truncate=False)
