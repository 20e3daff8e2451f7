"""Run any job from the command line: `python -m tillcast JOB --data-dir ... --output-dir ...`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast.plans import (
    baselines,
    deliveries,
    explanations,
    features,
    grouped,
    history,
    inference,
    ingest,
    neural,
    planners,
    preparation,
    quality,
    selection,
    series,
    splits,
    suite,
)
from tillcast.session import build_session
from tillcast.streaming import conditions, reports, requests

_JOB_MODULES = (
    *(
        ingest,
        inference,
        deliveries,
        quality,
        history,
        splits,
        planners,
        preparation,
        features,
    ),
    *(baselines, suite, series, explanations, neural, selection, grouped),
    *(requests, reports, conditions),
)
# argparse settings by parameter annotation. Parameters of other types are not exposed in the CLI.
_OPTION_TYPES = {
    "str | None": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "bool": {"action": "store_true"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a function whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillcast", description="Runs one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--result", help="new folder for the result, instead of the screen"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.annotation in _OPTION_TYPES:
                job_parser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help="default: %(default)s",
                    **_OPTION_TYPES[param.annotation],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(50, truncate=False)
