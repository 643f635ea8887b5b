"""Runs one query or job on a folder of input tables."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from typing import Any

from cutline.catalog import catalog
from cutline.session import build_session
from cutline.settings import load_settings
from cutline.sources.results import ResultFolder


def _parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    listing = "\n".join(
        f"  {name:30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="cutline",
        description=__doc__,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output",
        help="the folder for results; without it, the first rows are only shown",
    )
    parser.add_argument("--config", help="a TOML file of settings")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting, such as inference.tau=0.05, or an argument of the job, such as overwrite=true",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    return parser


def _parse_value(text: str) -> Any:
    """Parse a TOML value such as a number, boolean, date or list, falling back to the raw string."""
    try:
        return tomllib.loads(f"value = {text}")["value"]
    except tomllib.TOMLDecodeError:
        return text


def _parse_job_arguments(job: Callable, options: argparse.Namespace) -> dict[str, Any]:
    job_kwargs, overrides = {}, {}
    for assignment in options.set:
        name, _, text = assignment.partition("=")
        section, _, field = name.rpartition(".")
        (overrides.setdefault(section, {}) if section else job_kwargs)[field] = (
            _parse_value(text)
        )

    sections = {
        type(section): section
        for section in vars(load_settings(options.config, **overrides)).values()
    }
    signature = inspect.signature(job)
    for name, parameter in signature.parameters.items():
        if parameter.annotation in sections:
            job_kwargs[name] = sections[parameter.annotation]
        elif name == "output_dir":
            job_kwargs[name] = options.output
        elif name == "config_file":
            job_kwargs.update(overrides, config_file=options.config)
    signature.bind(None, options.data, **job_kwargs)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = catalog()
    parser = _parser(jobs)
    options = parser.parse_args(argv)
    try:
        job_kwargs = _parse_job_arguments(jobs[options.job], options)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cutline").setLevel(logging.INFO)
    spark = build_session(options.master)
    result = jobs[options.job](spark, options.data, **job_kwargs)
    if options.output is not None and "output_dir" not in job_kwargs:
        result = ResultFolder(spark, options.output).write(options.job, result)
    result.show(truncate=False)
