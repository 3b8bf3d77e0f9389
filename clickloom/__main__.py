"""Command-line entry point: ``python -m clickloom JOB DATA_DIR OUTPUT_DIR [NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from clickloom.plans import catalog
from clickloom.sources.outputs import Output


def _format_job_list() -> str:
    lines = []
    for group in catalog.GROUPS:
        lines.append(f"\n{group} jobs:")
        lines += (
            f"  {name:32} {inspect.getdoc(job).splitlines()[0]}"
            for name, job in catalog.jobs(group).items()
        )
    return "\n".join(lines)


def _parse_value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def parse_job_options(job: catalog.Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into job kwargs; ``settings.epochs=3`` overrides one field of a default."""
    parameters = inspect.signature(job).parameters
    options = {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        name, _, field = key.partition(".")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no option {name}, only {list(parameters)[2:]}"
            )
        value = _parse_value(raw_value)
        options[name] = (
            replace(options.get(name, parameters[name].default), **{field: value})
            if field
            else value
        )
    inspect.signature(job).bind("spark", "data_dir", **options)
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it takes no ``output_dir``, write its return value to the ``result`` table."""
    jobs = catalog.jobs()
    parser = argparse.ArgumentParser(
        "clickloom",
        epilog=_format_job_list(),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "output_dir", help="the folder for tables, models, reports and checkpoints"
    )
    parser.add_argument(
        "options",
        nargs="*",
        metavar="name=value",
        help="further arguments of the job, as JSON",
    )
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        options = parse_job_options(job, args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"clickloom {args.job}").getOrCreate()
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, args.data_dir, args.output_dir, **options)
    else:
        Output(spark, args.output_dir).table(
            "result", job(spark, args.data_dir, **options)
        )


if __name__ == "__main__":
    main()
