"""Command-line entry point: ``python -m arealis JOB INPUT_DIR OUTPUT_DIR [option=value ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from arealis.catalog import JOBS
from arealis.session import get_session
from arealis.sources.store import DatasetStore


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="arealis",
        description="Runs one job and saves what it returns as the dataset results/JOB.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("input_dir", help="folder of input tables")
    parser.add_argument("output_dir", help="folder of named datasets")
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        help="keyword arguments of the job, such as min_rows=100",
    )
    args = parser.parse_args(argv)

    job, options = JOBS[args.job], dict(args.options)
    job_params = inspect.signature(job).parameters
    if unknown_options := sorted(set(options) - set(job_params)):
        parser.error(f"{args.job} has no option named {', '.join(unknown_options)}")
    if "output_dir" in job_params:
        options["output_dir"] = args.output_dir

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("arealis").setLevel(logging.INFO)
    spark = get_session()
    result_df = job(spark, args.input_dir, **options)
    DatasetStore(spark, args.output_dir).save(f"results/{args.job}", result_df).show()


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse a ``name=value`` option, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
