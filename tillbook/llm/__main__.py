"""Run one corpus job on a data folder and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import jobs
from tillbook.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "folder" in inspect.signature(job).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(
        SparkSession.getActiveSession() or get_session(), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
