"""Command-line interface: ``python -m tickflow <command>``.

Each public function in ``commands`` becomes a subcommand, and its keyword parameters become options.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickflow.cli import commands
from tickflow.cli.options import (
    add_keyword_options,
    get_keyword_values,
    name_and_value,
    show_or_write,
)
from tickflow.cli.site import Deployment
from tickflow.jobs.health import StaleFeedError
from tickflow.plans.catalog import named_queries, get_public_functions
from tickflow.session import build_session
from tickflow.sources.scratch import scratch_block
from tickflow.sources.warehouse import standing_in

logger = logging.getLogger("tickflow")


def _add_command(group, name: str, function) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    # Resolve conflicts because a query and Deployment may define the same option, such as the batch limit.
    parser = group.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        conflict_handler="resolve",
    )
    parser.add_argument(
        "data_dir", help="a warehouse, or a folder of <table>.parquet extracts"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=name_and_value,
        help="a Spark setting as NAME=VALUE",
    )
    add_keyword_options(parser, function)
    add_keyword_options(
        parser.add_argument_group(
            "other places than the data folder", inspect.getdoc(Deployment)
        ),
        Deployment,
    )
    parser.set_defaults(function=function)
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickflow", description="Price tick jobs and queries on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in get_public_functions(commands).items():
        _add_command(subparsers, name.replace("_", "-"), command)

    query_parser = subparsers.add_parser("query", help="Run a named query.")
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in named_queries().items():
        _add_command(query_subparsers, name, query).add_argument(
            "--output", help="a new folder for the whole result"
        )
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = get_keyword_values(arguments, arguments.function)
    deployment = Deployment(
        spark, arguments.data_dir, **get_keyword_values(arguments, Deployment)
    )
    with standing_in(deployment.stand_ins()):
        if arguments.command == "query":
            show_or_write(
                arguments.function(spark, arguments.data_dir, **options),
                arguments.output,
            )
        else:
            arguments.function(deployment, **options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"tickflow {arguments.command}", dict(arguments.conf))
    try:
        with scratch_block(spark):
            _run(spark, arguments)
    except StaleFeedError as error:
        logger.error("%s", error)
        return 1
    return 0
