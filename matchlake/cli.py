"""Command-line interface: one subcommand per plan, plus ``sql`` for ad-hoc queries on the tables and KPI views."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.jobs.views import publish_views
from matchlake.operators.players import with_players_table
from matchlake.operators.seasons import SEASON_KEY
from matchlake.plans.directory import PLANS, Plan
from matchlake.runtime import build_session, get_checkpoint_dir
from matchlake.sources.csv_files import CSV_OPTIONS
from matchlake.sources.inputs import Inputs


def run_sql(
    spark: SparkSession, data_dir: str, query: str, **tournament: str
) -> DataFrame:
    """Run a SQL query over the six tables and the five KPI views."""
    tables = with_players_table(Inputs(spark, data_dir, **tournament).tables())
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    publish_views(tables)
    return spark.sql(query)


def _add_arguments(subparser: argparse.ArgumentParser, plan: Plan) -> None:
    """Add the common arguments, plus one for each plan parameter after the session and data directory."""
    subparser.add_argument("data_dir", help="the folder to read from")
    for parameter in list(inspect.signature(plan).parameters.values())[2:]:
        arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        if parameter.kind is parameter.VAR_KEYWORD:
            for name in SEASON_KEY:
                subparser.add_argument(
                    f"--{name}",
                    help=f"use only the matches of the {name} with this name",
                )
        elif parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder instead of showing it",
    )
    subparser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="for --save",
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    subparser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparser.set_defaults(plan=plan)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommands and help text from the plans' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="matchlake", description="Football event data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, plan in {**PLANS, "sql": run_sql}.items():
        description = inspect.getdoc(plan)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            plan,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    plan, settings, output_dir, file_format, num_rows = map(
        options.pop, ("plan", "conf", "save", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    result = plan(
        build_session(dict(setting.split("=", 1) for setting in settings)), **options
    )
    if output_dir:
        result.write.save(
            output_dir, file_format, **(CSV_OPTIONS if file_format == "csv" else {})
        )
    else:
        result.show(num_rows, truncate=False)
    if result.sparkSession.sparkContext.getCheckpointDir():
        logging.getLogger(__name__).info(
            "Intermediate tables, if any, are in %s",
            get_checkpoint_dir(result.sparkSession),
        )
