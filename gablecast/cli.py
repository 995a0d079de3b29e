"""Command-line interface for running end-to-end jobs and predefined queries."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gablecast.operators.explanation import explain_prices
from gablecast.operators.hybrid import COMPACT, ENSEMBLE_MEMBERS, HybridSettings
from gablecast.operators.intervals import COVERAGE
from gablecast.operators.map_view import map_view
from gablecast.operators.price_model import PriceModel, PriceRegressor
from gablecast.operators.tuning import (
    TRIALS,
    grid_search,
    halving_search,
    random_search,
)
from gablecast.plans.appraisal import run_intervals
from gablecast.plans.catalog import all_queries
from gablecast.plans.error_map import run_error_map
from gablecast.plans.exploration import run_exploration
from gablecast.plans.forecast import run_forecast, run_scoring
from gablecast.plans.refresh import run_refresh
from gablecast.schemas import (
    HOME_SCHEMA,
    EMPTY_SCHEMA,
    NOTICE_SCHEMA,
    SALE_SCHEMA,
    extend_schema,
)
from gablecast.session import build_session
from gablecast.sources.csv_files import read_input
from gablecast.sources.outputs import current, publish, store


def _parse_extra_columns(given: argparse.Namespace) -> StructType:
    return (
        StructType.fromDDL(given.extra_columns) if given.extra_columns else EMPTY_SCHEMA
    )


def _forecast(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Train the ten-model ensemble on all features and fill the prediction template."""
    members = {
        name: s.override(**dict(given.set)) for name, s in ENSEMBLE_MEMBERS.items()
    }
    paths = (given.sales, given.homes, given.template, given.output)
    return run_forecast(
        spark, *paths, members, given.single_file, _parse_extra_columns(given)
    ).scores


def _train(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Train and save a single hybrid model."""
    members = {"compact": COMPACT.override(**dict(given.set))}
    extra_schema = _parse_extra_columns(given)
    sales = read_input(spark, given.sales, extend_schema(SALE_SCHEMA, extra_schema))
    model = PriceRegressor(members, extra_columns=extra_schema.names).fit(sales)
    publish(spark, given.model, model.save)
    return model.hybrid.describe(spark)


def _score(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Predict home prices with a saved model."""
    homes = read_input(
        spark, given.homes, extend_schema(HOME_SCHEMA, _parse_extra_columns(given))
    )
    return run_scoring(homes, given.model, given.output)


def _explain(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Predict home prices with a saved hybrid model and write the feature contributions."""
    homes = read_input(
        spark, given.homes, extend_schema(HOME_SCHEMA, _parse_extra_columns(given))
    )
    return store(explain_prices(PriceModel.load(given.model), homes), given.output)


def _intervals(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write prediction intervals calibrated on the latest year's forecast errors."""
    sales = read_input(spark, given.sales, SALE_SCHEMA)
    homes = read_input(spark, given.homes, HOME_SCHEMA)
    return store(run_intervals(sales, homes, given.coverage), given.output)


def _refresh(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Retrain after new and corrected sales, and publish the model if it beats the stored one."""
    sales = read_input(spark, given.sales, SALE_SCHEMA)
    comparison = run_refresh(
        sales, read_input(spark, given.notices, NOTICE_SCHEMA), given.models
    )
    return comparison.select(
        "candidate_rows", "current_mae", "candidate_mae", "promoted"
    ).limit(1)


def _tune(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Tune the hybrid model's hyperparameters; save the scores and the refitted best model."""
    sales = read_input(spark, given.sales, SALE_SCHEMA)
    base_settings = HybridSettings().override(**dict(given.set))
    if given.grid:
        result = grid_search(sales, base=base_settings)
    else:
        search = random_search if given.random else halving_search
        result = search(
            sales, f"{given.output}/trials", given.trials, base=base_settings
        )
    return result.save(given.output).filter("is_best")


def _error_map(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write a table of holdout errors for plotting on a map."""
    return run_error_map(spark, given.sales, given.output, given.sample)


def _map_view(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write a map view of an error table: at most 3,000 points, their counts and their centre."""
    errors = spark.read.parquet(current(spark, given.errors))
    return store(map_view(errors, given.types), given.output)


def _explore(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write the exploratory reports and show the key findings."""
    return run_exploration(read_input(spark, given.sales, SALE_SCHEMA), given.output)


def _query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a data directory."""
    df = all_queries()[given.name](spark, given.data)
    return store(df, given.output) if given.output else df


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gablecast", description="Home-price modelling on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in path_options:
            command_parser.add_argument(f"--{option}", required=True, metavar="PATH")
        return command_parser

    forecast = add_command(
        "forecast", _forecast, "sales", "homes", "template", "output"
    )
    forecast.add_argument(
        "--single-file", action="store_true", help="deliver one CSV file"
    )
    train = add_command("train", _train, "sales", "model")
    score = add_command("score", _score, "homes", "model", "output")
    explain = add_command("explain", _explain, "homes", "model", "output")
    for subparser in (forecast, train, score, explain):
        subparser.add_argument(
            "--extra-columns",
            metavar="COLUMNS",
            help='further columns to learn from, such as "condition string, garden_sqm double"',
        )
    intervals = add_command("intervals", _intervals, "sales", "homes", "output")
    intervals.add_argument(
        "--coverage", type=Fraction, default=COVERAGE, help="such as 0.8"
    )
    add_command("refresh", _refresh, "sales", "notices", "models")
    tune = add_command("tune", _tune, "sales", "output")
    search_group = tune.add_mutually_exclusive_group()
    search_group.add_argument(
        "--grid", action="store_true", help="try every setting of the grid"
    )
    search_group.add_argument(
        "--random", action="store_true", help="draw every trial independently"
    )
    tune.add_argument(
        "--trials", type=int, default=TRIALS, help="the number of settings to try"
    )
    for subparser in (forecast, train, tune):
        subparser.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a model setting, such as min_gain=0.001",
        )
    error_map = add_command("error-map", _error_map, "sales", "output")
    error_map.add_argument("--sample", type=int, help="use only this many random sales")
    view = add_command("map-view", _map_view, "errors", "output")
    view.add_argument(
        "--types", nargs="*", help="the property types to show; all by default"
    )
    add_command("explore", _explore, "sales", "output")
    query = add_command("query", _query, "data")
    query.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query.add_argument("--output", metavar="PATH", help="store the result as Parquet")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(build_session(f"gablecast {args.command}"), args).show(truncate=40)
