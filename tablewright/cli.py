"""The command line: ``python -m tablewright <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.missing import numeric_columns
from tablewright.jobs import discover_jobs
from tablewright.models.boosted import Boosting
from tablewright.models.trials import MODELS
from tablewright.operators.distribution import shape_profile
from tablewright.operators.profile import infer_column_roles, null_profile
from tablewright.reporting import LOGGER
from tablewright.session import build_session
from tablewright.settings import SEARCH_MODELS, Settings
from tablewright.sources.csv_files import CsvFiles
from tablewright.sources.tables import Source, read_table
from tablewright.workflows.media import (
    catalog_files,
    catalog_metadata,
    classify_image_folders,
)
from tablewright.workflows.prepare import apply_saved_step, prepare
from tablewright.workflows.search import score_variants
from tablewright.workflows.variant_search import search_variants

PREVIEW_ROWS = 50


def _source_from_args(args: argparse.Namespace) -> Source:
    return CsvFiles(args.table, args.delimiter) if args.delimiter else args.table


def _boosting_from_args(args: argparse.Namespace) -> Boosting:
    return Boosting(args.trees, args.depth, args.learning_rate)


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show each column's gaps, role and shape, as a start for writing settings."""
    table = read_table(spark, _source_from_args(args))
    shapes = shape_profile(table, numeric_columns(table)).selectExpr(
        "feature AS column_name", "skewness", "kurtosis"
    )
    gaps = null_profile(table, table.columns, Settings.null_threshold).select(
        "column_name", "missing_ratio"
    )
    roles = infer_column_roles(table, table.columns).drop("n_in_role")
    return (
        gaps.join(roles, "column_name")
        .join(shapes, "column_name", "left")
        .orderBy("column_name")
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare a labelled table, and write every stage of every variant as CSV."""
    settings = Settings.from_mapping(
        json.loads(Path(args.settings).read_text(encoding="utf-8"))
    )
    preparation = prepare(spark, _source_from_args(args), settings, args.output_dir)
    if args.save_recipes:
        for strategy, variant in preparation.variants.items():
            variant.recipe.save(f"{args.save_recipes}/{strategy}")


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank the variants that prepare wrote by a classifier's F1 on their test rows."""
    return score_variants(
        spark,
        args.stage_dir,
        args.target,
        args.key,
        args.model,
        _boosting_from_args(args),
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank models, logarithms and outlier removals over the variants of a stage with a 0/1 target."""
    models = {
        "models": args.models,
        "baseline_models": args.baseline_models,
        "boosting": _boosting_from_args(args),
    }
    leaderboard = search_variants(
        spark, args.stage_dir, Settings(args.target, key=args.key, **models), args.stage
    )
    if args.export:
        leaderboard.export_winner(args.export, args.recipes)
    return leaderboard.table()


def _apply(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a saved recipe or model to new rows."""
    return apply_saved_step(spark, args.saved_dir, _source_from_args(args))


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Catalogue a folder of files by content type, size and time."""
    return (catalog_metadata if args.headers else catalog_files)(
        spark, args.folder, args.output_dir
    )


def _images(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a classifier on images that lie in one folder per class, and score the train and test images."""
    return classify_image_folders(
        spark, args.train_dir, args.test_dir, args.classes, args.size
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made jobs."""
    job = discover_jobs()[args.job]
    accepted = inspect.signature(job).parameters
    options = {"output_dir": args.output_dir, "boosting": _boosting_from_args(args)}
    if args.output_dir and "output_dir" not in accepted:
        raise ValueError(f"{args.job} writes no datasets; use --save for its result")
    return job(
        spark,
        args.data_dir,
        **{name: value for name, value in options.items() if name in accepted},
    )


def _build_parser() -> argparse.ArgumentParser:
    reads = argparse.ArgumentParser(add_help=False)
    reads.add_argument("table", help="a Parquet or headed CSV file or folder")
    reads.add_argument("--delimiter", help="read CSV with this delimiter")
    returns = argparse.ArgumentParser(add_help=False)
    returns.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing its start",
    )
    boosts = argparse.ArgumentParser(add_help=False)
    boosts.add_argument(
        "--trees",
        type=int,
        default=Boosting.trees,
        help="how many trees a boosted model grows",
    )
    boosts.add_argument("--depth", type=int, default=Boosting.depth)
    boosts.add_argument("--learning-rate", type=float, default=Boosting.learning_rate)
    staged = argparse.ArgumentParser(add_help=False)
    staged.add_argument("stage_dir", help="the folder that prepare wrote")
    staged.add_argument("--target", required=True)
    staged.add_argument("--key", nargs="+", default=[])

    parser = argparse.ArgumentParser(
        prog="tablewright", description="Prepare labelled tables on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    command(_profile, reads, returns)

    preparing = command(_prepare, reads)
    preparing.add_argument("settings", help="a JSON file with the fields of Settings")
    preparing.add_argument("output_dir")
    preparing.add_argument(
        "--save-recipes",
        metavar="FOLDER",
        help="save each strategy's recipe, for apply",
    )

    command(_score, staged, boosts, returns).add_argument(
        "--model", choices=MODELS, default="logistic"
    )

    searching = command(_search, staged, boosts, returns)
    searching.add_argument("--stage", default="scaled")
    searching.add_argument(
        "--models",
        nargs="+",
        choices=SEARCH_MODELS,
        default=["logistic"],
        help="for every trial",
    )
    searching.add_argument(
        "--baseline-models",
        nargs="+",
        choices=SEARCH_MODELS,
        default=[],
        help="for plain variants",
    )
    searching.add_argument(
        "--export",
        metavar="FOLDER",
        help="save the winner with its train and test sets",
    )
    searching.add_argument(
        "--recipes",
        metavar="FOLDER",
        help="from --save-recipes, so that the winner scores raw rows",
    )

    command(_apply, reads, returns).add_argument("saved_dir")

    cataloguing = command(_catalog, returns)
    cataloguing.add_argument("folder")
    cataloguing.add_argument("output_dir")
    cataloguing.add_argument(
        "--headers",
        action="store_true",
        help="include the properties of images and audio",
    )

    classifying = command(_images, returns)
    classifying.add_argument("train_dir")
    classifying.add_argument("test_dir")
    classifying.add_argument(
        "--classes",
        nargs="+",
        required=True,
        help="the folder names, in the order of their labels",
    )
    classifying.add_argument(
        "--size", type=int, default=64, help="the side of the gray tensors"
    )

    running = command(_run, boosts, returns)
    running.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of: %(choices)s"
    )
    running.add_argument("data_dir", help="the folder that holds <table>.parquet")
    running.add_argument(
        "--output-dir", help="where the job writes its datasets and models"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    LOGGER.setLevel(logging.INFO)
    try:
        result = args.action(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (ValueError, OSError, AnalysisException) as error:
        parser.exit(2, f"tablewright: error: {error}\n")
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(PREVIEW_ROWS)
