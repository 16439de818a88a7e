"""Command-line interface: ``yearloom JOB --input FOLDER [--output FOLDER] [job options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from yearloom.catalog import JOBS, Job
from yearloom.plans.build import compact_dataset, unreleased_products
from yearloom.session import get_session
from yearloom.sources.tables import Workspace
from yearloom.views import register_views

log = logging.getLogger(__name__)

_COMMON_PARAMETERS = ("spark", "data_dir", "output_dir")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("yearloom").setLevel(logging.INFO)
    rows_to_show = arguments.pop("show")
    spark = get_session()
    spark.sparkContext.setLogLevel("WARN")
    result = run_command(spark, **arguments)
    if arguments["command"] == "folders":
        for product, folder in result.toLocalIterator():
            print(product, folder, sep="\t")
    elif rows_to_show:
        result.show(rows_to_show, truncate=60)


def run_command(
    spark: SparkSession,
    command: str,
    data_dir: str,
    output_dir: str | None,
    **options: object,
) -> DataFrame:
    """Run a command. If a job does not write its own output, publish its result to ``output_dir`` under its name."""
    if command == "sql":
        register_views(spark, data_dir, output_dir)
        return spark.sql(options["statement"])
    if command == "folders":
        workspace = Workspace(spark, data_dir, output_dir)
        for name in unreleased_products(workspace):
            log.warning(
                "the release lacks the current rows of %s; the command 'compact %s' adds them",
                name,
                name,
            )
        manifest = workspace.dataset("manifest").read()
        return manifest.selectExpr("product", "explode(folders) AS folder").orderBy(
            "product", "folder"
        )
    if command == "compact":
        return compact_dataset(
            Workspace(spark, data_dir, output_dir), options["dataset"]
        )
    job = JOBS[command]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir, **options)
    result = job(spark, data_dir, **options)
    return (
        Workspace(spark, data_dir, output_dir).dataset(command).write(result)
        if output_dir
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", dest="data_dir", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--output",
        dest="output_dir",
        help="folder to publish in; without it nothing is kept",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )

    parser = argparse.ArgumentParser(
        prog="yearloom", description="Jobs on a database of energy scenarios."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, parents=[common_parser], help=doc.splitlines()[0], description=doc
            ),
            job,
        )
    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser],
        help="Run Spark SQL over the input tables and the products.",
    )
    sql_parser.add_argument("statement")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        dest="output_dir",
        required=True,
        help="folder that jobs have published in",
    )
    output_parser.set_defaults(data_dir=None, show=0)
    subparsers.add_parser(
        "folders",
        parents=[output_parser],
        help="Print the Parquet folders of the current release.",
    )
    compact_parser = subparsers.add_parser(
        "compact",
        parents=[output_parser],
        help="Rewrite a dataset as one plain edition.",
    )
    compact_parser.add_argument("dataset")
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a typed command-line option for each job-specific parameter."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _COMMON_PARAMETERS:
            continue
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", choices=default, default=default, help="default: all"
            )
        else:
            value_type = (
                get_args(parameter.annotation)[0] if default is None else type(default)
            )
            parser.add_argument(
                flag, type=value_type, default=default, help=f"default: {default}"
            )
