"""Command-line interface for ``aislewise``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aislewise.defaults import (
    EXPORT_DATE_FORMATS,
    MEMBER_MODEL,
    NUM_RECOMMENDATIONS,
    VISIT_MODEL,
    BasketModel,
)
from aislewise.functions.parsing import ISO_DATE_FORMAT
from aislewise.jobs import JOBS, get_job_options, summary
from aislewise.operators.content import ContentRecommender
from aislewise.operators.quality import infer_schema
from aislewise.plans.full_analysis import run_full_analysis
from aislewise.plans.loading import import_exports, load_purchases
from aislewise.session import build_session
from aislewise.sources.csv_files import CsvLayout, read_raw_lines, stream_purchase_csv
from aislewise.sources.sinks import publish_table
from aislewise.sources.tables import (
    floor_plan_table,
    read_lines,
    request_table,
    taxonomy_table,
)
from aislewise.streaming.labelling import PromotionStream

_PREVIEW_ROWS = 20
_PREVIEW_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    try:
        args.command(args)
    except AnalysisException as error:
        sys.exit(f"aislewise: {error.getMessage().splitlines()[0]}")
    except ValueError as error:
        sys.exit(f"aislewise: {error}")


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:<{width}}  {summary(job)}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables."""
    job = JOBS[args.job]
    supported_options = get_job_options(job)
    options = _get_provided_args(
        args, "work_dir", "files_per_batch", "date_formats", "n_rules"
    )
    if "model" in supported_options:
        options["model"] = _override_thresholds(supported_options["model"], args)
    else:
        options |= _get_provided_args(args, "min_support", "min_confidence")
    if unknown_options := sorted(options.keys() - supported_options.keys()):
        raise ValueError(f"{args.job} has no setting {', '.join(unknown_options)}")
    result_df = job(build_session(args.master), args.data, **options)
    if args.output:
        result_df = publish_table(result_df, args.output, args.job)
    result_df.show(_PREVIEW_ROWS, _PREVIEW_WIDTH)


def _inspect_csv(args: argparse.Namespace) -> None:
    """Show the names and types of the fields in CSV exports."""
    infer_schema(read_raw_lines(build_session(args.master), args.csv)).orderBy(
        "field_no"
    ).show()


def _load_csv(args: argparse.Namespace) -> None:
    """Load CSV exports into a typed, categorised purchase table."""
    spark = build_session(args.master)
    taxonomy = _read_table_or_default(spark, args.taxonomy, taxonomy_table)
    lines = load_purchases(
        spark, args.csv, args.output, taxonomy, args.cluster, _build_csv_layout(args)
    )
    print(
        f"Loaded {lines.count():,} lines, {lines.filter('has_null').count():,} of them with a missing value."
    )


def _import_csv(args: argparse.Namespace) -> None:
    """Import CSV exports by their header names, and quarantine the unusable lines."""
    raw_lines = read_raw_lines(build_session(args.master), args.csv)
    lines = import_exports(
        raw_lines, args.output, **_get_provided_args(args, "date_formats")
    )
    for problem, n_lines in (
        lines.groupBy("problem").count().orderBy("problem").collect()
    ):
        print(f"{problem or 'imported'}: {n_lines:,}")


def _run_analysis(args: argparse.Namespace) -> None:
    """Run the whole batch analysis on CSV exports."""
    spark = build_session(args.master)
    taxonomy = _read_table_or_default(spark, args.taxonomy, taxonomy_table)
    requests = _read_table_or_default(spark, args.requests, request_table)
    sections = _read_table_or_default(spark, args.sections, floor_plan_table)
    models = _override_thresholds(VISIT_MODEL, args), _override_thresholds(
        MEMBER_MODEL, args, "member_"
    )
    written_tables = run_full_analysis(
        spark,
        args.csv,
        args.output,
        taxonomy,
        requests,
        sections,
        *models,
        _build_csv_layout(args),
        args.wide_matrix,
    )
    written_tables.show(_PREVIEW_ROWS, _PREVIEW_WIDTH)


def _recommend_items(args: argparse.Namespace) -> None:
    """Print the items whose names are closest to the given ones."""
    recommender = ContentRecommender.fit(
        read_lines(build_session(args.master), args.data)
    )
    for item in recommender.recommend(args.items, args.top_n):
        print(item)


def _stream_promotions(args: argparse.Namespace) -> None:
    """Watch a folder of CSV files and append their lines, with promotions, to a table."""
    spark = build_session(args.master)
    job = PromotionStream(
        spark,
        args.output,
        sink_format=args.format,
        sink_options={"mergeSchema": "true"},
    )
    stream_df = stream_purchase_csv(
        spark, args.csv, **_get_provided_args(args, "date_formats")
    )
    job.start(stream_df, available_now=args.once).awaitTermination()


def _get_provided_args(
    args: argparse.Namespace, *names: str, prefix: str = ""
) -> dict[str, Any]:
    return {
        name: value
        for name in names
        if (value := getattr(args, prefix + name)) is not None
    }


def _override_thresholds(
    model: BasketModel, args: argparse.Namespace, prefix: str = ""
) -> BasketModel:
    return replace(
        model,
        **_get_provided_args(args, "min_support", "min_confidence", prefix=prefix),
    )


def _build_csv_layout(args: argparse.Namespace) -> CsvLayout:
    return CsvLayout(**_get_provided_args(args, "by_header", "date_formats"))


def _read_table_or_default(
    spark: SparkSession, path: str | None, default: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    return spark.read.parquet(path) if path else default(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aislewise", description="Retail purchase analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)
    run = add_command("run", _run_job)
    recommend = add_command("recommend", _recommend_items)
    inspect = add_command("inspect", _inspect_csv)
    load = add_command("load", _load_csv)
    analyse = add_command("analyse", _run_analysis)
    promote = add_command("promote", _stream_promotions)
    import_ = add_command("import", _import_csv)

    for command in (run, recommend):
        command.add_argument(
            "--data",
            required=True,
            help="folder with purchase_lines.parquet and the other tables",
        )
    for command in (inspect, load, import_, analyse, promote):
        command.add_argument(
            "--csv", required=True, help="folder of CSV files with a header"
        )
    for command in (load, import_, analyse, promote):
        command.add_argument("--output", required=True, help="folder to write to")
    for command in (load, analyse):
        command.add_argument(
            "--taxonomy",
            help="Parquet table of category rules; default: the grocery taxonomy",
        )
        command.add_argument(
            "--by-header",
            action="store_true",
            help="locate fields by name, not by position",
        )
    for command in (run, load, import_, analyse, promote):
        default_formats = (
            ", ".join(EXPORT_DATE_FORMATS)
            if command in (run, import_)
            else ISO_DATE_FORMAT
        )
        help_text = f"an accepted way to write a date; may be repeated (default: {default_formats})"
        command.add_argument(
            "--date-format",
            action="append",
            dest="date_formats",
            metavar="FORMAT",
            help=help_text,
        )
    for command, prefix, rule in (
        (run, "", "rule"),
        (analyse, "", "visit rule"),
        (analyse, "member-", "member rule"),
    ):
        command.add_argument(
            f"--{prefix}min-support",
            type=float,
            help=f"least share of baskets that a {rule} needs",
        )
        command.add_argument(
            f"--{prefix}min-confidence",
            type=float,
            help=f"least confidence of a {rule}",
        )

    run.add_argument("job", choices=JOBS, metavar="JOB", help="a name shown by `list`")
    run.add_argument(
        "--output",
        help="folder in which to store the result as a table named after the job",
    )
    run.add_argument(
        "--work-dir",
        help="folder for a job's own tables; give a stream the same one to resume",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="most files that a stream takes at once; default: all",
    )
    run.add_argument(
        "--n-rules", type=int, help="number of rules that rule_support_search looks for"
    )
    analyse.add_argument(
        "--wide-matrix",
        action="store_true",
        help="also write the seasons with one column per item",
    )
    recommend.add_argument(
        "items", nargs="+", metavar="ITEM", help="exact name of a purchased item"
    )
    recommend.add_argument(
        "--top-n",
        type=int,
        default=NUM_RECOMMENDATIONS,
        help="items wanted (default: %(default)s)",
    )
    load.add_argument(
        "--cluster",
        action="store_true",
        help="sort by member and date, to speed up basket jobs",
    )
    analyse.add_argument(
        "--requests", help="Parquet table of cart requests; default: none"
    )
    analyse.add_argument(
        "--sections",
        help="Parquet table of store sections; default: the standard floor plan",
    )
    promote.add_argument(
        "--format", default="parquet", help="format of the table (default: %(default)s)"
    )
    promote.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that are there now are done",
    )
    return parser
