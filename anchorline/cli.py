"""Command-line interface. The master and all other Spark settings come from the environment."""

import argparse
import pkgutil
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from anchorline.jobs import feature_job
from anchorline.operators.distinct_ids import DEFAULT_STRATEGY, STRATEGIES
from anchorline.operators.measures import DAY_RANGES, standard_templates
from anchorline.schemas import ValueRanges
from anchorline.sources import generate, key_value, parquet_folders


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.builder.appName("anchorline").getOrCreate(), args)


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = (
        spark,
        args.events,
        args.sessions,
        args.output,
        args.ranges,
        args.features,
    )
    options = {
        name: getattr(args, name) for name in ("matched_only", "sum_type", "strategy")
    }
    if args.format == "json":
        feature_job.run_on_files(*inputs, **options, quarantine_path=args.quarantine)
    else:
        feature_job.run_on_tables(*inputs, **options)


def _run_generate(spark: SparkSession, args: argparse.Namespace) -> None:
    ranges = ValueRanges(
        **{f.name: tuple(getattr(args, f.name)) for f in fields(ValueRanges)}
    )
    generate.generate_events(
        spark, args.events, ranges, args.seed, f"{args.output}/events"
    )
    generate.generate_sessions(
        spark, args.sessions, ranges, args.seed, f"{args.output}/sessions"
    )


def _run_inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    for file in (
        parquet_folders.describe_files(spark, args.folder)
        .orderBy("uri")
        .toLocalIterator()
    ):
        print(file.uri, file.bytes, file.row_count, file.stored_schema, sep="\t")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    key_value.compact(spark, args.folder, args.output, args.quarantine)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    result = pkgutil.resolve_name(f"anchorline.plans.{args.name}")(spark, args.data_dir)
    if args.output is None:
        result.show()
    else:
        result.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "anchorline", description="Point-in-time session features"
    )
    subparsers = parser.add_subparsers(required=True)

    features_cmd = subparsers.add_parser(
        "features", help="compute the features of every event"
    )
    features_cmd.add_argument("events")
    features_cmd.add_argument("sessions")
    features_cmd.add_argument(
        "--output", help="new Parquet folder; without it, a preview is printed"
    )
    features_cmd.add_argument("--format", choices=["json", "parquet"], default="json")
    features_cmd.add_argument(
        "--ranges", type=int, nargs="+", default=DAY_RANGES, metavar="DAYS"
    )
    features_cmd.add_argument(
        "--features", nargs="+", default=standard_templates(), metavar="TEMPLATE"
    )
    features_cmd.add_argument(
        "--matched-only", action="store_true", help="known customers only"
    )
    features_cmd.add_argument(
        "--sum-type", choices=["double", "bigint"], default="double"
    )
    features_cmd.add_argument(
        "--strategy", choices=list(STRATEGIES), default=DEFAULT_STRATEGY
    )
    features_cmd.add_argument("--quarantine", help="folder for unreadable JSON lines")
    features_cmd.set_defaults(run=_features)

    generate_cmd = subparsers.add_parser(
        "generate", help="write JSON-lines input for a load test"
    )
    generate_cmd.add_argument("output", help="gets the folders events and sessions")
    generate_cmd.add_argument("--events", type=int, default=generate.DEFAULT_EVENT_ROWS)
    generate_cmd.add_argument(
        "--sessions", type=int, default=generate.DEFAULT_SESSION_ROWS
    )
    generate_cmd.add_argument("--seed", type=int, default=1)
    for field in fields(ValueRanges):
        option = f"--{field.name.replace('_', '-')}"
        generate_cmd.add_argument(
            option, type=int, nargs=2, default=field.default, metavar=("LOW", "HIGH")
        )
    generate_cmd.set_defaults(run=_run_generate)

    inspect_cmd = subparsers.add_parser(
        "inspect", help="list Parquet files with size, rows and schema"
    )
    inspect_cmd.add_argument("folder")
    inspect_cmd.set_defaults(run=_run_inspect)

    compact_cmd = subparsers.add_parser(
        "compact", help="copy a key/value store to few files"
    )
    compact_cmd.add_argument("folder")
    compact_cmd.add_argument("output")
    compact_cmd.add_argument("quarantine")
    compact_cmd.set_defaults(run=_compact)

    plan_cmd = subparsers.add_parser(
        "plan", help="run a ready-made query on a folder of tables"
    )
    plan_cmd.add_argument(
        "name", help="a function in anchorline.plans, such as gaps.leakage_audit"
    )
    plan_cmd.add_argument("data_dir")
    plan_cmd.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are printed"
    )
    plan_cmd.set_defaults(run=_run_plan)
    return parser
