"""Command-line interface for scanning a folder of tables or raw dumps, or running a predefined job."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leaksift.operators.folder_scan import scan_folder
from leaksift.operators.raw_dumps import scan_dumps
from leaksift.plans.catalog import get_jobs
from leaksift.rules import BUILTIN, PROVIDERS
from leaksift.session import build_session
from leaksift.sources.files import FORMATS
from leaksift.sources.rule_packs import load_pack
from leaksift.sources.storage import store


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command using ``spark`` if provided, otherwise a session with the recommended settings."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_jobs().items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "scan":
        _run_scan(spark or build_session(), args)
    elif args.command == "scan-dumps":
        scan_dumps(spark or build_session(), args.input, args.output, args.pack)
    else:
        _run_job(spark or build_session(), args)


def _run_scan(spark: SparkSession, args: argparse.Namespace) -> None:
    pack = (
        load_pack(spark.read.parquet(args.rules[0]), args.rules[1])
        if args.rules
        else args.pack
    )
    scan_folder(
        spark,
        args.input,
        args.format,
        args.schema,
        args.keys,
        args.text,
        args.output,
        pack,
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_jobs()[args.job]
    if "output" in inspect.signature(job).parameters:
        job(spark, args.data_dir, output=args.output)
    else:
        store(job(spark, args.data_dir), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leaksift", description="Find leaked credentials with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    scan_parser = subparsers.add_parser(
        "scan", help="scan a folder of files and write the findings as Parquet"
    )
    scan_parser.add_argument("input", help="folder of files to scan")
    scan_parser.add_argument("output", help="new folder for the findings")
    scan_parser.add_argument("--format", choices=FORMATS, default="parquet")
    scan_parser.add_argument(
        "--schema",
        required=True,
        help='columns of the files, such as "id bigint, body string"',
    )
    scan_parser.add_argument("--text", required=True, help="column to scan")
    scan_parser.add_argument(
        "--keys", nargs="*", default=[], help="columns to copy into each finding"
    )
    rules_group = scan_parser.add_mutually_exclusive_group()
    rules_group.add_argument(
        "--rules",
        nargs=2,
        metavar=("TABLE", "PACK"),
        help="Parquet table of rules and the pack to use",
    )
    rules_group.add_argument(
        "--providers",
        dest="pack",
        action="store_const",
        const=PROVIDERS,
        help="add the provider rules",
    )
    scan_parser.set_defaults(pack=BUILTIN)

    dumps_parser = subparsers.add_parser(
        "scan-dumps", help="scan a folder of plain and gzip text files of any size"
    )
    dumps_parser.add_argument("input", help="folder of files to scan")
    dumps_parser.add_argument("output", help="new folder for the findings")
    dumps_parser.add_argument(
        "--providers",
        dest="pack",
        action="store_const",
        const=PROVIDERS,
        help="add the provider rules",
    )
    dumps_parser.set_defaults(pack=BUILTIN)

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument(
        "job",
        choices=get_jobs(),
        metavar="job",
        help="one of the names that the jobs command lists",
    )
    run_parser.add_argument("data_dir", help="folder of the company tables")
    run_parser.add_argument("output", help="folder for the job's results")
    return parser
