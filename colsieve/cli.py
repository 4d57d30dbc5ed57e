"""Command-line interface to scan tables, or to list and run the built-in jobs."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from colsieve.detectors.base import DEFAULT_THRESHOLD, Combined, Detector, DropRepeats
from colsieve.detectors.names import NameDetector
from colsieve.detectors.recognizer import Recognizer
from colsieve.detectors.registry import Registry
from colsieve.functions.table_pattern import TablePattern
from colsieve.jobs import discover_jobs
from colsieve.models.lexicon import lexicon_model
from colsieve.models.onnx import onnx_model
from colsieve.operators.report import MODEL_BAND, PATTERN_BAND
from colsieve.operators.sampling import DEFAULT_SAMPLE_SIZE
from colsieve.scan import scan_tables
from colsieve.sources.catalog import Catalog, FolderCatalog, SessionCatalog
from colsieve.sources.shared import get_job_dir


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("colsieve").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    kv_opts = {"action": "append", "type": _parse_key_value, "default": []}
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **kv_opts
    )
    common.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )

    registry = argparse.ArgumentParser(add_help=False, parents=[common])
    add_arg = registry.add_argument
    add_arg(
        "--registry",
        help="a Parquet table of recognizers, in place of the built-in ones",
    )
    add_arg(
        "--remove",
        action="append",
        default=[],
        metavar="NAME",
        help="leave out a recognizer",
    )
    add_arg(
        "--deny",
        metavar="TYPE=TERM",
        help="report a term as this entity type",
        **kv_opts,
    )
    add_arg(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="lowest score that counts",
    )

    parser = argparse.ArgumentParser(prog="colsieve", description=__doc__)
    commands = parser.add_subparsers(required=True)

    scan = commands.add_parser(
        "scan", parents=[registry], help="scan the tables of a pattern"
    )
    scan.set_defaults(command=_run_scan)
    add_arg = scan.add_argument
    add_arg(
        "tables",
        type=_pattern,
        help="catalog.schema.table, with * for any run of characters",
    )
    add_arg(
        "--root",
        help="Parquet tables in ROOT/catalog/schema, in place of Spark's catalog",
    )
    add_arg(
        "--sample-size", type=int, default=DEFAULT_SAMPLE_SIZE, help="rows per table"
    )
    add_arg("--all-rows", action="store_true", help="scan every row")
    add_arg(
        "--any-rows",
        action="store_true",
        help="sample the rows that are quickest to read",
    )
    add_arg("--key-column", help="sample by this column, in the tables that have it")
    add_arg(
        "--seed",
        type=int,
        help="draw a random sample with this seed, whatever the keys",
    )
    model_group = scan.add_mutually_exclusive_group()
    model_group.add_argument(
        "--lexicon", help="also tag the names in this Parquet table"
    )
    model_group.add_argument("--model-dir", help="also tag names with this ONNX model")
    add_arg(
        "--names-only",
        action="store_true",
        help="use the name model without any recognizer",
    )
    add_arg(
        "--drop-repeats",
        action="store_true",
        help="ignore values where a type hits twice",
    )
    add_arg(
        "--flagged",
        action="store_true",
        help="print only the findings in the review band",
    )
    add_arg("--output-dir", help="save the full report in this folder")
    add_arg(
        "--save-as",
        metavar="TABLE",
        help="save the full report as a table of Spark's catalog",
    )

    listing = commands.add_parser(
        "recognizers", parents=[registry], help="list what a scan uses"
    )
    listing.set_defaults(command=_list_recognizers)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser("run", parents=[common], help="run a ready-made job")
    run.set_defaults(command=_run_job)
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see 'colsieve jobs'"
    )
    run.add_argument("data_dir", help="the folder with the <table>.parquet inputs")
    run.add_argument(
        "--set", metavar="NAME=VALUE", help="a keyword argument of the job", **kv_opts
    )
    source = run.add_mutually_exclusive_group()
    source.add_argument(
        "--root", help="scan the Parquet tables in ROOT/catalog/schema instead"
    )
    source.add_argument(
        "--spark-catalog", action="store_true", help="scan Spark's tables instead"
    )
    run.add_argument(
        "--write", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    return parser


def _run_scan(args: argparse.Namespace) -> None:
    spark = _session(args)
    catalog = _catalog(spark, args)
    sample_size = None if args.all_rows else args.sample_size
    sampling = {
        "key_column": args.key_column,
        "seed": args.seed,
        "repeatable": not args.any_rows,
    }
    scan = scan_tables(
        catalog, args.tables, _detector(spark, args), sample_size, **sampling
    )
    if args.output_dir or args.save_as:
        scan.save(get_job_dir(spark, "scan", args.output_dir), args.save_as)
    band = MODEL_BAND if args.names_only else PATTERN_BAND
    scan.report(band if args.flagged else None).show(args.show, truncate=False)
    if not scan.failures().isEmpty():
        print("The detector failed on values of these columns:")
        scan.failures().show(args.show, truncate=False)
    if not scan.unreadable().isEmpty():
        print("These tables could not be read:")
        scan.unreadable().show(args.show, truncate=False)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    return FolderCatalog(spark, args.root) if args.root else SessionCatalog(spark)


def _detector(spark: SparkSession, args: argparse.Namespace) -> Detector:
    detectors = []
    if args.lexicon:
        model = lexicon_model(spark.read.parquet(args.lexicon))
        detectors.append(NameDetector(model, threshold=args.threshold))
    elif args.model_dir:
        detectors.append(
            NameDetector(onnx_model(args.model_dir), threshold=args.threshold)
        )
    elif args.names_only:
        raise SystemExit("--names-only needs --lexicon or --model-dir")
    if not args.names_only:
        detectors.append(_build_registry(spark, args).detector(args.threshold))
    detector = Combined(*detectors) if len(detectors) > 1 else detectors[0]
    return DropRepeats(detector) if args.drop_repeats else detector


def _build_registry(spark: SparkSession, args: argparse.Namespace) -> Registry:
    registry = Registry.predefined(spark)
    if args.registry:
        registry = Registry(spark.read.parquet(args.registry))
    terms = {}
    for entity_type, term in args.deny:
        terms.setdefault(entity_type, []).append(term)
    deny_recognizers = (Recognizer(f"denied_{t}", t, deny_list=terms[t]) for t in terms)
    return registry.remove(*args.remove).add(*deny_recognizers)


def _list_recognizers(args: argparse.Namespace) -> None:
    _build_registry(_session(args), args).listing(args.threshold).show(
        args.show, truncate=False
    )


def _list_jobs(_args: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        options = list(inspect.signature(job).parameters)[2:]
        print(
            f"{name}({', '.join(options)})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _run_job(args: argparse.Namespace) -> None:
    options = {name: _parse_literal(value) for name, value in args.set}
    if args.root or args.spark_catalog:
        options["catalog"] = _catalog(_session(args), args)
    job = discover_jobs()[args.job]
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as error:
        raise SystemExit(f"{args.job}: {error}") from error
    result_df = job(_session(args), args.data_dir, **options)
    if args.write:
        result_df.write.parquet(args.write)
    else:
        result_df.show(args.show, truncate=False)


def _session(args: argparse.Namespace) -> SparkSession:
    # Disable the Spark UI by default because query plans expose the deny lists.
    conf = {
        "spark.app.name": "colsieve",
        "spark.ui.enabled": "false",
        **dict(args.conf),
    }
    return SparkSession.builder.config(map=conf).getOrCreate()


def _pattern(text: str) -> str:
    if not TablePattern.is_well_formed(text):
        raise argparse.ArgumentTypeError(f"expected catalog.schema.table, got {text!r}")
    return text


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_literal(text: str) -> object:
    """Parse a Python literal such as a number, ``None`` or a list; fall back to the raw string."""
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text
