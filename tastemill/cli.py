"""Command-line interface that exposes every job as `tastemill <command> <locations> [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.als import AlsParams, parameter_grid
from tastemill.operators.selection import cross_validate
from tastemill.plans import (
    documents,
    exchange,
    loading,
    models,
    recommender,
    reports,
    tables,
)
from tastemill.queries.catalog import QUERIES
from tastemill.schemas import DOCUMENT_FIELDS, TABLES
from tastemill.session import session_builder, get_shared_dir
from tastemill.sources.store import MissingTableError, Store
from tastemill.sources.tables import scan_table, stream_table
from tastemill.sources.text import TextFiles
from tastemill.streaming import ingest, learning, monitors


@dataclass(frozen=True)
class PositionalArg:
    """A positional CLI argument. `open` converts its string value to the job's next positional argument."""

    name: str
    help: str
    open: Callable[[SparkSession, str], Any] = lambda spark, value: value
    choices: Sequence[str] | None = None


@dataclass(frozen=True)
class OptionGroup:
    """Flags passed to the job as keyword arguments, or combined by `build` into one argument named by `keyword`."""

    flags: dict[str, dict]
    keyword: str | None = None
    build: Callable[..., Any] | None = None


def _table(name: str, reader: Callable = scan_table) -> PositionalArg:
    hint = (
        "Parquet file or folder, or <store>/<table>"
        if reader is scan_table
        else "folder where Parquet files arrive"
    )
    return PositionalArg(
        name, f"the {name} table: {hint}", partial(reader, schema=TABLES[name])
    )


FILES = PositionalArg("files", "text file, or folder of them", TextFiles)
STORE = PositionalArg("store", "folder that the job publishes its tables to", Store)
MODEL = PositionalArg(
    "model",
    "store that holds the model",
    lambda spark, root: models.load_model(Store(spark, root)),
)
TARGET = PositionalArg(
    "target",
    "folder that gets one subfolder per table or type, for other programs to read",
)
LOCATION = PositionalArg("location", "Parquet file or folder")
ROWS = PositionalArg("rows", "Parquet file or folder, or <store>/<table>", scan_table)
TABLE = PositionalArg("table", "name of a table in the store")
INPUT_TABLE = PositionalArg("table", "which table the files hold", choices=list(TABLES))
DOCUMENT_TABLE = PositionalArg(
    "table", "document table to add to", choices=["ratings", "user_lists"]
)
DOC_TYPE = PositionalArg(
    "doc_type", "type of the documents", choices=list(DOCUMENT_FIELDS)
)
RATINGS = _table("ratings")
FEED = _table("rating_feed")
REQUESTS = _table("doc_requests")
MOVIES = _table("movies")
ITEM_FACTORS = _table("item_factors")
LIVE_FEED = _table("rating_feed", stream_table)

GRID = OptionGroup(
    {
        "ranks": {"type": int, "nargs": "+", "help": "vector lengths to try"},
        "regs": {"type": float, "nargs": "+", "help": "regularization values to try"},
        "iterations": {"type": int, "nargs": "+", "help": "iteration counts to try"},
    },
    "grid",
    parameter_grid,
)
REG = OptionGroup({"reg": {"type": float, "help": "regularization per rating"}})
PARAMS = OptionGroup(
    {
        "rank": {"type": int, "help": "vector length"},
        **REG.flags,
        "iterations": {"type": int, "help": "iterations of alternating least squares"},
        "seed": {"type": int, "help": "seed of the random start"},
    },
    "params",
    AlsParams,
)
K = OptionGroup({"k": {"type": int, "help": "items per list"}})
FAIL_FAST = OptionGroup(
    {"fail_fast": {"action": "store_true", "help": "fail on the first malformed line"}}
)
FOLDS = OptionGroup({"folds": {"type": int, "help": "number of folds"}})
SWEEPS = OptionGroup({"sweeps": {"type": int, "help": "number of sweeps"}})
TABLE_FILTER = OptionGroup({"tables": {"nargs": "+", "help": "only these tables"}})
VERB = OptionGroup({"verb": {"help": "apply only the requests with this verb"}})
BATCH_BYTES = OptionGroup(
    {"batch_bytes": {"type": int, "help": "bytes of files to take at a time"}}
)
TRIGGER_INTERVAL = OptionGroup(
    {"every": {"help": "keep running, with a trigger interval such as '1 minute'"}}
)

COMMANDS: dict[str, tuple] = {
    "import-ratings": (loading.import_ratings, FILES, STORE, FAIL_FAST),
    "import-whole-files": (loading.import_whole_files, FILES, STORE),
    "append-ratings": (loading.append_ratings, FILES, STORE),
    "check-ratings": (loading.check_ratings, FILES, STORE),
    "import-items": (loading.import_items, FILES, STORE),
    "merge-catalog": (loading.merge_catalog, FILES, STORE),
    "merge-feed": (loading.merge_feed, RATINGS, FEED, STORE),
    "renumber": (loading.renumber, STORE),
    "recreate": (tables.recreate, STORE),
    "bulk-write": (tables.bulk_write, ROWS, STORE, DOCUMENT_TABLE),
    "adopt": (tables.adopt, LOCATION, STORE, INPUT_TABLE),
    "compact": (tables.compact, STORE, TABLE),
    "list-folders": (tables.list_folders, STORE, TABLE_FILTER),
    "publish": (tables.publish, STORE, TARGET, TABLE_FILTER),
    "insert": (documents.insert, REQUESTS, STORE),
    "delete": (documents.delete, REQUESTS, STORE),
    "upsert": (documents.upsert, REQUESTS, STORE),
    "replay": (documents.apply_log, REQUESTS, STORE, VERB),
    "export-json": (exchange.export_json, ROWS, DOC_TYPE, TARGET),
    "import-json": (exchange.import_json, _table("json_docs"), DOC_TYPE, STORE),
    "summary": (reports.summarize, RATINGS),
    "add-audiences": (
        reports.add_to_audiences,
        RATINGS,
        MOVIES,
        PositionalArg("origin", "label of these ratings"),
        STORE,
    ),
    "split": (models.write_splits, RATINGS, STORE),
    "fit": (models.fit, RATINGS, STORE, PARAMS),
    "select": (models.select, RATINGS, STORE, GRID),
    "refit": (models.refit_and_predict, RATINGS, STORE, PARAMS),
    "cross-validate": (cross_validate, RATINGS, PARAMS, FOLDS),
    "promote": (models.retrain_and_promote, RATINGS, FEED, MODEL, STORE, PARAMS),
    "warm-start": (models.warm_start, RATINGS, ITEM_FACTORS, STORE, SWEEPS, REG),
    "add-users": (models.add_new_users, RATINGS, STORE, REG),
    "add-items": (models.add_new_items, MOVIES, STORE, REG),
    "train": (recommender.train, RATINGS, STORE, GRID),
    "recommend": (recommender.train_and_recommend, RATINGS, STORE, GRID, K),
    "recommend-from-files": (recommender.recommend_from_files, FILES, STORE, GRID, K),
    "publish-lists": (recommender.publish_lists, MODEL, STORE, K),
    "stream-files": (ingest.import_lines, FILES, STORE, TRIGGER_INTERVAL, BATCH_BYTES),
    "stream-feed": (ingest.store_feed, LIVE_FEED, STORE, TRIGGER_INTERVAL),
    "stream-current": (ingest.current_ratings, LIVE_FEED, STORE, TRIGGER_INTERVAL),
    "stream-upserts": (
        ingest.upsert_documents,
        _table("doc_requests", stream_table),
        STORE,
        TRIGGER_INTERVAL,
    ),
    "stream-summary": (monitors.daily_summary, LIVE_FEED, STORE, TRIGGER_INTERVAL),
    "stream-trending": (monitors.trending_items, LIVE_FEED, STORE, TRIGGER_INTERVAL),
    "stream-error": (monitors.model_error, LIVE_FEED, MODEL, STORE, TRIGGER_INTERVAL),
    "stream-lists": (
        learning.refresh_recommendations,
        LIVE_FEED,
        ITEM_FACTORS,
        STORE,
        K,
        REG,
        TRIGGER_INTERVAL,
    ),
    "stream-retrain": (
        learning.retrain,
        LIVE_FEED,
        RATINGS,
        STORE,
        PARAMS,
        TRIGGER_INTERVAL,
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemill", description="A film rating store and its recommender."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print the first N rows of the result",
    )
    output_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )

    for name, (job, *arg_specs) in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[output_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for spec in arg_specs:
            if isinstance(spec, PositionalArg):
                subparser.add_argument(spec.name, help=spec.help, choices=spec.choices)
                continue
            for flag, settings in spec.flags.items():
                subparser.add_argument(
                    f"--{flag.replace('_', '-')}", default=argparse.SUPPRESS, **settings
                )

    query_parser = subparsers.add_parser(
        "query",
        parents=[output_parser],
        help="Run one of the standard queries on a data folder.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}: {inspect.getdoc(query_fn)}"
            for name, query_fn in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name",
        choices=list(QUERIES),
        metavar="name",
        help="one of the queries listed below",
    )
    query_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. Fail fast on a cluster that has no shared directory."""
    get_shared_dir(spark)
    is_query = args.command == "query"
    result = (
        QUERIES[args.name](spark, args.data_dir)
        if is_query
        else _call_job(spark, vars(args))
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        if args.output:
            result.write.parquet(args.output)
            result = spark.read.schema(result.schema).parquet(args.output)
        # Show the result by default when it is not written to a store or directory.
        if args.show or not (args.output or STORE.name in args or TARGET.name in args):
            result.show(args.show or 20, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        run(session_builder(f"tastemill {args.command}").getOrCreate(), args)
    except (AnalysisException, MissingTableError, FileExistsError) as error:
        raise SystemExit(f"tastemill {args.command}: {error}") from error


def _call_job(spark: SparkSession, parsed_args: dict[str, Any]) -> Any:
    job, *arg_specs = COMMANDS[parsed_args["command"]]
    job_args, job_kwargs = [], {}
    for spec in arg_specs:
        if isinstance(spec, PositionalArg):
            job_args.append(spec.open(spark, parsed_args[spec.name]))
            continue
        options = {
            flag: parsed_args[flag] for flag in spec.flags if flag in parsed_args
        }
        job_kwargs |= {spec.keyword: spec.build(**options)} if spec.build else options
    return job(*job_args, **job_kwargs)
