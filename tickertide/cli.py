"""Command-line interface: ``tickertide job <name>`` and ``tickertide query <name>``.

Each command wraps a library function and derives its options from that function's signature.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date, time
from types import ModuleType, NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tickertide.functions.dates import end_of_day, parse_day
from tickertide.jobs import (
    deliveries,
    ingest,
    publish,
    refresh,
    research,
    senses,
    streams,
    upkeep,
)
from tickertide.jobs import mentions as mention_jobs
from tickertide.jobs import sentiment as sentiment_jobs
from tickertide.plans import (
    dashboard,
    feed,
    forum,
    history,
    mentions,
    models,
    news,
    sentiment,
)
from tickertide.session import build_session
from tickertide.sources.database import Database
from tickertide.sources.files import Folder
from tickertide.sources.pages import PageTable
from tickertide.sources.posts import PostHistory, PostTable
from tickertide.sources.stored import MentionTable, SentimentTable, StoredTable
from tickertide.sources.tables import InputTables, InputSource
from tickertide.workspace import temporary_scratch

JOBS = (
    refresh.import_history,
    refresh.daily_refresh,
    deliveries.load_delivery,
    mention_jobs.append_daily_mentions,
    mention_jobs.recount_mentions,
    mention_jobs.backfill_mentions,
    mention_jobs.compact_mentions,
    mention_jobs.apply_catalog_update,
    sentiment_jobs.overwrite_daily_sentiment,
    sentiment_jobs.upsert_daily_sentiment,
    sentiment_jobs.start_story_archive,
    sentiment_jobs.merge_story_archive,
    research.export_signals,
    research.calibrate_scorer,
    senses.train_sense_model,
    senses.count_sense_mentions,
    ingest.load_landed_files,
    ingest.pack_feed_files,
    ingest.load_post_feed,
    ingest.start_post_table,
    ingest.merge_post_feed,
    ingest.record_post_history,
    ingest.load_asset_catalog,
    ingest.load_removal_words,
    ingest.load_lexicon,
    ingest.load_modifier_words,
    ingest.pack_page_files,
    upkeep.start_post_versions,
    upkeep.load_post_versions,
    upkeep.expire_superseded_versions,
    upkeep.forget_post_history,
    upkeep.list_expired_copies,
    publish.refresh_dashboard,
    publish.write_fetch_list,
    publish.publish_to_database,
    streams.stream_incremental_mentions,
    streams.stream_daily_mentions,
    streams.stream_trending_symbols,
    streams.stream_mention_bursts,
    streams.stream_posts_after_news,
    streams.stream_feed_leaderboard,
    streams.stream_page_sentiment,
)
QUERY_MODULES = (mentions, feed, news, sentiment, dashboard, history, forum, models)

# Query options that override an input table with a stored table: option -> (input name, class).
_STORED_INPUTS = {
    "mentions": ("mention_history", MentionTable),
    "sentiment": ("sentiment_history", SentimentTable),
    "posts": ("submissions", PostTable),
}


def _iter_public_functions(module: ModuleType) -> Iterator[Callable]:
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module.__name__ and not name.startswith("_"):
            yield function


QUERIES = tuple(
    function for module in QUERY_MODULES for function in _iter_public_functions(module)
)


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function, eval_str=True).parameters.values())


def _get_parameter_type(parameter: inspect.Parameter):
    """Return a parameter's annotated type, unwrapping ``T | None`` to ``T``."""
    type_args = get_args(parameter.annotation)
    return type_args[0] if NoneType in type_args else parameter.annotation


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = _get_parameter_type(parameter)
    if param_type is bool:
        return {"action": "store_true"}
    kwargs = {
        "type": {date: parse_day, time: time.fromisoformat, int: int}.get(
            param_type, str
        )
    }
    if get_origin(param_type) is Literal:
        kwargs["choices"] = get_args(param_type)
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    command = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=docstring.splitlines()[0],
        description=docstring,
    )
    command.set_defaults(function=function)
    for parameter in _get_parameters(function):
        if parameter.annotation not in (SparkSession, InputSource):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    return command


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and queries."""
    parser = argparse.ArgumentParser(prog="tickertide")
    subparsers = parser.add_subparsers(required=True)
    job_parser = subparsers.add_parser("job", help="write stored tables")
    job_commands = job_parser.add_subparsers(required=True, metavar="name")
    for function in JOBS:
        _add_command(job_commands, function).set_defaults(show=0, save=None)
    query_parser = subparsers.add_parser(
        "query", help="answer a question from input and stored tables"
    )
    query_commands = query_parser.add_subparsers(required=True, metavar="name")
    for function in QUERIES:
        command = _add_command(query_commands, function)
        command.add_argument("--folder", help="the folder of input tables")
        for option, (name, _) in _STORED_INPUTS.items():
            command.add_argument(
                f"--{option}", help=f"a stored table to read as {name}"
            )
        command.add_argument("--pages", help="a page table to read as quote_pages")
        command.add_argument(
            "--post-history", help="a post history to read as submissions"
        )
        command.add_argument(
            "--known-on",
            type=parse_day,
            help="hide the posts and pages that came after this day",
        )
        command.add_argument(
            "--database", help="settings of a database with both histories"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        command.add_argument(
            "--save", help="a new folder for all rows, instead of printing some"
        )
    return parser


def _build_query_inputs(spark: SparkSession, args: argparse.Namespace) -> InputTables:
    inputs = InputTables(spark, args.folder)
    if args.pages:
        inputs = inputs.with_pages(PageTable(spark, args.pages))
    if args.database:
        database = Database.from_settings_file(spark, args.database)
        inputs = publish.with_published_history(inputs, database)
    for option, (name, table_cls) in _STORED_INPUTS.items():
        if path := getattr(args, option):
            inputs = inputs.with_live(**{name: table_cls(spark, path).read})
    if args.post_history:
        inputs = inputs.with_post_history(PostHistory(spark, args.post_history))
    return inputs.before(end_of_day(args.known_on)) if args.known_on else inputs


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
):
    param_type = _get_parameter_type(parameter)
    if param_type is SparkSession:
        return spark
    if param_type == InputSource:
        return _build_query_inputs(spark, args)
    if (value := getattr(args, parameter.name)) is None:
        return None
    if param_type is Database:
        return Database.from_settings_file(spark, value)
    if inspect.isclass(param_type) and issubclass(
        param_type, (InputTables, StoredTable, Folder)
    ):
        return param_type(spark, value)
    return value


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job or query."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickertide").setLevel(logging.INFO)
    spark = build_session()
    parameters = _get_parameters(args.function)
    with temporary_scratch(spark):
        result = args.function(
            *(_resolve_argument(spark, param, args) for param in parameters)
        )
        if args.save:
            result.write.parquet(args.save)
        elif args.show:
            result.show(args.show, truncate=False)
