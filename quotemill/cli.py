"""Command-line interface for the daily pipeline, the live tables and individual jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from quotemill import schemas
from quotemill.operators.forecasting import LINEAR_TREND, METHODS
from quotemill.plans import (
    checks,
    daily,
    dashboard,
    forecast,
    history,
    ingest,
    models,
    scoring,
    transform,
    users,
)
from quotemill.session import build_session
from quotemill.settings import (
    DEFAULT_HORIZON_DAYS,
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_SYMBOLS,
    RunSettings,
)
from quotemill.sources.inputs import FORMATS, Inputs, scan_table
from quotemill.sources.tables import Warehouse
from quotemill.streaming import jobs as streams
from quotemill.streaming.live import read_feed_stream
from quotemill.streaming.tables import LiveTableFactory
from quotemill.streaming.views import MaterializedView


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    modules = (
        ingest,
        transform,
        forecast,
        daily,
        checks,
        dashboard,
        history,
        users,
        scoring,
        models,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. Any failure, including a failed data quality check, exits with an error."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "run_ts" in options:
        try:
            options.run = RunSettings(
                options.run_ts or _utc_now(),
                options.lookback_days,
                options.horizon_days,
            )
        except ValueError as error:
            parser.error(str(error))
    options.command(options)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _run_daily(options: argparse.Namespace) -> None:
    spark = build_session()
    read_quotes = partial(
        scan_table, spark, options.feed, schemas.QUOTE_FEED, options.format
    )
    symbols = (
        scan_table(spark, options.watchlist, schemas.WATCHLIST)
        if options.watchlist
        else options.symbols
    )
    warehouse = Warehouse(spark, options.warehouse, dict(options.table))
    if options.stream:
        quote_stream = read_feed_stream(spark, options.feed, file_format=options.format)
        LiveTableFactory(warehouse).stored_prices().catch_up(quote_stream)
        daily.DailyRun(symbols, warehouse, options.run, options.method).finish(
            options.stop_after
        )
    else:
        daily.run_daily_pipeline(
            read_quotes,
            symbols,
            warehouse,
            options.run,
            options.method,
            options.replace,
            options.stop_after,
        )
    if options.register:
        for spec in daily.STEPS.values():
            warehouse.table(spec).register()
    daily.count_table_rows(warehouse).show()


def _run_live(options: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    factory = LiveTableFactory(warehouse, options.buckets)
    inputs = Inputs(spark, options.warehouse)

    def build_price_views() -> list[MaterializedView]:
        """Build the views for each micro-batch, so the lookback window advances and new forecasts are scored."""
        settings = replace(options.run, run_ts=options.run_ts or _utc_now())
        return [
            factory.indicators(),
            factory.alerts(),
            factory.trend_forecasts(settings),
            factory.scores(inputs),
        ]

    queries = []
    for table in (
        factory.prices(build_price_views, inputs.stored_paths(schemas.PRICES)),
        factory.reports([factory.corrections()]),
        factory.sightings([factory.hours()]),
    ):
        table.refresh_views()
        quote_stream = read_feed_stream(
            spark, options.feed, options.files_per_batch, options.format
        )
        queries.append(table.start(quote_stream, options.every))
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.name]
    parameters = inspect.signature(job).parameters
    common_kwargs = {"run": options.run, "out_dir": options.warehouse}
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in parameters
    }
    for name, raw_value in options.set:
        if name not in list(parameters)[2:] or name in common_kwargs:
            raise SystemExit(f"{options.name} has no parameter {name!r} to set")
        job_kwargs[name] = _coerce_to_default_type(parameters[name].default, raw_value)
    result = job(build_session(), options.data, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _coerce_to_default_type(default: object, text: str) -> object:
    """Parse ``text`` as the type of a parameter's default. A default of None implies an integer count."""
    if isinstance(default, tuple):
        return tuple(
            _coerce_to_default_type(default[0], item) for item in text.split(",")
        )
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if isinstance(default, bool):
        return text.lower() == "true"
    return int(text) if default is None else type(default)(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_location(text: str) -> tuple[str, str]:
    step, path = _parse_key_value(text)
    if step not in daily.STEPS:
        raise argparse.ArgumentTypeError(f"choose a step from {', '.join(daily.STEPS)}")
    return daily.STEPS[step].name, path


def _build_parser() -> argparse.ArgumentParser:
    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument(
        "--run-ts",
        type=datetime.fromisoformat,
        help="UTC, by default now; repeat it to resume a run",
    )
    run_parser.add_argument("--lookback-days", type=int, default=DEFAULT_LOOKBACK_DAYS)
    run_parser.add_argument("--horizon-days", type=int, default=DEFAULT_HORIZON_DAYS)
    feed_parser = argparse.ArgumentParser(add_help=False)
    feed_parser.add_argument(
        "--feed", required=True, help="file or folder of landed quotes"
    )
    feed_parser.add_argument("--format", choices=FORMATS, default="parquet")
    feed_parser.add_argument("--warehouse", required=True, help="folder of the tables")

    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    daily_parser = subparsers.add_parser(
        "daily",
        parents=[feed_parser, run_parser],
        help="load, transform, forecast and publish",
    )
    daily_parser.set_defaults(command=_run_daily)
    daily_parser.add_argument(
        "--symbols",
        default=DEFAULT_SYMBOLS,
        help="a JSON array or a comma-separated list",
    )
    daily_parser.add_argument(
        "--watchlist", help="Parquet with a symbol column, instead of --symbols"
    )
    daily_parser.add_argument("--method", choices=METHODS, default=LINEAR_TREND)
    load_mode = daily_parser.add_mutually_exclusive_group()
    load_mode.add_argument(
        "--replace",
        action="store_true",
        help="keep only the lookback in the price table",
    )
    load_mode.add_argument(
        "--stream",
        action="store_true",
        help="load only the files that are new, for all symbols",
    )
    daily_parser.add_argument(
        "--register",
        action="store_true",
        help="name the tables in the catalog; once is enough",
    )
    daily_parser.add_argument("--stop-after", choices=daily.STEPS, default="final")
    daily_parser.add_argument(
        "--table",
        type=_parse_location,
        action="append",
        default=[],
        metavar="STEP=PATH",
        help="move one table",
    )

    live_parser = subparsers.add_parser(
        "live", parents=[feed_parser, run_parser], help="keep the live tables current"
    )
    live_parser.set_defaults(command=_run_live)
    live_parser.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop when caught up",
    )
    live_parser.add_argument("--files-per-batch", type=int)
    live_parser.add_argument(
        "--buckets",
        type=int,
        help="folders of a new view by symbol; by default one for each core",
    )

    job_parser = subparsers.add_parser("job", parents=[run_parser], help="run one job")
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument("name", choices=jobs(), metavar="NAME")
    job_parser.add_argument(
        "--data", required=True, help="folder of inputs, or a warehouse"
    )
    job_parser.add_argument(
        "--warehouse", help="where a job that writes keeps its tables"
    )
    job_parser.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    job_parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder, instead of showing its start",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
