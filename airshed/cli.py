"""The command line: the scheduled refresh, its single stages, and the ready-made plans."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from airshed import __version__
from airshed.jobs.feeds import Feed, LiveFeed, RecordedFeed
from airshed.jobs.gold import STANDARD_STAGING, Gold, build_gold
from airshed.jobs.ingest import DEFAULT_COUNTRY_ID, Ingest
from airshed.jobs.models import read_report_models, read_staging_models
from airshed.jobs.refresh import refresh
from airshed.operators.requests import (
    GEOCODE_ZOOM,
    LOCATIONS_PAGE_SIZE,
    MEASUREMENTS_PAGE_SIZE,
)
from airshed.plans.catalog import plans
from airshed.schemas import BRONZE_TABLES
from airshed.session import build_session
from airshed.sources.dataset import Dataset, TableSource
from airshed.sources.http import build_air_quality_service, build_geocoding_service
from airshed.sources.jdbc import Database
from airshed.sources.loading import LoadMethod
from airshed.sources.tables import Layer

# Read secrets from environment variables to keep them out of process lists and job history.
API_KEY_ENV_VAR = "AIRSHED_API_KEY"
DATABASE_ENV_VAR_TEMPLATE = "AIRSHED_{layer}_{setting}"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Exceptions propagate so the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in plans().items():
            print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    options.run(spark or build_session(), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    load_methods = {
        name: getattr(options, name) or options.load_method for name in BRONZE_TABLES
    }
    ingest = _build_ingest(spark, options)
    gold = _open_layer(spark, options.gold, "gold")
    models = _load_models(spark, options)
    refresh(
        ingest, gold, options.country, load_methods, resume=options.resume, **models
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.dry_run and options.table != "measurements":
        raise ValueError("only the measurements have a dry run")
    ingest = _build_ingest(spark, options)
    if options.table == "locations":
        df = ingest.locations(options.country, options.load_method)
    elif options.table == "sensors":
        df = ingest.sensors(options.load_method)
    else:
        df = ingest.measurements(options.load_method, dry_run=options.dry_run)
    df.show(5)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_ingest(spark, options).backfill(
        options.start, options.end, options.load_method
    ).show(5)


def _gold(spark: SparkSession, options: argparse.Namespace) -> None:
    bronze = _open_source(spark, options.bronze, "bronze")
    gold = _open_layer(spark, options.gold, "gold")
    build_gold(bronze, gold, options.run_time, **_load_models(spark, options))


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    df = plans()[options.name](spark, options.data_dir)
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _build_ingest(spark: SparkSession, options: argparse.Namespace) -> Ingest:
    feed = _build_feed(spark, options)
    bronze = _open_layer(spark, options.bronze, "bronze")
    flags = options.strict, options.only_new_days
    return Ingest(
        feed, bronze, options.run_time, *flags, page_size=options.readings_per_page
    )


def _build_feed(spark: SparkSession, options: argparse.Namespace) -> Feed:
    if options.recorded:
        return RecordedFeed(_open_source(spark, options.recorded, "recorded"))
    if not (options.geocoder_url and options.landing):
        raise ValueError("--service-url also needs --geocoder-url and --landing")
    service = build_air_quality_service(
        options.service_url,
        os.environ.get(API_KEY_ENV_VAR, ""),
        requests_per_second=options.requests_per_second,
        connections=options.connections,
    )
    geocoder = build_geocoding_service(options.geocoder_url, f"airshed/{__version__}")
    landing = Layer(spark, options.landing)
    kwargs = {"page_size": options.stations_per_page, "zoom": options.zoom}
    return LiveFeed.for_run(
        service, geocoder, landing, options.country, options.run_time, **kwargs
    )


def _open_layer(spark: SparkSession, uri: str, layer_name: str) -> Gold:
    if not uri.startswith("jdbc:"):
        return Layer(spark, uri)
    credentials = {
        setting: os.environ[env_var]
        for setting in ("user", "password")
        if (
            env_var := DATABASE_ENV_VAR_TEMPLATE.format(
                layer=layer_name, setting=setting
            ).upper()
        )
        in os.environ
    }
    return Database(spark, uri, credentials)


def _open_source(spark: SparkSession, uri: str, layer_name: str) -> TableSource:
    """Open a database, a directory of exported tables, or a layer written by this library."""
    dataset = Dataset(spark, uri)
    if uri.startswith("jdbc:") or not dataset.table_names():
        return _open_layer(spark, uri, layer_name)
    return dataset


def _load_models(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Sequence]:
    staging_dir = options.staging_models
    reports_dir = options.report_models
    return {
        "staging": (
            read_staging_models(spark, staging_dir) if staging_dir else STANDARD_STAGING
        ),
        "own_reports": read_report_models(spark, reports_dir) if reports_dir else (),
    }


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    load_method_kwargs = {
        "type": str.lower,
        "choices": [method.value for method in LoadMethod],
    }

    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--bronze", required=True, help="folder or JDBC address of bronze"
    )
    common_args.add_argument(
        "--run-time",
        type=_parse_datetime,
        default=datetime.now(UTC).replace(microsecond=0),
        help="the instant that the run stands for, in ISO 8601 (default: now)",
    )

    ingest_args = argparse.ArgumentParser(add_help=False)
    source_group = ingest_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--recorded", help="folder of responses that were landed earlier"
    )
    source_group.add_argument(
        "--service-url", help=f"the live service; its key is in {API_KEY_ENV_VAR}"
    )
    ingest_args.add_argument("--geocoder-url", help="the live reverse geocoder")
    ingest_args.add_argument(
        "--landing", help="folder in which live responses are kept"
    )
    ingest_args.add_argument("--requests-per-second", type=float, default=1.0)
    ingest_args.add_argument("--connections", type=int, default=8)
    ingest_args.add_argument(
        "--stations-per-page", type=int, default=LOCATIONS_PAGE_SIZE
    )
    ingest_args.add_argument(
        "--readings-per-page", type=int, default=MEASUREMENTS_PAGE_SIZE
    )
    ingest_args.add_argument(
        "--zoom", type=int, default=GEOCODE_ZOOM, help="geocoding detail"
    )
    ingest_args.add_argument("--country", type=int, default=DEFAULT_COUNTRY_ID)
    ingest_args.add_argument(
        "--load-method", default=LoadMethod.UPSERT, **load_method_kwargs
    )
    ingest_args.add_argument(
        "--strict", action="store_true", help="fail instead of setting aside"
    )
    ingest_args.add_argument(
        "--only-new-days", action="store_true", help="skip stored readings"
    )

    publish_args = argparse.ArgumentParser(add_help=False)
    publish_args.add_argument(
        "--gold", required=True, help="folder or JDBC address of gold"
    )
    publish_args.add_argument("--staging-models", help="folder of models to stage with")
    publish_args.add_argument("--report-models", help="folder of further report models")

    parser = argparse.ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[common_args, ingest_args, publish_args], help="all stages"
    )
    for name in BRONZE_TABLES:
        refresh_parser.add_argument(
            f"--{name}", help="this table's own load method", **load_method_kwargs
        )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="skip what this run time has loaded"
    )
    refresh_parser.set_defaults(run=_refresh)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[common_args, ingest_args], help="load one bronze table"
    )
    ingest_parser.add_argument("table", choices=list(BRONZE_TABLES))
    ingest_parser.add_argument(
        "--dry-run", action="store_true", help="show the batch, load nothing"
    )
    ingest_parser.set_defaults(run=_ingest)

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[common_args, ingest_args], help="load any span"
    )
    backfill_parser.add_argument(
        "start", type=_parse_datetime, help="the first period start to load"
    )
    backfill_parser.add_argument(
        "end", type=_parse_datetime, help="the first period start to leave out"
    )
    backfill_parser.set_defaults(run=_backfill)

    gold_parser = subparsers.add_parser(
        "gold", parents=[common_args, publish_args], help="stage and publish"
    )
    gold_parser.set_defaults(run=_gold)

    plan_parser = subparsers.add_parser(
        "plan", help="run a ready-made plan on exported tables"
    )
    plan_parser.add_argument("name", choices=list(plans()), metavar="name")
    plan_parser.add_argument("data_dir")
    plan_parser.add_argument(
        "--output", help="new folder to write the result to (default: show it)"
    )
    plan_parser.set_defaults(run=_plan)

    subparsers.add_parser("list", help="name and describe the ready-made plans")
    return parser
