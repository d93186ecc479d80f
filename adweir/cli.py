"""Command-line interface: `python -m adweir <command> --help`.

A raw, count or quarantine table identifier is treated as a directory path if it contains a slash,
and as a catalog table name otherwise.

Secrets come from the environment, never from arguments: ADWEIR_API_KEY, ADWEIR_DATABASE_PASSWORD,
ADWEIR_SERVICE_API_KEY, and ADWEIR_KEY_<NAME> for each key that a template references.
"""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from adweir.errors import AdweirError, ConfigError
from adweir.jobs.dead_letters import build_recovered_schema, replay_dead_letters
from adweir.jobs.ingest import FEEDS, IngestJob, IngestOptions
from adweir.jobs.loader import QUARANTINE_SCHEMA
from adweir.jobs.maintenance import compact, evolve_schema
from adweir.jobs.relay import start_relay
from adweir.jobs.repair import LateRepair
from adweir.operators.deidentify import Deidentifier, InspectionTemplate, Template
from adweir.operators.hosted import HostedTemplate
from adweir.operators.requests import RequestLimits
from adweir.plans import catalog
from adweir.schema import FieldList
from adweir.session import build_session
from adweir.sources.base import ParquetSource
from adweir.sources.database import DatabaseSource
from adweir.sources.files import DEFAULT_CHARSET, CsvFolder
from adweir.sources.http import HttpSource, build_json_headers
from adweir.sources.topics import PUBLISH_LIMITS, FolderTopic, KafkaTopic, Topic
from adweir.storage.catalog import CatalogTable, open_sink
from adweir.storage.tables import AppendTable, open_table
from adweir.streaming.base import run_streams

_KEY_PREFIX = "ADWEIR_KEY_"
_TOPIC_HELP = "a topic folder, or kafka://servers/topic"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except AdweirError as error:
        parser.exit(1, f"adweir: {error}\n")


def create(args: Namespace) -> None:
    """Create empty tables and a topic folder. Ingestion never creates them automatically."""
    spark = build_session()
    count_fields = _load_fields(args.count_fields, "window_panes")
    for name_or_path, schema, time_column in (
        (args.raw_table, _load_raw_fields(args).struct, "LastUpdatedTime"),
        (args.count_table, count_fields.struct, "LastUpdatedTimestamp"),
        (args.quarantine_table, QUARANTINE_SCHEMA, "LastUpdatedTime"),
    ):
        if name_or_path and "/" in name_or_path:
            AppendTable.create(spark, name_or_path, schema)
        elif name_or_path:
            if not args.table_folder:
                raise ConfigError("a named table needs --table-folder for its files")
            location = f"{args.table_folder}/{name_or_path}"
            CatalogTable.create(spark, name_or_path, location, schema, time_column)
    if args.topic:
        FolderTopic(args.topic).create(spark)


def ingest(args: Namespace) -> None:
    """Load API, database, message and CSV records into the raw table and count them per tag."""
    options = ingest_options(args)
    job = IngestJob(build_session(), options)
    if args.backfill:
        job.backfill(args.backfill)
    elif args.once:
        job.catch_up()
    else:
        run_streams(job.spark, job.start)


def relay(args: Namespace) -> None:
    """Publish every line of every new file to a topic."""
    topic = _build_topic(args.topic, args.max_messages, args.max_bytes)
    spark = build_session()
    start_query = partial(
        start_relay, spark, args.files, topic, args.checkpoint, charset=args.charset
    )
    run_streams(
        spark,
        lambda: [start_query(poll_seconds=None if args.once else args.poll_seconds)],
    )


def replay(args: Namespace) -> None:
    """Replay quarantined messages that can be recovered with lenient JSON parsing."""
    spark = build_session()
    fields = _load_raw_fields(args)
    quarantine_table = open_sink(spark, args.quarantine_table)
    raw_table = open_sink(spark, args.raw_table)
    recovered_table = AppendTable.open_or_create(
        spark, args.recovered_table, build_recovered_schema(fields)
    )
    replay_dead_letters(quarantine_table, recovered_table, raw_table, fields)


def repair(args: Namespace) -> None:
    """Add quarantined late-arriving messages to the count table."""
    spark = build_session()
    quarantine_stream = ParquetSource.of_appends(
        open_sink(spark, args.quarantine_table)
    ).stream(spark)
    LateRepair(open_sink(spark, args.count_table), args.checkpoint).catch_up(
        quarantine_stream
    )


def compact_table(args: Namespace) -> None:
    """Compact a table's small files into a few files per day."""
    table = open_sink(build_session(), args.table)
    compact(table, args.time_column if isinstance(table, AppendTable) else None)


def widen_table(args: Namespace) -> None:
    """Evolve a catalog table's schema by adding new nullable fields from a field list."""
    evolve_schema(
        CatalogTable(build_session(), args.table), FieldList.load(args.fields)
    )


def superseded(args: Namespace) -> None:
    """List the paths in a table that new readers no longer need. Nothing is deleted."""
    table = (open_table if "/" in args.table else CatalogTable)(
        build_session(), args.table
    )
    for path in table.superseded():
        print(path)


def list_runs(args: Namespace) -> None:
    """List the predefined runs."""
    for name, run_fn in catalog.discover_runs().items():
        print(f"{name}: {inspect.getdoc(run_fn).splitlines()[0]}")


def run(args: Namespace) -> None:
    """Execute a predefined run on a directory of captured tables, and show or write the result."""
    result_df = catalog.discover_runs()[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def ingest_options(args: Namespace) -> IngestOptions:
    """Build and validate the ingest job's options without starting Spark."""
    headers = build_json_headers(os.environ.get("ADWEIR_API_KEY"))
    return IngestOptions(
        raw_table=args.raw_table,
        quarantine_table=args.quarantine_table,
        count_table=args.count_table,
        checkpoint=args.checkpoint,
        api=HttpSource(args.api_url, headers) if args.api_url else None,
        database=_build_database_source(args) if args.database_url else None,
        messages=_build_topic(args.topic) if args.topic else None,
        csv=CsvFolder(args.csv_files) if args.csv_files else None,
        templates=_load_templates(args),
        batch_size=args.batch_size,
        raw_fields=_load_raw_fields(args),
        lateness_seconds=args.lateness_seconds,
        csv_poll_seconds=args.csv_poll_seconds,
        csv_by_header=args.csv_by_header,
        launch=args.launch,
        panes=args.panes,
        lenient_json=args.lenient_json,
        fail_on_fault=args.fail_on_fault,
    )


def _load_fields(path: str | None, bundled_name: str) -> FieldList:
    return FieldList.load(path) if path else FieldList.bundled(bundled_name)


def _load_raw_fields(args: Namespace) -> FieldList:
    return _load_fields(args.raw_fields, "raw")


def _build_topic(
    uri: str, max_messages: int | None = None, max_bytes: int = PUBLISH_LIMITS.max_bytes
) -> Topic:
    if not uri.startswith("kafka://"):
        return FolderTopic(
            uri, RequestLimits(max_messages or PUBLISH_LIMITS.max_rows, max_bytes)
        )
    bootstrap_servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(
        bootstrap_servers, topic_name, max_bytes=max_bytes, max_messages=max_messages
    )


def _build_database_source(args: Namespace) -> DatabaseSource:
    if not args.database_query:
        raise ConfigError("--database-url needs --database-query")
    password = os.environ.get("ADWEIR_DATABASE_PASSWORD")
    return DatabaseSource(
        args.database_url,
        args.database_query,
        args.database_key,
        args.database_ranges,
        properties={"password": password} if password else {},
    )


def _load_templates(args: Namespace) -> dict[str, Deidentifier]:
    if args.template:
        return dict.fromkeys(args.deidentify or ["csv"], _build_deidentifier(args))
    if args.deidentify or args.inspect_template or args.service_url:
        raise ConfigError("de-identification needs --template")
    return {}


def _build_deidentifier(args: Namespace) -> Deidentifier:
    text_columns = [
        field.name for field in _load_raw_fields(args) if field.type == "STRING"
    ]
    if args.service_url:
        headers = build_json_headers(os.environ.get("ADWEIR_SERVICE_API_KEY"))
        return HostedTemplate(
            args.service_url,
            args.template,
            text_columns,
            args.service_batch_size,
            args.inspect_template,
            headers,
        )
    keys = {
        name.removeprefix(_KEY_PREFIX).lower(): value
        for name, value in os.environ.items()
        if name.startswith(_KEY_PREFIX)
    }
    template = Template.load(args.template, keys, args.template_folder)
    if args.inspect_template:
        inspection = InspectionTemplate.load(
            args.inspect_template, args.template_folder
        )
        return template.inspecting(text_columns, inspection)
    return template


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="adweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *required_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in required_options:
            subparser.add_argument(option, required=True, metavar="PATH")
        return subparser

    subparser = add_command("create", create)
    for option in ("--raw-table", "--count-table", "--quarantine-table", "--topic"):
        subparser.add_argument(option, metavar="PATH")
    subparser.add_argument("--raw-fields", help="JSON field list of the raw table")
    subparser.add_argument("--count-fields", help="JSON field list of the count table")
    subparser.add_argument(
        "--table-folder", metavar="PATH", help="where named tables keep their files"
    )

    _add_ingest_options(
        add_command(
            "ingest", ingest, "--raw-table", "--quarantine-table", "--checkpoint"
        )
    )

    subparser = add_command("relay", relay, "--files", "--checkpoint")
    subparser.add_argument("--topic", required=True, help=_TOPIC_HELP)
    subparser.add_argument("--poll-seconds", type=float, default=30)
    subparser.add_argument("--charset", default=DEFAULT_CHARSET)
    subparser.add_argument(
        "--max-messages", type=int, help="default: 1,000; refused for Kafka"
    )
    subparser.add_argument("--max-bytes", type=int, default=PUBLISH_LIMITS.max_bytes)
    subparser.add_argument("--once", action="store_true", help="stop when caught up")

    subparser = add_command(
        "replay", replay, "--quarantine-table", "--raw-table", "--recovered-table"
    )
    subparser.add_argument("--raw-fields", help="JSON field list of the raw table")
    add_command("repair", repair, "--quarantine-table", "--count-table", "--checkpoint")
    subparser = add_command("compact", compact_table, "--table")
    subparser.add_argument("--time-column", default="LastUpdatedTime")
    add_command("widen", widen_table, "--table", "--fields")
    add_command("superseded", superseded, "--table")

    add_command("list", list_runs)
    subparser = add_command("run", run)
    subparser.add_argument("name", choices=catalog.discover_runs(), metavar="name")
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output", metavar="PATH", help="new folder for the result, as Parquet"
    )
    return parser


def _add_ingest_options(parser: ArgumentParser) -> None:
    parser.add_argument("--count-table", metavar="PATH")
    parser.add_argument("--raw-fields", help="JSON field list of the raw table")
    parser.add_argument(
        "--batch-size", type=int, help="most files or offsets per micro-batch"
    )
    parser.add_argument("--lateness-seconds", type=int, default=0)
    parser.add_argument(
        "--lenient-json", action="store_true", help="forgive quoting and repeats"
    )
    parser.add_argument(
        "--fail-on-fault", action="store_true", help="stop at a faulty record"
    )
    parser.add_argument(
        "--panes", action="store_true", help="count in early and closing panes"
    )
    parser.add_argument(
        "--launch", default="first", help="a new name takes fresh snapshots"
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument("--once", action="store_true", help="stop when caught up")
    mode.add_argument(
        "--backfill", metavar="NAME", help="one bounded load, without windows"
    )

    sources = parser.add_argument_group("sources (at least one)")
    sources.add_argument("--api-url", action="append", help="may be repeated")
    sources.add_argument("--topic", help=_TOPIC_HELP)
    sources.add_argument("--csv-files", metavar="PATTERN")
    sources.add_argument("--csv-poll-seconds", type=float, default=600)
    sources.add_argument(
        "--csv-by-header", action="store_true", help="find columns by name"
    )
    sources.add_argument("--database-url", help="JDBC address")
    sources.add_argument("--database-query")
    sources.add_argument(
        "--database-key", help="integer column to read in parallel ranges of"
    )
    sources.add_argument("--database-ranges", type=int, default=8)

    privacy = parser.add_argument_group("de-identification (required for CSV files)")
    privacy.add_argument("--template", metavar="NAME")
    privacy.add_argument(
        "--inspect-template", metavar="NAME", help="detectors for the other text"
    )
    privacy.add_argument(
        "--template-folder", metavar="PATH", help="default: bundled templates"
    )
    privacy.add_argument("--deidentify", nargs="+", choices=FEEDS, help="default: csv")
    privacy.add_argument(
        "--service-url", help="use the templates stored at a hosted service"
    )
    privacy.add_argument(
        "--service-batch-size", type=int, help="rows per request to the service"
    )
