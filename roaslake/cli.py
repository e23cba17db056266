"""Daily ROAS and CAC reporting on Spark.

A location is a Parquet directory if it contains a slash, and otherwise a catalog table. A job
stopped by a stale source or a failed check prints the reason and exits with status 3.
"""

import argparse
import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from roaslake.operators.checks import ERROR, worst_status
from roaslake.operators.freshness import source_freshness
from roaslake.plans.alerting import backfill_alerts, get_alert_threshold, run_alert
from roaslake.plans.build import build_models
from roaslake.plans.catalog import publish_models
from roaslake.plans.daily_run import PUBLISHED, RunResult, run_daily, run_incrementally
from roaslake.plans.ingest import FileLoader, append_new_loads
from roaslake.plans.maintenance import LOOKBACK_DAYS, compact_history, roll_back_loads
from roaslake.plans.models import InputLocations, Models
from roaslake.plans.refresh import IncrementalReport
from roaslake.session import build_session
from roaslake.settings import (
    DEFAULT_START_DATE,
    DEFAULT_TIME_ZONE,
    FreshnessThresholds,
    Settings,
)
from roaslake.sources.landing import scan_lines
from roaslake.sources.outbox import Outbox
from roaslake.sources.raw import ADS, SHOP, SOURCES, Source
from roaslake.sources.report_store import ReportStore, export_csv, read_report
from roaslake.sources.tables import RevisableTable
from roaslake.streaming.jobs import keep_report_current, load_files
from roaslake.streaming.runner import (
    StreamRunner,
    create_rate_limited_reader,
    read_parquet_stream,
)

EXIT_OK = 0
EXIT_STOPPED = 3


def _parse_source_value(text: str) -> tuple[str, str]:
    source, _, value = text.partition("=")
    if source not in SOURCES or not value:
        raise argparse.ArgumentTypeError(
            f"expected {' or '.join(f'{name}=…' for name in SOURCES)}"
        )
    return source, value


_PER_SOURCE_KWARGS = {
    "nargs": "+",
    "type": _parse_source_value,
    "metavar": "SOURCE=VALUE",
}
_OPTIONS = {
    "orders": {"nargs": "+", "required": True, "help": "locations of raw orders"},
    "insights": {"nargs": "+", "required": True, "help": "locations of raw ad figures"},
    "report": {"required": True, "help": "folder of the stored report"},
    "catalog-table": {"help": "catalog table to point at each new report"},
    "outbox": {"required": True, "help": "folder of the alert outbox"},
    "clock": {
        "type": datetime.fromisoformat,
        "help": "the run's idea of now; UTC without a zone",
    },
    "start-date": {
        "type": date.fromisoformat,
        "help": f"default: {DEFAULT_START_DATE}",
    },
    "time-zone": {"help": f"zone of the report's days; default: {DEFAULT_TIME_ZONE}"},
    "threshold": {
        "type": float,
        "help": "alert below this ROAS; default: $ROAS_THRESHOLD or 1.5",
    },
    "file": {"required": True, "help": "the CSV file to write"},
    "source": {"required": True, "choices": list(SOURCES)},
    "landing": {"required": True, "help": "folder in which the source's files appear"},
    "tables": {
        "required": True,
        "help": "folder for the raw table, quarantine and receipts",
    },
    "order-folder": {
        "required": True,
        "help": "folder in which raw orders appear as Parquet",
    },
    "insight-folder": {
        "required": True,
        "help": "folder in which raw ad figures appear",
    },
    "state": {"required": True, "help": "folder for what the job keeps between runs"},
    "buckets": {
        "type": int,
        "help": "buckets of new state tables; default: by the input's size",
    },
    "batch-bytes": {
        "type": int,
        "help": "work off a backlog in batches of about this size",
    },
    "warn-hours": {
        **_PER_SOURCE_KWARGS,
        "help": "warn above this age, such as ads=30; default: 26",
    },
    "error-hours": {
        **_PER_SOURCE_KWARGS,
        "help": "stop above this age, such as ads=72; default: 48",
    },
    "target": {
        "required": True,
        "help": "first part of the names of the three schemas",
    },
    "raw": {"required": True, "help": "folder of the stored raw tables shop and ads"},
    "keep-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "default: %(default)s",
    },
    "loads": {
        **_PER_SOURCE_KWARGS,
        "required": True,
        "help": "load ids, such as shop=1735790400.1",
    },
    "interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
}
_INPUT_OPTIONS = ("orders", "insights")
_STORE_OPTIONS = ("report", "catalog-table")
_DATE_OPTIONS = ("clock", "start-date", "time-zone")
_FRESHNESS_OPTIONS = ("warn-hours", "error-hours")
_DAILY_JOB_OPTIONS = (
    *_INPUT_OPTIONS,
    *_STORE_OPTIONS,
    "outbox",
    "threshold",
    *_DATE_OPTIONS,
    *_FRESHNESS_OPTIONS,
)
_STREAMING_OPTIONS = ("interval", "batch-bytes")


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the daily job: freshness and data quality checks, report and yesterday's alert."""
    outbox = Outbox(spark, args.outbox)
    return _print_run_result(
        run_daily(
            spark,
            _create_inputs(args),
            _create_report_store(spark, args),
            outbox,
            _settings(args),
        )
    )


def _run_incrementally(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the daily job incrementally from the given new loads and the stored state."""
    models = Models(spark, _create_inputs(args), _settings(args))
    storage = args.state, _create_report_store(spark, args), Outbox(spark, args.outbox)
    return _print_run_result(
        run_incrementally(models.raw_by_source, *storage, models.settings)
    )


def _freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report the age of each source's latest load."""
    models = Models(spark, _create_inputs(args), _settings(args))
    freshness_rows = source_freshness(models.raw_by_source, models.settings).collect()
    return _print_statuses([row.asDict() for row in freshness_rows])


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and test the models, and store the report."""
    results = build_models(
        Models(spark, _create_inputs(args), _settings(args)),
        _create_report_store(spark, args),
    )
    return _print_statuses([asdict(result) for result in results])


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the models as persistent catalog views alongside the report, without running checks."""
    publish_models(Models(spark, _create_inputs(args), _settings(args)), args.target)
    return EXIT_OK


def _alert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Classify yesterday's row of the report in $FCT_TABLE against $ROAS_THRESHOLD."""
    _print_json_lines(
        [run_alert(spark, Outbox(spark, args.outbox), _settings(args)).first().asDict()]
    )
    return EXIT_OK


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Queue alerts for all report days, skipping those already raised."""
    backfill_alerts(
        read_report(spark, args.report), Outbox(spark, args.outbox), _settings(args)
    )
    return EXIT_OK


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the stored report as one CSV file."""
    export_csv(read_report(spark, args.report), args.file)
    return EXIT_OK


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest the landing files added since the last run."""
    lines = scan_lines(
        create_rate_limited_reader(spark, args.batch_bytes), args.landing
    )
    runner = StreamRunner(f"{args.tables}/checkpoint", args.interval)
    loader = FileLoader(spark, SOURCES[args.source], args.tables)
    load_files(lines, loader, runner).awaitTermination()
    return EXIT_OK


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Update the report from the given new loads and the stored state, without running checks."""
    models = Models(spark, _create_inputs(args), _settings(args))
    _create_incremental_report(spark, args).refresh(
        models.raw_orders, models.raw_insights, models.period
    )
    return EXIT_OK


def _follow(spark: SparkSession, args: argparse.Namespace) -> int:
    """Like refresh, but stream new rows from the raw table directories."""
    keep_report_current(
        read_parquet_stream(
            spark, args.order_folder, SHOP.schema, batch_bytes=args.batch_bytes
        ),
        read_parquet_stream(
            spark, args.insight_folder, ADS.schema, batch_bytes=args.batch_bytes
        ),
        _create_incremental_report(spark, args),
        lambda: _settings(args).period,
        StreamRunner(f"{args.state}/checkpoint", args.interval),
    ).awaitTermination()
    return EXIT_OK


def _append(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append the given loads to the stored raw tables, skipping those already present."""
    for source, table in _open_raw_tables(spark, args).items():
        load_outcomes = append_new_loads(
            table, _create_inputs(args).read(spark, source)
        )
        _print_json_lines(
            [
                {"source": source.name}
                | dict(load_outcomes.groupBy("outcome").count().collect())
            ]
        )
    return EXIT_OK


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive raw record versions that were superseded before the lookback window."""
    for source, table in _open_raw_tables(spark, args, must_exist=True).items():
        compact_history(table, source, _settings(args).clock, args.keep_days)
    return EXIT_OK


def _rollback(spark: SparkSession, args: argparse.Namespace) -> int:
    """Roll back loads from the stored raw tables, the state and the report."""
    tables = _open_raw_tables(spark, args, must_exist=True)
    load_ids = {
        source: [load_id for name, load_id in args.loads if name == source.name]
        for source in tables
    }
    changes = roll_back_loads(
        tables,
        _create_incremental_report(spark, args),
        load_ids,
        _settings(args).period,
    )
    _print_json_lines(
        row.asDict() for row in changes.groupBy("source", "change").count().collect()
    )
    return EXIT_OK


_COMMANDS: dict[str, tuple[Callable[..., int], Sequence[str]]] = {
    "run": (_run, _DAILY_JOB_OPTIONS),
    "run-incremental": (_run_incrementally, (*_DAILY_JOB_OPTIONS, "state")),
    "freshness": (_freshness, (*_INPUT_OPTIONS, "clock", *_FRESHNESS_OPTIONS)),
    "build": (_build, (*_INPUT_OPTIONS, *_STORE_OPTIONS, *_DATE_OPTIONS)),
    "publish": (_publish, (*_INPUT_OPTIONS, "target", *_DATE_OPTIONS)),
    "alert": (_alert, ("outbox", "clock", "time-zone")),
    "backfill": (_backfill, ("report", "outbox", "threshold", *_DATE_OPTIONS)),
    "export": (_export, ("report", "file")),
    "ingest": (_ingest, ("source", "landing", "tables", *_STREAMING_OPTIONS)),
    "refresh": (
        _refresh,
        (*_INPUT_OPTIONS, *_STORE_OPTIONS, "state", "buckets", *_DATE_OPTIONS),
    ),
    "follow": (
        _follow,
        (
            "order-folder",
            "insight-folder",
            *_STORE_OPTIONS,
            "state",
            "buckets",
            *_STREAMING_OPTIONS,
            *_DATE_OPTIONS,
        ),
    ),
    "append": (_append, (*_INPUT_OPTIONS, "raw")),
    "compact": (_compact, ("raw", "clock", "keep-days")),
    "rollback": (_rollback, ("raw", "loads", *_STORE_OPTIONS, "state", *_DATE_OPTIONS)),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its results as JSON lines, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roaslake").setLevel(logging.INFO)
    return args.command(spark or build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roaslake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(
            command=command,
            start_date=DEFAULT_START_DATE,
            time_zone=DEFAULT_TIME_ZONE,
            threshold=get_alert_threshold(),
            buckets=None,
            warn_hours=(),
            error_hours=(),
        )
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    clock = args.clock or datetime.now(UTC)
    overrides = {
        "warn_after": dict(args.warn_hours),
        "error_after": dict(args.error_hours),
    }
    freshness = {}
    for name in SOURCES:
        source_hours = {
            key: float(hours[name]) for key, hours in overrides.items() if name in hours
        }
        freshness[name] = FreshnessThresholds(
            **{key: timedelta(hours=source_hours[key]) for key in source_hours}
        )
    return Settings(clock, args.start_date, args.threshold, args.time_zone, freshness)


def _create_inputs(args: argparse.Namespace) -> InputLocations:
    return InputLocations(args.orders, args.insights)


def _create_report_store(spark: SparkSession, args: argparse.Namespace) -> ReportStore:
    return ReportStore(spark, args.report, args.catalog_table)


def _create_incremental_report(
    spark: SparkSession, args: argparse.Namespace
) -> IncrementalReport:
    return IncrementalReport(
        args.state, _create_report_store(spark, args), args.time_zone, args.buckets
    )


def _open_raw_tables(
    spark: SparkSession, args: argparse.Namespace, must_exist: bool = False
) -> dict[Source, RevisableTable]:
    tables = {
        source: RevisableTable(spark, f"{args.raw}/{name}", source.schema)
        for name, source in SOURCES.items()
    }
    if must_exist and not all(table.exists() for table in tables.values()):
        raise FileNotFoundError(
            f"{args.raw} holds no raw tables; create them with 'append'"
        )
    return tables


def _print_run_result(result: RunResult) -> int:
    output_fields = (
        "report_date",
        "outcome",
        "stop_reasons",
        "warnings",
        "action",
        "text",
    )
    _print_json_lines([{name: getattr(result, name) for name in output_fields}])
    return EXIT_OK if result.outcome == PUBLISHED else EXIT_STOPPED


def _print_json_lines(records: Iterable[Mapping]) -> None:
    for record in records:
        print(json.dumps(record, default=str, ensure_ascii=False))


def _print_statuses(results: Sequence[Mapping]) -> int:
    _print_json_lines(results)
    failed = worst_status(result["status"] for result in results) == ERROR
    return EXIT_STOPPED if failed else EXIT_OK
