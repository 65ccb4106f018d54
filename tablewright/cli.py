"""Command-line interface: one subcommand per job, with the job's parameters as its arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date
from pathlib import Path

from tablewright.plans import (
    audiobook_matching,
    audiobooks,
    bank,
    bank_model,
    countries,
    deliveries,
    electricity,
    electricity_trends,
    health,
    hr,
    inspection,
    ledger,
    log_anomalies,
    logs,
    orders,
    retail,
    retail_forecast,
    retail_warehouse,
    sales,
    smartphones,
    strict_dates,
)
from tablewright.queries.catalogue import export_query, discover_queries
from tablewright.session import build_session, changed_setting
from tablewright.sources import database, exports, stored_tables
from tablewright.sources.files import MULTILINE_SETTING
from tablewright.streaming import jobs as streams

JOBS = {
    "audiobooks-clean": audiobooks.run_clean,
    "audiobooks-match": audiobook_matching.run_matching,
    "bank-split": bank.run_split,
    "bank-load-clients": bank.load_clients,
    "bank-train": bank_model.run_training,
    "bank-score": bank_model.run_scoring,
    "countries-load": countries.run_load,
    "countries-replay": countries.run_replay,
    "dates-load": strict_dates.load_strictly,
    "dates-quarantine": strict_dates.load_or_quarantine,
    "deliveries-quarantine": deliveries.run_quarantine,
    "electricity-sales": electricity.run_sales,
    "electricity-load-prices": electricity.load_prices,
    "electricity-capability": electricity.run_capability,
    "electricity-quarters": electricity_trends.run_quarterly_changes,
    "health-merge": health.run_merge,
    "hr-reports": hr.run_reports,
    "hr-organisation": hr.run_organisation,
    "log-reports": logs.run_reports,
    "log-anomalies": log_anomalies.run_detection,
    "orders-etl": orders.run_etl,
    "orders-export": sales.export_sorted,
    "retail-clean": retail.run_clean,
    "retail-forecast": retail_forecast.run_forecast,
    "retail-backtest": retail_forecast.run_backtest,
    "retail-warehouse": retail_warehouse.run_load,
    "sales-ledger": ledger.run_ledger,
    "sales-reports": sales.run_reports,
    "smartphones-prepare": smartphones.run_prepare,
    "stream-logs": streams.ingest_logs,
    "stream-endpoints": streams.monitor_endpoints,
    "stream-sessions": streams.track_sessions,
    "stream-customers": streams.track_customer_totals,
    "stream-countries": streams.refresh_countries,
    "stream-intakes": streams.match_intakes,
    "profile": inspection.run_profile,
    "convert": exports.convert,
    "extract": database.extract_table,
    "export-table": stored_tables.export_table,
    "query": export_query,
}

# Argument converters, keyed by the job parameter's annotation. Other types are left as strings.
ARGUMENT_TYPES = {int: int, int | None: int, float: float, date: date.fromisoformat}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("tablewright", description="Run one job on Spark.")
    parser.add_argument(
        "--multiline",
        choices=["true", "false"],
        help="whether CSV values may hold line breaks; large files are split only if not",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
            epilog=_format_query_list() if job is export_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    multiline = arguments.pop("multiline")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = build_session()
    with (
        changed_setting(spark, MULTILINE_SETTING, multiline)
        if multiline
        else nullcontext()
    ):
        job(spark, **arguments)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add required parameters as positionals and the rest as options, skipping keyword-only ones."""
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "properties":
            help_text = "a file of key=value lines for the database connection, such as its password"
            parser.add_argument(
                "--properties", type=_read_properties, metavar="FILE", help=help_text
            )
        if name == "spark" or parameter.kind is parameter.KEYWORD_ONLY:
            continue
        arg_type = ARGUMENT_TYPES.get(parameter.annotation, str)
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        else:
            option = "--" + name.replace("_", "-")
            help_text = None if parameter.default is None else "default: %(default)s"
            nargs = "+" if parameter.annotation == Sequence[str] else None
            parser.add_argument(
                option,
                type=arg_type,
                nargs=nargs,
                default=parameter.default,
                help=help_text,
            )


def _read_properties(path: str) -> dict[str, str]:
    lines = [line.partition("=") for line in Path(path).read_text().splitlines()]
    return {
        k.strip(): value.strip()
        for k, sep, value in lines
        if sep and not k.startswith("#")
    }


def _format_query_list() -> str:
    lines = [
        f"  {name}: {_get_docstring_summary(query.run)}"
        for name, query in discover_queries().items()
    ]
    return "\n".join(["queries:", *lines])


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
