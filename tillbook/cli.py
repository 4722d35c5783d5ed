"""Run one of the library's jobs, or operate a ledger store."""

import inspect
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from tillbook import loader
from tillbook.plans import (
    audits,
    catalogue,
    intake,
    ledger,
    models,
    reports,
    streams,
    sync,
)
from tillbook.plans.inputs import WithStore
from tillbook.schemas import DATABASES, Ledger
from tillbook.session import get_session
from tillbook.sources.landing import stream_responses
from tillbook.sources.tables import Tables
from tillbook.storage.databases import TenantDatabases
from tillbook.storage.ledger_store import LedgerStore
from tillbook.storage.migration import import_databases
from tillbook.streaming.cycles import CYCLE
from tillbook.streaming.service import keep_ledger_current


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.command(SparkSession.getActiveSession() or get_session(), options)


def discover_jobs() -> dict[str, Callable]:
    """The public functions of the ``plans`` modules, by name."""
    return {
        name: job
        for module in (
            intake,
            ledger,
            sync,
            streams,
            audits,
            catalogue,
            reports,
            models,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def load(spark: SparkSession, options: Namespace) -> None:
    """Load the pending responses of all companies, or of one, into a store."""
    tables = Tables(spark, options.data)
    inputs = (
        LedgerStore(spark, options.store),
        tables.responses(),
        tables.directory(),
        tables.catalogue(),
    )
    if options.company:
        tenant, idempresa, cnpj = options.company
        loader.load_company(
            *inputs, tenant, int(idempresa), cnpj, _read_opening_ledger(spark, options)
        )
    else:
        loader.load_responses(*inputs, _read_opening_ledger(spark, options))


def follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a store current with the responses that arrive in a landing folder."""
    responses = stream_responses(spark, options.landing, options.json)
    cycle = timedelta(seconds=options.every) or None
    tables = Tables(spark, options.data)
    store = LedgerStore(spark, options.store)
    keep_ledger_current(
        responses, tables, store, _read_opening_ledger(spark, options), cycle
    ).awaitTermination()


def retry(spark: SparkSession, options: Namespace) -> None:
    """Load the documents quarantined for products that the catalogue now tells apart."""
    loader.retry_quarantined(
        LedgerStore(spark, options.store), Tables(spark, options.data).catalogue()
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Add to a store the lines whose product has since entered the catalogue."""
    loader.backfill_lines(
        LedgerStore(spark, options.store), Tables(spark, options.data).catalogue()
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Fold a store's runs into one plain set of Parquet tables."""
    LedgerStore(spark, options.store).compact()


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Load into the tenants' own databases: first what they refused before, then the pending responses."""
    tables = Tables(spark, options.data)
    store = LedgerStore(spark, options.store)
    databases = _get_tenant_databases(options)
    if store.runs:
        loader.retry_refused(store, databases)
    loader.load_into_databases(store, tables.responses(), tables.directory(), databases)


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Copy the tenants' own databases into a new data folder."""
    import_databases(
        Tables(spark, options.data).read(DATABASES),
        _get_tenant_databases(options),
        options.target,
    )


def _get_tenant_databases(options: Namespace) -> TenantDatabases:
    return TenantDatabases(options.connect, options.placeholder)


def _run_job(job: Callable, spark: SparkSession, options: Namespace) -> None:
    source = options.data
    if options.store:
        source = WithStore(options.data, LedgerStore(spark, options.store))
        if not source.store.version:
            raise SystemExit(f"There is no ledger store in {options.store}")
    elif not source:
        raise SystemExit("Name the input with --data, --store or both")
    result = job(
        spark, source, **({"target": options.target} if "target" in options else {})
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _read_opening_ledger(spark: SparkSession, options: Namespace) -> Ledger | None:
    return Tables(spark, options.opening).ledger() if options.opening else None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(described: Callable, command: Callable) -> ArgumentParser:
        summary = described.__doc__.splitlines()[0].replace("``", "")
        subparser = commands.add_parser(
            described.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        if command is not compact:
            subparser.add_argument(
                "--data",
                required=command is described,
                help="folder of the input tables",
            )
        return subparser

    operations = {
        each: add(each, each)
        for each in (load, follow, retry, backfill, compact, upsert, migrate)
    }
    for operation, subparser in operations.items():
        if operation is migrate:
            subparser.add_argument(
                "--target", required=True, help="new folder for the tables"
            )
        else:
            subparser.add_argument(
                "--store", required=True, help="folder of the ledger store"
            )
        if operation in (upsert, migrate):
            opens = "MODULE:FUNCTION that opens a DB-API connection to the tenant that it is given"
            subparser.add_argument(
                "--connect", required=True, type=pkgutil.resolve_name, help=opens
            )
            subparser.add_argument(
                "--placeholder", default="%s", help="how that client marks a parameter"
            )
        if operation in (load, follow):
            subparser.add_argument(
                "--opening",
                help="folder of the ledger tables that a new store starts from",
            )
    operations[load].add_argument(
        "--company",
        nargs=3,
        metavar=("TENANT", "ID", "CNPJ"),
        help="load only this one",
    )
    operations[follow].add_argument(
        "--landing", required=True, help="folder with a subfolder of responses per feed"
    )
    operations[follow].add_argument(
        "--json", action="store_true", help="responses are lines of JSON, not Parquet"
    )
    operations[follow].add_argument(
        "--every",
        type=float,
        default=CYCLE.total_seconds(),
        help="seconds per cycle; 0 catches up and stops",
    )

    for job in discover_jobs().values():
        subparser = add(job, partial(_run_job, job))
        subparser.add_argument(
            "--store",
            help="ledger store to read in place of the data folder's ledger tables",
        )
        subparser.add_argument(
            "--output", help="new folder for the result; without one its start is shown"
        )
        if "target" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--target", help="folder for the tables that the job writes"
            )
    return parser
