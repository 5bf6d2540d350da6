"""Build, query and maintain a movie ratings warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import queries as analytics
from reelmart.evaluation import queries as evaluation
from reelmart.incremental import queries as incremental
from reelmart.model import queries as model
from reelmart.model.facts import FACTS
from reelmart.model.star import rebuild_fact, read_model
from reelmart.plans import queries as plans
from reelmart.plans.deliveries import refresh_from_deliveries
from reelmart.plans.refresh import full_refresh
from reelmart.plans.reopen import register_warehouse
from reelmart.quality import queries as quality
from reelmart.quality import single_checks
from reelmart.quality.audit import run_audit
from reelmart.quality.reconcile import reconcile
from reelmart.quality.suite import CHECKS
from reelmart.recommenders import queries as recommenders
from reelmart.session import start_session
from reelmart.sources import queries as sources
from reelmart.sources.deliveries import LEDGER, read_landed_files
from reelmart.sources.feeds import ALL_FEEDS
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming.jobs import STREAMS, start_stream, read_stream_result
from reelmart.views import queries as views


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given entry point modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    sources,
    model,
    quality,
    single_checks,
    views,
    plans,
    analytics,
    evaluation,
    incremental,
    recommenders,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show or write its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(options.master)
    warehouse = (
        Warehouse(spark, options.warehouse, options.name) if options.warehouse else None
    )
    result = options.run(spark, warehouse, options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _refresh(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    return full_refresh(options.extracts, warehouse, options.run_id)


def _deliver(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    refresh_from_deliveries(warehouse, read_landed_files(spark, options.data))
    return warehouse.raw.read(LEDGER)


def _rebuild(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    return rebuild_fact(
        warehouse.model,
        options.fact,
        _read_raw_tables(warehouse, FACTS[options.fact].feeds),
    )


def _reconcile(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    return reconcile(warehouse, _read_raw_tables(warehouse))


def _check(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    feeds = _read_raw_tables(warehouse)
    model = read_model(warehouse.model.snapshot())
    if options.check:
        return CHECKS[options.check].run({**feeds, **model})
    return run_audit(warehouse.quality, model, feeds).summary()


def _run(
    spark: SparkSession, warehouse: Warehouse | None, options: argparse.Namespace
) -> DataFrame:
    query = QUERIES[options.query]
    accepts_warehouse = "warehouse" in inspect.signature(query).parameters
    return (
        query(spark, options.data, warehouse)
        if accepts_warehouse
        else query(spark, options.data)
    )


def _sql(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    if not spark.catalog.databaseExists(warehouse.model.database):
        register_warehouse(warehouse)
    sql_session = spark.newSession()
    sql_session.catalog.setCurrentDatabase(warehouse.model.database)
    return sql_session.sql(options.statement)


def _stream(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    query = start_stream(
        options.stream,
        options.landing,
        warehouse,
        options.interval,
        options.files_per_batch,
    )
    query.awaitTermination()
    return read_stream_result(options.stream, warehouse)


def _read_raw_tables(
    warehouse: Warehouse, feeds: Sequence[str] = ALL_FEEDS
) -> dict[str, DataFrame]:
    raw_snapshot = warehouse.raw.snapshot()
    return {feed: raw_snapshot.read(feed) for feed in feeds}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries that 'run' accepts")

    def add_command(
        name: str, handler: Callable, description: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of the warehouse"
        )
        subparser.add_argument(
            "--name",
            default="reelmart",
            help="prefix of the warehouse's catalog databases",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, the result is shown",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="number of rows to show"
        )
        return subparser

    refresh = add_command(
        "refresh",
        _refresh,
        "rebuild, check and publish the warehouse from six CSV extracts",
    )
    refresh.add_argument("extracts", help="folder of the extracts")
    refresh.add_argument("--run-id", help="repeat the id of a stopped run to resume it")

    deliver = add_command(
        "deliver",
        _deliver,
        "take landed files into a refreshed warehouse and publish it again",
    )
    deliver.add_argument("data", help="folder that holds landed_files.parquet")

    rebuild = add_command(
        "rebuild",
        _rebuild,
        "rebuild one fact from its raw tables and the stored dimensions",
    )
    rebuild.add_argument("fact", choices=FACTS)

    add_command(
        "reconcile",
        _reconcile,
        "compare the stored model row by row with its raw tables",
    )

    check = add_command(
        "check",
        _check,
        "check the stored model of a refreshed warehouse against its raw tables",
    )
    check.add_argument(
        "check",
        nargs="?",
        choices=CHECKS,
        metavar="check",
        help="one check to run instead of all",
    )

    run = add_command(
        "run", _run, "run one query on a folder of Parquet feeds", needs_warehouse=False
    )
    run.add_argument("query", choices=QUERIES, metavar="query")
    run.add_argument("data", help="folder that holds <feed>.parquet")

    sql = add_command("sql", _sql, "run SQL on the tables and views of all layers")
    sql.add_argument("statement")

    stream = add_command("stream", _stream, "start or resume a streaming job")
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "landing", help="folder in whose subfolder <feed> Parquet files arrive"
    )
    stream.add_argument(
        "--interval", help="keep running with a batch this often, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files of one feed in one batch"
    )
    return parser
