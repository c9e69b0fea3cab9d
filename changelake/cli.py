"""Command-line interface to run ingestion, merge into and repair a lakehouse, view reports, or run a job by name."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changelake import plans
from changelake.entities import ENTITIES, Entity
from changelake.operators import causes, quarantine, stock
from changelake.operators.changelog import filter_by_ingest_date
from changelake.session import build_session
from changelake.sources.tables import read_saved_envelopes
from changelake.store import maintenance
from changelake.store.gold import GoldReports
from changelake.store.lakehouse import BRONZE, SILVER, Lakehouse
from changelake.store.silver import MergeStats
from changelake.store.views import publish_views
from changelake.streaming.ingest import Ingest
from changelake.streaming.service import IngestService, ServiceConfig

Command = Callable[[SparkSession, Namespace], DataFrame | dict]

_REPORTS: dict[str, Callable[[Lakehouse, Namespace], DataFrame]] = {
    "summary": lambda store, options: GoldReports(store).executive_summary(
        options.threshold
    ),
    "low-stock": lambda store, options: GoldReports(store).low_stock_alerts(
        options.threshold
    ),
    "revenue": lambda store, _: GoldReports(store).revenue_summary(),
    "velocity": lambda store, _: GoldReports(store).velocity_audit(),
    "tables": lambda store, _: store.inspect(),
    "lag": lambda store, _: maintenance.silver_lag(store),
    "drift": lambda store, _: maintenance.verify_rebuild(store).where(
        "verdict != 'match'"
    ),
    "quarantine": lambda store, _: quarantine.list_entries(store.quarantine_lines()),
    "causes": lambda store, _: causes.group_by_cause(
        store.quarantine_lines(), store.entities
    ),
}


def _load_entities(options: Namespace) -> tuple[Entity, ...]:
    definitions = (
        json.loads(options.entities.read_text(encoding="utf-8"))
        if options.entities
        else []
    )
    return tuple(
        {
            entity.name: entity
            for entity in (*ENTITIES, *map(Entity.from_dict, definitions))
        }.values()
    )


def _open_lakehouse(spark: SparkSession, options: Namespace) -> Lakehouse:
    return Lakehouse(spark, options.store, _load_entities(options))


def _stats_to_dict(stats: MergeStats) -> dict:
    return asdict(stats) | {"ignored": stats.ignored}


def _serve(spark: SparkSession, options: Namespace) -> dict:
    """Ingest from the broker until SIGINT or SIGTERM."""
    config = ServiceConfig(
        broker=options.broker,
        topic_prefix=options.topic_prefix,
        store_dir=options.store,
        group=options.group,
        interval=options.interval,
        batch_messages=options.batch_messages,
        entities=_load_entities(options),
    )
    return asdict(IngestService(spark, config).serve())


def _replay(spark: SparkSession, options: Namespace) -> dict:
    """Ingest saved envelopes, one per line, without a broker."""
    ingest = Ingest(_open_lakehouse(spark, options), options.topic_prefix)
    return asdict(
        ingest.replay_saved(read_saved_envelopes(spark, options.envelopes)).counts
    )


def _merge(spark: SparkSession, options: Namespace) -> dict:
    """Merge a Parquet batch of flat change records into Silver."""
    merge_kwargs = {
        name: getattr(options, name)
        for name in ("batch_id", "whole_rows", "keep_orphan_deletes")
    }
    changes_df = spark.read.parquet(options.records)
    return _stats_to_dict(
        _open_lakehouse(spark, options).merge_silver(
            options.entity, options.key, changes_df, **merge_kwargs
        )
    )


def _catch_up(spark: SparkSession, options: Namespace) -> dict:
    """Bring Silver up to date from Bronze, or rebuild it if it is missing."""
    store = _open_lakehouse(spark, options)
    stats_by_entity = maintenance.catch_up(
        store, filter_by_ingest_date(store.changelog_as_ingested(), options.since)
    )
    return {entity: _stats_to_dict(stats) for entity, stats in stats_by_entity.items()}


def _redrive(spark: SparkSession, options: Namespace) -> DataFrame:
    """Redrive quarantined messages with new columns or the wrong topic into Bronze."""
    store = _open_lakehouse(spark, options)
    return maintenance.redrive(store, store.quarantine_lines())


def _retry(spark: SparkSession, options: Namespace) -> dict:
    """Ingest quarantined messages that now pass validation, e.g. after adding a column to an entity."""
    return asdict(
        Ingest(_open_lakehouse(spark, options), topic_prefix="")
        .retry_quarantined()
        .counts
    )


def _as_of(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild all entities as of a log sequence number (LSN), alongside the current tables."""
    return maintenance.rebuild_as_of(
        _open_lakehouse(spark, options), options.lsn
    ).current_state()


def _expire_tombstones(spark: SparkSession, options: Namespace) -> dict:
    """Drop tombstones written before the given UTC date."""
    store = _open_lakehouse(spark, options)
    cutoff = datetime.combine(options.before, time(), UTC)
    return {
        entity.name: store.silver(entity.name).expire_tombstones(cutoff).count()
        for entity in store.entities
    }


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a report on the store."""
    return _REPORTS[options.name](_open_lakehouse(spark, options), options)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a query over the views bronze_<entity>, silver_<entity> and silver_<entity>_raw."""
    store = _open_lakehouse(spark, options)
    for entity in store.entities:
        for layer in (BRONZE, SILVER):
            publish_views(store, layer, entity.name)
    return spark.sql(options.query)


def _run_job(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a job over a folder of input tables."""
    job = plans.jobs()[options.job]
    accepts_store_dir = "store_dir" in inspect.signature(job).parameters
    return (
        job(spark, options.data, store_dir=options.store)
        if accepts_store_dir
        else job(spark, options.data)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="changelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, requires_store: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--store", required=requires_store, help="the storage folder"
        )
        if requires_store:
            subparser.add_argument(
                "--entities",
                type=Path,
                help="a JSON file that adds or redeclares entities",
            )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output",
            help="write a resulting table to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="how many rows to show"
        )
        return subparser

    serve = add_command("serve", _serve)
    serve.add_argument(
        "--broker",
        required=True,
        help="Kafka's host:port list, or a folder of Parquet messages",
    )
    serve.add_argument("--topic-prefix", required=True)
    serve.add_argument(
        "--group", default=ServiceConfig.group, help="the consumer group"
    )
    serve.add_argument(
        "--interval", default=ServiceConfig.interval, help="the time between batches"
    )
    serve.add_argument(
        "--batch-messages", type=int, default=ServiceConfig.batch_messages
    )

    replay = add_command("replay", _replay)
    replay.add_argument("envelopes", help="a JSON Lines file or a folder of them")
    replay.add_argument("--topic-prefix", required=True)

    merge = add_command("merge", _merge)
    merge.add_argument("records")
    merge.add_argument("--entity", required=True)
    merge.add_argument("--key", required=True)
    merge.add_argument(
        "--batch-id",
        type=int,
        help="a batch that was merged under this id before is skipped",
    )
    merge.add_argument(
        "--whole-rows",
        action="store_true",
        help="don't fill a record's nulls from older records",
    )
    merge.add_argument(
        "--keep-orphan-deletes",
        action="store_true",
        help="store deletes of unseen keys",
    )

    catch_up = add_command("catch-up", _catch_up)
    catch_up.add_argument(
        "--since",
        type=date.fromisoformat,
        help="read Bronze only from this ingest day on",
    )

    add_command("redrive", _redrive)
    add_command("retry", _retry)
    add_command("as-of", _as_of).add_argument("lsn", type=int)
    add_command("expire", _expire_tombstones).add_argument(
        "--before", type=date.fromisoformat, required=True
    )

    report = add_command("report", _report)
    report.add_argument("name", choices=_REPORTS)
    report.add_argument(
        "--threshold",
        type=int,
        default=stock.REORDER_THRESHOLD,
        help="the reorder threshold",
    )

    add_command("sql", _sql).add_argument("query")

    run = add_command("run", _run_job, requires_store=False)
    run.add_argument(
        "job", choices=plans.jobs(), metavar="job", help="one of: %(choices)s"
    )
    run.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = options.run(spark or build_session(options.master), options)
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
