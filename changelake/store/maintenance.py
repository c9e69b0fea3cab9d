"""Store maintenance: repair Silver from the changelog or source, and redrive quarantined messages into Bronze."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from changelake import schemas
from changelake.entities import Entity
from changelake.functions.frames import union_all
from changelake.operators.changelog import (
    deduplicate_messages,
    read_change_records,
    filter_by_entities,
    with_bronze_columns,
)
from changelake.operators.classify import classify
from changelake.operators.quarantine import quarantine_entry, quarantined_messages
from changelake.operators.reconcile import (
    compare_with_rebuild,
    compute_changelog_lag,
    build_repair_records,
)
from changelake.operators.skew import held
from changelake.operators.transactions import committed_as_of
from changelake.scratch import materialize
from changelake.session import run_concurrently
from changelake.store.lakehouse import Lakehouse
from changelake.store.silver import MergeStats


def silver_lag(store: Lakehouse) -> DataFrame:
    """Report whether each entity's Silver table has rows, and its lag behind Bronze in log bytes and keys."""
    return union_all(
        compute_changelog_lag(
            store.bronze(entity.name).read(), store.silver(entity.name).read(), entity
        )
        for entity in store.entities
    )


def catch_up(
    store: Lakehouse, changelog: DataFrame | None = None, tag: str | None = None
) -> dict[str, MergeStats]:
    """Apply a changelog (the store's own by default) to Silver in arrival order, creating one version per entity.

    If the Silver tables don't exist, this rebuilds them to the state that live ingestion would have produced.
    """
    changelog_df = store.changelog_as_ingested() if changelog is None else changelog

    def apply_changes(entity: Entity) -> tuple[str, MergeStats]:
        return entity.name, store.silver(entity.name).apply(
            read_change_records(changelog_df, entity), tag
        )

    return dict(
        run_concurrently(
            store.spark, [partial(apply_changes, entity) for entity in store.entities]
        )
    )


def verify_rebuild(store: Lakehouse) -> DataFrame:
    """Rebuild Silver from Bronze in a scratch directory and compare it with the live tables by key.

    Any ``verdict`` other than match means Silver lags Bronze or contains data that a rebuild would lose, e.g. after
    a restore or bulk merge. The store is not modified. Pause ingestion while this runs.
    """
    rebuilt_store = Lakehouse(store.spark, entities=store.entities)
    catch_up(rebuilt_store, store.changelog_as_ingested())
    return union_all(
        compare_with_rebuild(
            rebuilt_store.silver(entity.name).read(),
            store.silver(entity.name).read(),
            entity,
        )
        for entity in store.entities
    )


def rebuild_as_of(
    store: Lakehouse, lsn: int, changelog: DataFrame | None = None
) -> Lakehouse:
    """Build a point-in-time snapshot of all Silver tables as of ``lsn``, using only complete transactions.

    Returns a separate store under ``as_of/<lsn>``. Repeated calls reuse the tables already written there.
    """
    changelog_df = filter_by_entities(
        store.changelog() if changelog is None else changelog, *store.entities
    )
    snapshot_store = Lakehouse(
        store.spark, (store.root / "as_of" / f"{lsn:d}").path, store.entities
    )
    with held(
        committed_as_of(changelog_df.drop("source_json", "transaction_json"), lsn),
        "entity",
    ) as committed_df:
        catch_up(snapshot_store, committed_df, tag="as-of")
    return snapshot_store


def resync(store: Lakehouse, entity: Entity, source_df: DataFrame) -> DataFrame:
    """Reconcile an entity's live Silver rows with a full source table snapshot and return the repair records."""
    table = store.silver(entity.name)
    repairs_df = materialize(build_repair_records(source_df, table.read(), entity))
    table.merge(repairs_df, whole_rows=True)
    return repairs_df


def write_compacted(target: Lakehouse, changelog: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages, write them to the target store's Bronze layer and return its changelog."""
    with held(deduplicate_messages(changelog), "entity") as deduplicated_df:
        target.append_changelog(deduplicated_df, tag="compacted")
    return target.changelog()


def redrive(store: Lakehouse, lines: DataFrame) -> DataFrame:
    """Revalidate the messages in quarantine ``lines`` with relaxed rules and return the outcome of each.

    Valid messages are appended to Bronze with their original event ID, to be applied by the next catch-up.
    Invalid messages go to the store's quarantine. Both writes skip messages already in the target table.
    """
    classified_df = with_bronze_columns(
        classify(quarantined_messages(lines), store.entities, relaxed=True)
    )
    rejection_expr = f"{quarantine_entry(store.entities)} AS rejection"
    outcomes_df = materialize(
        classified_df.selectExpr(
            *schemas.BRONZE.names, "old_error_type", rejection_expr
        )
    )
    recovered_df = outcomes_df.where("rejection IS NULL").drop(
        "old_error_type", "rejection"
    )
    rejected_df = outcomes_df.where("rejection IS NOT NULL").select("rejection.*")
    with held(
        _exclude_existing_events(store.changelog(), recovered_df), "entity"
    ) as new_bronze_df:
        new_rejects_df = _exclude_existing_events(
            store.quarantine().read(), rejected_df
        )
        append_tasks = [
            partial(store.append_changelog, new_bronze_df),
            partial(store.append_quarantine, new_rejects_df),
        ]
        run_concurrently(store.spark, append_tasks)
    detail_exprs = [
        f"if(rejection IS NULL, {name}, NULL) AS {name}"
        for name in ("entity", "row_key", "op", "cdc_lsn")
    ]
    return outcomes_df.selectExpr(
        "event_id", "old_error_type", "rejection IS NULL AS recovered", *detail_exprs
    )


def _exclude_existing_events(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    return incoming_df.join(
        existing_df.select("event_id").distinct(), "event_id", "left_anti"
    )
