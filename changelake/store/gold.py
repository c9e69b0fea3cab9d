"""Gold layer: on-demand reports and incrementally maintained tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.entities import INVENTORY, ORDERS, Entity
from changelake.functions.columns import is_live
from changelake.functions.frames import create_empty_df
from changelake.functions.sql_text import constant
from changelake.operators import revenue, stock, summary, traffic
from changelake.scratch import materialize
from changelake.session import run_concurrently
from changelake.store.lakehouse import BRONZE, SILVER, Lakehouse
from changelake.store.silver import SilverTable, batch_id_of
from changelake.store.versioned import Version
from changelake.store.views import find_table


class GoldReports:
    """Reports computed on demand from the current state of a store's tables, regardless of storage layout.

    Missing tables are treated as empty.
    """

    def __init__(self, store: Lakehouse):
        self.store = store

    def low_stock_alerts(self, threshold: int = stock.REORDER_THRESHOLD) -> DataFrame:
        """Return items that need reordering or are almost fully reserved, sorted by available stock ascending."""
        return summary.LOW_STOCK.sort(
            stock.low_stock_alerts(self._live(INVENTORY), threshold)
        )

    def revenue_summary(self) -> DataFrame:
        """Aggregate orders, units and revenue by customer and status, sorted by revenue descending."""
        return summary.REVENUE.sort(revenue.revenue_summary(self._live(ORDERS)))

    def velocity_audit(self, entity_name: str = ORDERS.name) -> DataFrame:
        """Summarize an entity's changes by operation, most frequent first."""
        return summary.VELOCITY.sort(
            traffic.velocity_audit(self._changelog(entity_name))
        )

    def executive_summary(self, threshold: int = stock.REORDER_THRESHOLD) -> DataFrame:
        """Combine all three reports into one DataFrame, ranked within each section."""
        changelog_df = self._changelog(ORDERS.name)
        return summary.executive_summary(
            self._live(ORDERS), self._live(INVENTORY), changelog_df, threshold
        )

    def save(self) -> None:
        """Write the revenue and low-stock reports as tables in the store."""
        reports = [
            (
                summary.REVENUE.name,
                revenue.revenue_summary(self._live(ORDERS)),
                revenue.GROUP_KEYS,
            ),
            (
                summary.LOW_STOCK.name,
                stock.low_stock_alerts(self._live(INVENTORY)),
                [INVENTORY.key],
            ),
        ]
        outputs = [
            (self.store.keyed_table(name, df.schema, keys), df)
            for name, df, keys in reports
        ]
        run_concurrently(
            self.store.spark, [partial(table.replace, df) for table, df in outputs]
        )

    def _live(self, entity: Entity) -> DataFrame:
        table = find_table(self.store, SILVER, entity.name)
        return (
            table.live_rows.to(entity.schema)
            if table
            else create_empty_df(self.store.spark, entity.schema)
        )

    def _changelog(self, entity_name: str) -> DataFrame:
        bronze_table = self.store.bronze(entity_name)
        fallback_table = (
            None
            if bronze_table.exists()
            else find_table(self.store, BRONZE, entity_name)
        )
        return fallback_table.rows if fallback_table else bronze_table.read_as_stored()


class RevenueTable:
    """Revenue totals per customer and status, updated incrementally for each version of Silver orders.

    Each version of the totals is tagged with its source Silver version.
    """

    def __init__(self, store: Lakehouse):
        self.orders = store.silver(ORDERS.name)
        self.totals = store.keyed_table(
            "revenue_totals", revenue.TOTALS_SCHEMA, revenue.GROUP_KEYS
        )

    def refresh(self) -> None:
        """Refresh from Silver. The first run computes the totals in full; later runs apply only each merge's deltas."""
        silver_versions = self.orders.versions()
        gold_versions = self.totals.versions()
        if gold_versions:
            for version in silver_versions[int(gold_versions[-1].tag) + 1 :]:
                self._follow(version)
        elif silver_versions:
            latest_version = silver_versions[-1].number
            self.totals.replace(
                revenue.compute_totals(self.orders.live(latest_version)),
                str(latest_version),
            )

    def _follow(self, version: Version) -> None:
        deltas_df = revenue.compute_revenue_deltas(self.orders.changed_by(version))
        self.totals.update(
            deltas_df,
            lambda current_df: revenue.aggregate_deltas(
                current_df.unionByName(deltas_df)
            ),
            str(version.number),
        )

    def report(self) -> DataFrame:
        return revenue.report(self.totals.read())

    def movements(self) -> DataFrame:
        """Return the groups changed by each incrementally applied Silver ``version``, with its ``batch_id``."""
        silver_versions = self.orders.versions()
        gold_versions = self.totals.versions()
        changes_df = self.orders.changed_by(
            *(silver_versions[int(version.tag)] for version in gold_versions[1:])
        )
        deltas_df = revenue.compute_revenue_deltas(
            changes_df.withColumnRenamed("_version", "version"), ["version"]
        )
        changed_groups_df = revenue.movements(
            self.totals.read(0 if gold_versions else None), deltas_df
        )
        batch_ids = constant(
            [batch_id_of(version) for version in silver_versions], "array<bigint>"
        )
        return changed_groups_df.selectExpr(
            "version",
            f"get({batch_ids}, int(version)) AS batch_id",
            "* EXCEPT (version)",
        )


class FulfilmentQueue:
    """Confirmed orders enriched with stock levels, updated incrementally from Silver orders and inventory.

    Each version of the queue is tagged with the version counts of the two source Silver tables.
    """

    def __init__(self, store: Lakehouse):
        self.orders = store.silver(ORDERS.name)
        self.inventory = store.silver(INVENTORY.name)
        self.table = store.keyed_table(
            "fulfilment_queue", stock.QUEUE_SCHEMA, [ORDERS.key]
        )

    def refresh(self) -> None:
        """Refresh from Silver. After the initial load, only changed orders and orders for changed SKUs are joined."""
        gold_versions = self.table.versions()
        tag = f"{len(self.orders.versions())}-{len(self.inventory.versions())}"
        if not gold_versions:
            self.table.replace(
                stock.with_stock(
                    stock.confirmed_orders(self.orders.live()), self.inventory.live()
                ),
                tag,
            )
        elif gold_versions[-1].tag != tag:
            next_orders_version, next_inventory_version = map(
                int, gold_versions[-1].tag.split("-")
            )
            order_ids_df = _changed_keys_since(self.orders, next_orders_version)
            self._follow(
                order_ids_df,
                _changed_keys_since(self.inventory, next_inventory_version),
                tag,
            )

    def _follow(self, order_ids_df: DataFrame, skus_df: DataFrame, tag: str) -> None:
        changed_orders_df = (
            self.orders.read_touched(order_ids_df)
            .join(order_ids_df, ORDERS.key, "left_semi")
            .where(is_live())
        )
        sku_orders_df = self.table.read().join(
            skus_df.toDF("product_id"), "product_id", "left_semi"
        )
        unchanged_orders_df = sku_orders_df.join(
            order_ids_df, ORDERS.key, "left_anti"
        ).select(stock.QUEUED_ORDER_SCHEMA.names)
        orders_df = materialize(
            stock.confirmed_orders(changed_orders_df).union(unchanged_orders_df)
        )
        inventory_df = self.inventory.read_touched(
            orders_df.select(F.col("product_id").alias(INVENTORY.key))
        )
        self.table.upsert(
            materialize(stock.with_stock(orders_df, inventory_df.where(is_live()))),
            tag,
            removed=order_ids_df,
        )


def _changed_keys_since(table: SilverTable, start_version: int) -> DataFrame:
    return materialize(
        table.changed_by(*table.versions()[start_version:]).select(table.key).distinct()
    )
