"""Expose Bronze and Silver tables as SQL views, regardless of storage layout."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from changelake import schemas
from changelake.entities import ORDERS
from changelake.folders import Folder
from changelake.functions.columns import is_live
from changelake.functions.frames import create_empty_df, find_first_column
from changelake.store.lakehouse import SILVER, Lakehouse, bronze_table
from changelake.store.silver import SilverTable
from changelake.store.versioned import VersionedTable

log = logging.getLogger(__name__)

VERSIONED = "versioned"
PLAIN_FILE = "plain_file"
NESTED_FOLDERS = "nested_folders"


class StoredTable(NamedTuple):
    layout: str
    rows: DataFrame

    @property
    def live_rows(self) -> DataFrame:
        """The rows excluding tombstones, based on the current or legacy soft-delete column."""
        deleted_col = find_first_column(self.rows, "is_deleted", "_is_deleted")
        return self.rows.where(is_live(deleted_col)) if deleted_col else self.rows


def find_table(
    store: Lakehouse, layer: str, entity: str, location: str | None = None
) -> StoredTable | None:
    """Detect a table's storage layout and read it, or return None if the table doesn't exist.

    ``location`` defaults to the table's path in the store. Supported layouts are a versioned lakehouse
    table, a plain Parquet source at ``<location>.parquet``, and Parquet files in arbitrarily nested directories.
    """
    spark = store.spark
    folder = Folder(spark, location) if location else store.folder_of(layer, entity)
    versioned_table = VersionedTable(folder)
    if versioned_table.exists():
        if layer != SILVER:
            return StoredTable(VERSIONED, bronze_table(folder).read())
        return StoredTable(
            VERSIONED,
            (SilverTable.open(folder) if location else store.silver(entity)).read(),
        )
    plain_file = Folder(spark, f"{folder.path}.parquet")
    if plain_file.exists():
        return StoredTable(PLAIN_FILE, spark.read.parquet(plain_file.path))
    if not versioned_table.was_started() and folder.holds(".parquet"):
        # Recursive lookup disables partition discovery, so avoid it for Hive-style column=value directories.
        recursive = not any("=" in name for name in folder.names())
        reader = spark.read.options(
            recursiveFileLookup=recursive, pathGlobFilter="*.parquet"
        )
        return StoredTable(NESTED_FOLDERS, reader.parquet(folder.path))
    return None


def publish_views(
    store: Lakehouse, layer: str, entity: str, location: str | None = None
) -> str | None:
    """Register the temp views ``<layer>_<entity>`` (without tombstones) and ``<layer>_<entity>_raw`` (all rows).

    The views are a snapshot of the current table. Returns its layout, or drops both views and returns None
    if the table doesn't exist.
    """
    view_name = f"{layer}_{entity}"
    table = find_table(store, layer, entity, location)
    if table is None:
        store.spark.catalog.dropTempView(view_name)
        store.spark.catalog.dropTempView(f"{view_name}_raw")
        return None
    table.live_rows.createOrReplaceTempView(view_name)
    table.rows.createOrReplaceTempView(f"{view_name}_raw")
    return table.layout


def order_view_counts(store: Lakehouse, location: str | None = None) -> DataFrame:
    """Register the Silver orders views and return their counts by status, or no rows if the table doesn't exist."""
    layout = publish_views(store, SILVER, ORDERS.name, location)
    if layout is None:
        log.warning("Silver %s does not exist", ORDERS.name)
        count_fields = dict.fromkeys(
            ["raw_rows", "live_rows", "live_units"], schemas.LONG
        )
        return create_empty_df(
            store.spark,
            schemas.columns(layout=schemas.TEXT, status=schemas.TEXT, **count_fields),
        )
    return store.spark.sql(
        """
        SELECT :layout AS layout, status, count_if(is_raw) AS raw_rows, count_if(NOT is_raw) AS live_rows,
               sum(quantity) AS live_units
        FROM (SELECT status, true AS is_raw, NULL AS quantity FROM silver_orders_raw
              UNION ALL
              SELECT status, false, quantity FROM silver_orders)
        GROUP BY status
        """,
        args={"layout": layout},
    )
