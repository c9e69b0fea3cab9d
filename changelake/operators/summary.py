"""Define the sort order of the Gold reports and combine them into one ranked summary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.frames import union_all
from changelake.functions.sql_text import named_struct
from changelake.operators.revenue import revenue_summary
from changelake.operators.skew import materialize_if_large
from changelake.operators.stock import REORDER_THRESHOLD, low_stock_alerts
from changelake.operators.timelines import Timelines, rows_before
from changelake.operators.traffic import velocity_audit

_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Section:
    """A report, ranked by its ``amount`` column and then by ``item`` and ``detail``. Nulls always sort last."""

    name: str
    item: str
    detail: str
    amount: str
    descending: bool

    def sort(self, report: DataFrame) -> DataFrame:
        by_amount = (
            F.desc_nulls_last(self.amount)
            if self.descending
            else F.asc_nulls_last(self.amount)
        )
        return report.orderBy(
            by_amount, F.asc_nulls_last(self.item), F.asc_nulls_last(self.detail)
        )

    def entries(self, report: DataFrame) -> DataFrame:
        """Map the report to the summary schema, with a ``rank_by`` struct whose ascending order matches ``sort``."""
        amount = (
            f"double(0 - {self.amount})"
            if self.descending
            else f"double({self.amount})"
        )
        rank_by = {}
        for name, value in {
            "amount": amount,
            "item": self.item,
            "detail": self.detail,
        }.items():
            rank_by |= {f"no_{name}": f"{value} IS NULL", name: value}
        return report.withColumn(
            "row_json", F.to_json(F.struct("*"), _ROW_JSON_OPTIONS)
        ).selectExpr(
            f"'{self.name}' AS section",
            f"{self.item} AS item",
            f"{self.detail} AS detail",
            f"double({self.amount}) AS amount",
            "row_json",
            f"{named_struct(rank_by)} AS rank_by",
        )


LOW_STOCK = Section(
    "low_stock_alerts", "sku", "stock_status", "net_free_stock", descending=False
)
REVENUE = Section(
    "revenue_summary", "customer_id", "status", "total_revenue_eur", descending=True
)
VELOCITY = Section(
    "cdc_audit", "operation_type", "operation_name", "event_count", descending=True
)


def executive_summary(
    live_orders: DataFrame,
    live_inventory: DataFrame,
    order_changelog: DataFrame,
    threshold: int = REORDER_THRESHOLD,
) -> DataFrame:
    """Combine the stock, revenue and CDC audit reports, with ``place`` as each row's rank within its section."""
    sections = [
        LOW_STOCK.entries(low_stock_alerts(live_inventory, threshold)),
        REVENUE.entries(revenue_summary(live_orders)),
        VELOCITY.entries(velocity_audit(order_changelog)),
    ]
    timelines = Timelines.of(
        materialize_if_large(union_all(sections)), ["section"], ["rank_by"]
    )
    ranked = timelines.scan(earlier=rows_before()).rows
    return ranked.selectExpr(
        "section", "earlier + 1 AS place", "item", "detail", "amount", "row_json"
    )
