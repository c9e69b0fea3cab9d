"""A change data capture (CDC) lakehouse built on PySpark."""

from changelake.entities import INVENTORY, ORDERS, Entity, Field
from changelake.session import build_session
from changelake.store.gold import GoldReports
from changelake.store.lakehouse import Lakehouse
from changelake.streaming.ingest import Ingest
from changelake.streaming.service import IngestService, ServiceConfig

__all__ = [
    "INVENTORY",
    "ORDERS",
    "Entity",
    "Field",
    "GoldReports",
    "Ingest",
    "IngestService",
    "Lakehouse",
    "ServiceConfig",
    "build_session",
]
