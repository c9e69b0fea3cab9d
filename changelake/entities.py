"""Entity definitions for CDC source tables, each with a primary key and a fixed set of fields.

Validation, routing, table schemas and constraint checks are all derived from these definitions,
so capturing another table only requires a new :class:`Entity`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_DATA_TYPES = {
    "text": StringType(),
    "time": StringType(),
    "int": IntegerType(),
    "number": DoubleType(),
}


@dataclass(frozen=True)
class Field:
    """An entity column and its validation constraints.

    ``kind`` is ``text`` (a JSON string), ``time`` (any string or a number, stored as a string), ``int``
    (a 32-bit integer) or ``number``. ``required`` means the field must be present in a row image, and
    ``nullable`` means it may be null. ``one_of`` lists the allowed strings, matched case-insensitively.
    """

    name: str
    kind: str
    required: bool = True
    nullable: bool = False
    non_empty: bool = False
    above: float | None = None
    at_least: float | None = None
    one_of: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name):
            raise ValueError(f"field name {self.name!r} is not a plain identifier")
        if self.kind not in _DATA_TYPES:
            raise ValueError(
                f"field {self.name}: kind must be one of {', '.join(_DATA_TYPES)}"
            )
        is_numeric = self.kind in ("int", "number")
        has_bounds = self.above is not None or self.at_least is not None
        if (has_bounds and not is_numeric) or (
            is_numeric and (self.non_empty or self.one_of)
        ):
            raise ValueError(f"field {self.name}: its rules don't fit its kind")

    @property
    def data_type(self) -> DataType:
        return _DATA_TYPES[self.kind]


@dataclass(frozen=True)
class Entity:
    """A CDC source table. ``name`` matches the source table name and identifies the entity's topics."""

    name: str
    key: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"entity name {self.name!r} is not a lower-case identifier"
            )
        if self.key not in self.field_names:
            raise ValueError(
                f"entity {self.name}: key {self.key!r} is not one of its fields"
            )
        if len({name.lower() for name in self.field_names}) < len(self.fields):
            raise ValueError(f"entity {self.name}: a field name occurs more than once")

    @classmethod
    def from_dict(cls, definition: dict[str, Any]) -> Entity:
        """Build an entity from a parsed JSON definition whose keys match the attribute names."""
        fields = [
            Field(**{**field, "one_of": tuple(field.get("one_of", ()))})
            for field in definition["fields"]
        ]
        return cls(definition["name"], definition["key"], tuple(fields))

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_field(self) -> Field:
        return self.field(self.key)

    @property
    def value_fields(self) -> list[Field]:
        """The non-key fields."""
        return [field for field in self.fields if field.name != self.key]

    @property
    def value_names(self) -> list[str]:
        return [field.name for field in self.value_fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.field_names.index(name)]

    def with_fields(self, *new_fields: Field) -> Entity:
        """Return a copy with ``new_fields`` appended, for schema evolution. Existing rows read them as null."""
        return replace(self, fields=(*self.fields, *new_fields))


def get_topic_name(prefix: str, table: str) -> str:
    """Return the CDC topic name for a source table."""
    return f"{prefix}.public.{table}"


def get_topic_names(prefix: str, entities: Iterable[Entity]) -> list[str]:
    return [get_topic_name(prefix, entity.name) for entity in entities]


# Valid order statuses, in lifecycle order.
ORDER_STATUSES = (
    "PENDING",
    "PROCESSING",
    "CONFIRMED",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
)

ORDERS = Entity(
    name="orders",
    key="order_id",
    fields=(
        Field("order_id", "text", non_empty=True),
        Field("customer_id", "text", non_empty=True),
        Field("product_id", "text", non_empty=True),
        Field("quantity", "int", above=0),
        Field("total_price", "number", at_least=0),
        Field("status", "text", required=False, one_of=ORDER_STATUSES),
        Field("created_at", "time", required=False, nullable=True),
        Field("updated_at", "time", required=False, nullable=True),
    ),
)

INVENTORY = Entity(
    name="inventory",
    key="sku",
    fields=(
        Field("sku", "text", non_empty=True),
        Field("warehouse_id", "text", non_empty=True),
        Field("available_stock", "int", at_least=0),
        Field("reserved_stock", "int", required=False, at_least=0),
        Field("last_restocked_at", "time", required=False, nullable=True),
    ),
)

SHIPMENTS = Entity(
    name="shipments",
    key="shipment_id",
    fields=(
        Field("shipment_id", "text", non_empty=True),
        Field("order_id", "text", non_empty=True),
        Field("carrier", "text", required=False, nullable=True),
        Field("parcels", "int", above=0),
    ),
)

# Entities captured by default. If a topic matches several, the first one listed takes precedence.
ENTITIES = (ORDERS, INVENTORY)
