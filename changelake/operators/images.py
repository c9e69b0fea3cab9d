"""Compare changelog row images to build field-level audit trails and detect missing changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from changelake.entities import ENTITIES, Entity, Field
from changelake.functions import json_values as js
from changelake.functions.frames import with_expressions
from changelake.functions.sql_text import identifier, quote_all
from changelake.operators.changelog import (
    LOG_ARRIVAL_COLUMNS,
    POSITION_COLUMNS,
    change_timelines,
    deduplicate_messages,
    filter_by_entities,
)
from changelake.operators.classify import case_by_entity
from changelake.operators.timelines import previous

_SIDES = ("before", "after")


def _with_field_texts(
    log: DataFrame, entities: Sequence[Entity], number_type: str
) -> DataFrame:
    """Add arrays with one element per field of the row's entity, for both the ``before`` and ``after`` images.

    ``<side>_has`` flags whether each field is present. ``<side>_texts`` holds the typed values as normalized strings,
    so comparisons don't depend on JSON formatting. Numbers are compared as ``number_type``.
    """

    def normalized_value_sql(side: str, field: Field) -> str:
        value = js.read_field(side, field)
        # Adding zero turns -0.0 into 0.0.
        return (
            f"string(try_cast({value} + 0 AS {number_type}))"
            if field.kind == "number"
            else f"string({value})"
        )

    def has_field_sql(side: str, field: Field) -> str:
        return f"{side}.{identifier(field.name)} IS NOT NULL"

    def field_array_sql(to_sql: Callable[[str, Field], str], side: str) -> str:
        return case_by_entity(
            entities,
            lambda entity: f"array({', '.join(to_sql(side, f) for f in entity.fields)})",
        )

    field_names = [name for entity in entities for name in entity.field_names]
    for side in _SIDES:
        log = js.with_json_struct(log, side, f"{side}_json", field_names)
    return with_expressions(
        log,
        **{
            f"{side}_texts": field_array_sql(normalized_value_sql, side)
            for side in _SIDES
        },
        **{f"{side}_has": field_array_sql(has_field_sql, side) for side in _SIDES},
    )


def _field_names(entities: Sequence[Entity]) -> str:
    return case_by_entity(
        entities, lambda entity: f"array({quote_all(entity.field_names)})"
    )


def field_changes(log: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Return one row per message and field whose value differs between the before and after images."""
    fields = f"arrays_zip({_field_names(entities)}, before_texts, after_texts)"
    changed_fields = (
        f"filter({fields}, field -> NOT field.before_texts <=> field.after_texts)"
    )
    # Diff before deduplicating so that only the changed fields are shuffled, not the full images.
    diffs = _with_field_texts(log, entities, "decimal(12, 2)").selectExpr(
        *LOG_ARRIVAL_COLUMNS, "entity", "row_key", "op", f"{changed_fields} AS changed"
    )
    exploded = deduplicate_messages(diffs).selectExpr(
        "*", "inline(changed) AS (column_name, old_value, new_value)"
    )
    return exploded.select(
        "event_id", "column_name", "entity", "row_key", "op", "old_value", "new_value"
    )


def find_before_image_mismatches(
    log: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Find updates and deletes whose before image contradicts the key's previous change, suggesting a lost change."""
    keys = ["entity", "row_key"]
    changes = _with_field_texts(
        filter_by_entities(log, *entities).where("cdc_lsn > 0"), entities, "double"
    ).select(
        *keys,
        "op",
        *POSITION_COLUMNS,
        *LOG_ARRIVAL_COLUMNS,
        "before_has",
        "before_texts",
        "after_has",
        "after_texts",
    )
    lagged = (
        change_timelines(changes, keys)
        .scan(earlier=previous("struct(op, cdc_lsn, after_has, after_texts)"))
        .rows
    )
    mismatched_fields = f"""filter({_field_names(entities)}, (name, at) ->
        NOT earlier.after_texts[at] <=> before_texts[at] AND earlier.after_has[at] AND before_has[at])"""
    candidates = lagged.where(
        "op IN ('u', 'd') AND (earlier.op = 'd' OR earlier.after_texts != before_texts)"
    )
    classified = candidates.selectExpr(
        *keys,
        *POSITION_COLUMNS,
        "earlier.cdc_lsn AS previous_lsn",
        "if(earlier.op = 'd', 'after_delete', 'mismatch') AS kind",
        f"if(earlier.op = 'd', NULL, array_join(sort_array({mismatched_fields}), ',')) AS differing_fields",
    )
    return classified.where("NOT differing_fields <=> ''")
