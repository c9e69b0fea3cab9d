"""Route validated envelopes to entities, validate row images and classify messages as accepted or rejected."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from changelake.entities import ENTITIES, Entity, Field
from changelake.functions import json_values as js
from changelake.functions.frames import with_pushdown_barrier, with_expressions
from changelake.functions.sql_text import (
    case_when,
    identifier,
    let,
    named_struct,
    exclude_known,
    quote_all,
)
from changelake.operators.envelopes import validate_envelopes, parse_messages

ENVELOPE_VALIDATION_ERROR = "ENVELOPE_VALIDATION_ERROR"
TOPIC_SOURCE_MISMATCH = "TOPIC_SOURCE_MISMATCH"
UNKNOWN_ENTITY_TYPE = "UNKNOWN_ENTITY_TYPE"
SCHEMA_CONTRACT_VIOLATION = "SCHEMA_CONTRACT_VIOLATION"

UNKNOWN = "unknown"


def case_by_entity(
    entities: Sequence[Entity], build_expr: Callable[[Entity], str]
) -> str:
    """Return a SQL CASE expression that branches on each row's ``entity``."""
    return case_when("entity", {entity.name: build_expr(entity) for entity in entities})


def entity_from_topic(entities: Sequence[Entity]) -> str:
    """Return SQL for the first entity whose name occurs in ``topic`` (case-insensitive)."""
    when_clauses = " ".join(
        f"WHEN contains(lower(topic), '{entity.name}') THEN '{entity.name}'"
        for entity in entities
    )
    return f"CASE {when_clauses} ELSE '{UNKNOWN}' END"


def route_to_entities(
    validated_df: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    source_decides: bool = False,
) -> DataFrame:
    """Resolve ``entity`` from ``source_entity`` and ``topic_entity``, setting ``route_error`` on failure.

    A message whose topic and source table name different entities is rejected as ambiguous, unless
    ``source_decides`` is set, in which case the source table takes precedence.
    """
    df = with_expressions(
        validated_df,
        topic_entity=entity_from_topic(entities),
        source_entity=f"if(source_table != '', lower(source_table), '{UNKNOWN}')",
    )
    has_conflict = (
        "false"
        if source_decides
        else f"topic_entity NOT IN (source_entity, '{UNKNOWN}')"
    )
    route_error_sql = f"""CASE
        WHEN source_entity != '{UNKNOWN}' THEN if({has_conflict}, '{TOPIC_SOURCE_MISMATCH}', NULL)
        WHEN topic_entity = '{UNKNOWN}' THEN '{UNKNOWN_ENTITY_TYPE}' END"""
    entity_sql = f"""CASE WHEN coalesce(parse_error, failed_rule, {route_error_sql}) IS NULL
        THEN if(source_entity = '{UNKNOWN}', topic_entity, source_entity) END"""
    return with_expressions(df, route_error=route_error_sql, entity=entity_sql)


def typed_fields(entity: Entity) -> str:
    """Return the name of the struct column that holds the typed fields of an entity's row images."""
    return f"{entity.name}_fields"


def _field_constraints(field: Field, typed_value: str) -> dict[str, str]:
    """Return the SQL predicates that ``typed_value`` must satisfy, keyed by rule name."""
    constraints = {}
    if field.non_empty:
        constraints["non_empty"] = f"{typed_value} != ''"
    if field.above is not None:
        constraints["greater_than"] = f"{typed_value} > {float(field.above)}D"
    if field.at_least is not None:
        constraints["greater_than_equal"] = f"{typed_value} >= {float(field.at_least)}D"
    if field.one_of:
        constraints["one_of"] = (
            f"upper({typed_value}) IN ({quote_all(map(str.upper, field.one_of))})"
        )
    return constraints


def _field_violation_sql(entity: Entity, field: Field) -> str:
    """Return SQL for the field's first violation as ``field:rule``, or null if the field is valid."""

    def format_violation(rule: str, applies: bool = True) -> str:
        return f"'{field.name}:{rule}'" if applies else "NULL"

    raw_value = f"image.{identifier(field.name)}"
    typed_value = f"{typed_fields(entity)}.{identifier(field.name)}"
    is_string = js.has_type(raw_value, "STRING")
    type_checks = {
        "text": is_string,
        "time": f"{is_string} OR {js.is_number(raw_value)}",
    }
    has_valid_type = type_checks.get(field.kind, f"{typed_value} IS NOT NULL")
    constraint_clauses = " ".join(
        f"WHEN NOT {predicate} THEN {format_violation(rule)}"
        for rule, predicate in _field_constraints(field, typed_value).items()
    )
    type_violation_sql = f"if(is_variant_null(odd), {format_violation('not_null', not field.nullable)}, {format_violation(field.kind + '_type')})"
    return f"""CASE
        WHEN {raw_value} IS NULL THEN {format_violation("missing", field.required)}
        WHEN ({has_valid_type}) IS NOT TRUE THEN {let("odd", raw_value, type_violation_sql)}
        {constraint_clauses} END"""


def _entity_violations_sql(entity: Entity) -> str:
    """Return SQL for a comma-separated list of the violations across all of an entity's fields."""
    violations_sql = f"concat_ws(',', {', '.join(_field_violation_sql(entity, field) for field in entity.fields)})"
    return f"if(op = 'd', if(image.{identifier(entity.key)} IS NULL, '{entity.key}:missing', ''), {violations_sql})"


def validate_images(
    routed_df: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    allow_extra: bool = False,
) -> DataFrame:
    """Parse each routed row image into :func:`typed_fields` and ``row_key``, and validate it against its entity schema.

    ``violations`` maps field names to the violated rule, and is null if there are no violations. Deletes only
    require the key. ``allow_extra`` ignores fields that the schema does not declare.
    """

    def build_typed_struct(entity: Entity) -> str:
        struct_sql = named_struct(
            {field.name: js.read_field("image", field) for field in entity.fields}
        )
        return f"if(entity = '{entity.name}', {struct_sql}, NULL)"

    undeclared_fields_sql = case_by_entity(
        entities, lambda entity: exclude_known("image_members", entity.field_names)
    )
    df = with_expressions(
        routed_df,
        **{typed_fields(entity): build_typed_struct(entity) for entity in entities},
    )
    df = with_expressions(
        df,
        row_key=case_by_entity(
            entities,
            lambda entity: f"string({typed_fields(entity)}.{identifier(entity.key)})",
        ),
        findings=case_by_entity(entities, _entity_violations_sql),
        undeclared=f"if(op = 'd' OR {allow_extra}, array(), {undeclared_fields_sql})",
    )
    violations_sql = """map_concat(
        if(findings = '', map(), str_to_map(findings)),
        map_from_entries(transform(undeclared, name -> struct(name, 'extra_forbidden'))))"""
    has_violations = "findings != '' OR cardinality(undeclared) > 0"
    return with_expressions(
        df, violations=f"CASE WHEN {has_violations} THEN {violations_sql} END"
    )


def validate_messages(
    parsed_df: DataFrame, entities: Sequence[Entity] = ENTITIES, relaxed: bool = False
) -> DataFrame:
    """Run all checks on parsed messages. Adds ``reason``, which identifies the first stage that failed.

    ``relaxed`` allows added columns and topic mismatches.
    """
    routed_df = route_to_entities(
        validate_envelopes(parsed_df, entities), entities, source_decides=relaxed
    )
    reason_sql = f"""coalesce(
        parse_error,
        if(failed_rule IS NULL, NULL, '{ENVELOPE_VALIDATION_ERROR}'),
        route_error,
        if(violations IS NULL, NULL, '{SCHEMA_CONTRACT_VIOLATION}'))"""
    classified_df = with_expressions(
        validate_images(routed_df, entities, allow_extra=relaxed), reason=reason_sql
    )
    return with_pushdown_barrier(
        classified_df,
        "reason",
        "failed_rule",
        "entity",
        "row_key",
        "violations",
        *map(typed_fields, entities),
    )


def classify(
    messages_df: DataFrame, entities: Sequence[Entity] = ENTITIES, relaxed: bool = False
) -> DataFrame:
    """Parse and validate raw messages from a batch or streaming DataFrame."""
    return validate_messages(parse_messages(messages_df), entities, relaxed)


def filter_accepted(classified_df: DataFrame) -> DataFrame:
    """Return the messages that passed every check."""
    return classified_df.where("reason IS NULL")


def rejected(classified_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation and should be quarantined."""
    return classified_df.where("reason IS NOT NULL")


def processing_results(classified_df: DataFrame) -> DataFrame:
    """Return each message's status: success with its entity and operation, or quarantined with the reason."""
    return classified_df.selectExpr(
        "event_id",
        "if(reason IS NULL, 'success', 'quarantined') AS status",
        "reason",
        "if(reason IS NULL, entity, NULL) AS entity",
        "if(reason IS NULL, op, NULL) AS op",
    )


def flatten(accepted_df: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Flatten accepted messages into a wide table with typed columns for all entities.

    ``present_fields`` distinguishes fields omitted from the row image from those explicitly set to null.
    """
    column_exprs: dict[str, dict[str, str]] = {}
    for entity in entities:
        for name in entity.value_names:
            column_exprs.setdefault(name, {})[
                entity.name
            ] = f"{typed_fields(entity)}.{identifier(name)}"
    declared_fields_sql = case_by_entity(
        entities, lambda entity: f"array({quote_all(sorted(entity.field_names))})"
    )
    return accepted_df.selectExpr(
        "event_id",
        "entity",
        "row_key",
        *[
            f"{case_when('entity', exprs_by_entity)} AS {identifier(name)}"
            for name, exprs_by_entity in column_exprs.items()
        ],
        "op",
        "cdc_lsn",
        "ts_ms",
        f"array_join(array_intersect({declared_fields_sql}, image_members), ',') AS present_fields",
    )
