"""Jobs that run individual validation stages and traffic profiling on raw broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import INVENTORY, ORDERS, Entity
from changelake.functions.frames import with_pushdown_barrier, filter_without_pushdown
from changelake.operators import classify, envelopes, traffic
from changelake.sources.tables import read_for_parsing, read_table


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.parse_messages(read_for_parsing(spark, data_dir, "cdc_messages"))


def _read_validated_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _read_parsed_messages(spark, data_dir).where("parse_error IS NULL")
    return with_pushdown_barrier(envelopes.validate_envelopes(parsed), "failed_rule")


def _read_valid_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_validated_envelopes(spark, data_dir).where("failed_rule IS NULL")


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message and unwrap its envelope, distinguishing malformed JSON from an invalid structure."""
    return _read_parsed_messages(spark, data_dir).selectExpr(
        "event_id",
        "parse_error AS error_type",
        "wrapped",
        "array_join(sort_array(map_keys(members)), ',') AS body_members",
    )


def envelope_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed validation rule, if any, for each successfully parsed envelope."""
    return _read_validated_envelopes(spark, data_dir).select("event_id", "failed_rule")


def lsn_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's log sequence number (LSN) to a 64-bit position and report its original format."""
    return envelopes.log_positions(_read_parsed_messages(spark, data_dir))


def source_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source block of each valid envelope into typed columns, applying the format's defaults."""
    return envelopes.source_columns(_read_valid_envelopes(spark, data_dir))


def entity_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each valid envelope to an entity and select its before or after image."""
    return classify.route_to_entities(
        _read_valid_envelopes(spark, data_dir)
    ).selectExpr(
        "event_id",
        "topic_entity",
        "source_entity",
        "route_error AS error_type",
        "entity",
        "if(route_error IS NULL, image_side, NULL) AS image_side",
    )


def _contract_check(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    routed = classify.route_to_entities(
        envelopes.validate_envelopes(_read_parsed_messages(spark, data_dir))
    )
    validated = classify.validate_images(
        filter_without_pushdown(routed, f"entity = '{entity.name}'"), [entity]
    )
    return with_pushdown_barrier(validated, "violations").selectExpr(
        "event_id",
        "violations IS NULL AS is_valid",
        "array_join(sort_array(map_keys(violations)), ',') AS failed_fields",
    )


def order_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order image against the entity's data contract and list all invalid fields."""
    return _contract_check(spark, data_dir, ORDERS)


def inventory_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each inventory image against the entity's data contract and list all invalid fields."""
    return _contract_check(spark, data_dir, INVENTORY)


def message_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as accepted, or as quarantined by the first validation stage it fails."""
    return classify.processing_results(
        classify.validate_messages(_read_parsed_messages(spark, data_dir))
    )


def change_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted messages into typed change records that distinguish missing fields from explicit nulls."""
    return classify.flatten(
        classify.filter_accepted(
            classify.validate_messages(_read_parsed_messages(spark, data_dir))
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, to detect when they drifted from the declared schema."""
    return traffic.field_profile(_read_parsed_messages(spark, data_dir))


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's hot keys using approximate message counts."""
    return traffic.hot_key_estimates(read_table(spark, data_dir, "cdc_messages"))
