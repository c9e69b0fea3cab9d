"""Readers for input tables, Kafka and landing directories."""
