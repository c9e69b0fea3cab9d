"""Lakehouse storage layer: Bronze, Silver, quarantine and Gold tables."""
