"""Derive per-point labels and per-flight measures from position reports."""
