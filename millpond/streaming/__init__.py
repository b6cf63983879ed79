"""Stateful streaming operators and utilities to start, stop and restart their queries."""
