"""Schemas, column expressions and ordering helpers."""
