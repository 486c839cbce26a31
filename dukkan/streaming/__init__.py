"""Structured Streaming jobs: payment-event processing and request-rate reports."""
