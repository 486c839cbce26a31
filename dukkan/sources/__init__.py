"""Readers and writers: typed table scans, request logs, carts, payment events, key files, snapshots."""
