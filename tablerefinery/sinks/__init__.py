"""Output sinks: catalog tables, snapshots, merged tables and append-only batches.

Each table assumes a single writer at a time.
"""
