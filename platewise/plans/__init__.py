"""End-to-end jobs. Each reads a warehouse, applies operators and publishes its changes in one release.

Jobs are atomic and idempotent: a failed job publishes nothing, and a rerun never applies a change twice.
"""
