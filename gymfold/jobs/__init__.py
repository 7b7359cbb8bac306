"""Batch jobs that modify tables.

Each job reads ``source``, publishes its changes to ``output`` atomically, and returns one of the
published tables. Jobs are idempotent and can be rerun with the same or additional requests: those
that already have an outcome in ``output`` are skipped. ``requests`` is a Parquet path or a
DataFrame, and defaults to the request log of ``source``.
"""
