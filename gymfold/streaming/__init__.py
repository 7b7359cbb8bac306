"""Streaming jobs that update tables incrementally as Parquet files arrive.

Each micro-batch publishes one version of ``output``, and the checkpoint is stored in the same
directory, so a restarted job resumes without data loss or duplicates. No watermarks are used: the
business rules depend on the full history, and evicting old state would change the results.
"""
