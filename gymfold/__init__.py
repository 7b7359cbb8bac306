"""Spark data loads, write rules, reports, streaming jobs and models for a fitness club chain."""

from gymfold.session import build_session
from gymfold.sources.database import Database, open_database

__all__ = ["Database", "build_session", "open_database"]
