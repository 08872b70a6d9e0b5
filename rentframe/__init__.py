"""PySpark reporting, ingestion, maintenance, streaming and machine learning jobs for a film-rental chain."""

from rentframe.session import build_session
from rentframe.sources.database import Database

__all__ = ["Database", "build_session"]
