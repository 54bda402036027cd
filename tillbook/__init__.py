"""Point-of-sale collection analytics on Spark.

Jobs are defined in `tillbook.jobs`. This module exports the API for running them with custom tables and rules.
"""

from tillbook.operators.scope import EVERY_BRANCH
from tillbook.rules import BranchTenders, Platform, Rules
from tillbook.session import build_session
from tillbook.sources.books import Books
from tillbook.sources.origins import Catalog, Database, Folder, Frames
from tillbook.sources.schemas import SourceError
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.store import StoredTable
from tillbook.streaming.runner import Pace

__all__ = [
    "EVERY_BRANCH",
    "Books",
    "BranchTenders",
    "Catalog",
    "Database",
    "Folder",
    "Frames",
    "Pace",
    "Platform",
    "Rules",
    "Snapshot",
    "SourceError",
    "StoredTable",
    "build_session",
]
