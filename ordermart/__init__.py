"""A star-schema warehouse and analytics for online orders, on Apache Spark."""

from ordermart.ingest.extracts import load_staging
from ordermart.plans.full_run import run_all
from ordermart.session import build_session
from ordermart.sources.catalog import Catalog
from ordermart.sources.staging import Staging
from ordermart.sources.store import Store
from ordermart.warehouse.build import build_warehouse
from ordermart.warehouse.dimensions import Calendar
from ordermart.warehouse.star import LiveStar, StoredStar

__all__ = [
    "Calendar",
    "Catalog",
    "LiveStar",
    "Staging",
    "Store",
    "StoredStar",
    "build_session",
    "build_warehouse",
    "load_staging",
    "run_all",
]
