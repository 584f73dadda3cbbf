"""Shelfmark: load, maintain and analyse a product catalog and its reviews with Apache Spark."""

from shelfmark.model import Catalog
from shelfmark.plans.dashboard import Limits, dashboard, report_on_dump, write_dashboard
from shelfmark.plans.load import LoadReport, load_dump, load_ledger, load_staged
from shelfmark.plans.repair import repair_catalog
from shelfmark.plans.salvage import salvage_dump
from shelfmark.session import build_session
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import empty_catalog, read_catalog, write_catalog

__all__ = [
    "Catalog",
    "Limits",
    "LoadReport",
    "TableStore",
    "build_session",
    "dashboard",
    "empty_catalog",
    "load_dump",
    "load_ledger",
    "load_staged",
    "read_catalog",
    "repair_catalog",
    "report_on_dump",
    "salvage_dump",
    "write_catalog",
    "write_dashboard",
]
