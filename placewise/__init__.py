"""Clean property listing tables and normalise their free-text place names on Spark."""

import sys

from pyspark import cloudpickle

from placewise.config import Directory, ListingRules
from placewise.plans.corrections import StoredResult
from placewise.plans.normalization import Normalization
from placewise.plans.runs import normalize_export_folder, normalize_table
from placewise.sources.tables import Tables
from placewise.storage.store import Store

__all__ = [
    "Directory",
    "ListingRules",
    "Normalization",
    "Store",
    "StoredResult",
    "Tables",
    "normalize_export_folder",
    "normalize_table",
]

# Pickle the few Python functions that run inside tasks by value, so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
