"""Tillhouse: a retail lakehouse on plain Apache Spark.

Loads feeds from a landing zone into raw (bronze), cleaned (silver) and reporting (gold) tables.
The pipeline is configured through control tables.
"""

from tillhouse.run import Run
from tillhouse.session import build_session
from tillhouse.sources.tables import Store, Table

__all__ = ["Run", "Store", "Table", "build_session"]
