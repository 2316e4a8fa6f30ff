"""Row filters of the application views. Each is a plain predicate, so it reaches the scan
(or the partition listing) whenever the column is stored typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.plans.reports import last_n_days


def filter_user(entries: DataFrame, user: str) -> DataFrame:
    """A user's own entries: exact name, so case and padding matter; NULL never matches."""
    return entries.where(F.col("name") == F.lit(user))


def filter_manager(entries: DataFrame, manager: str) -> DataFrame:
    """Entries filed under one manager, compared exactly."""
    return entries.where(F.col("manager") == F.lit(manager))


def lookup_entries(entries: DataFrame, *requests: DataFrame) -> DataFrame:
    """Entries named by the ``entry_id`` of any request table, each entry once.

    A left semi join: an entry named by several requests is not repeated. Request tables are
    small next to the log, so adaptive execution broadcasts the id list when it fits.
    """
    ids = requests[0].select("entry_id")
    for r in requests[1:]:
        ids = ids.unionByName(r.select("entry_id"))
    return entries.join(ids.where(F.col("entry_id").isNotNull()), "entry_id", "left_semi")


__all__ = ["filter_manager", "filter_user", "last_n_days", "lookup_entries"]
