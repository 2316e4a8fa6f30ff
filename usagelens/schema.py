"""Schemas of the stored tables and of the canonical entry table.

Every reader in this package applies one of these explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_SEL = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The stored log: timestamps are kept as the text users' clients sent.
USAGE_LOG = _struct(
    ("entry_id", _L), ("name", _S), ("manager", _S), ("ai_tool", _S), ("purpose", _S),
    ("duration", _L), ("result_outcome", _S), ("notes", _S), ("ts", _S),
    ("task_complexity", _S), ("workflow_impact", _S), ("satisfaction", _I),
    ("time_without_ai", _I),
)

# The older table generation, under its stored column names.
LEGACY_ENTRIES = _struct(
    ("rowid", _L), ("Name", _S), ("Manager", _S), ("AI_Tool", _S), ("Purpose", _S),
    ("Duration", _L), ("Notes", _S), ("Task_Complexity", _S), ("Workflow_Impact", _I),
)

SUBMISSIONS = _struct(
    ("entry_id", _L), ("name", _S), ("manager", _SEL), ("ai_tool", _SEL), ("purpose", _SEL),
    ("duration", _L), ("result_outcome", _S), ("notes", _S), ("submitted_at", _TS),
)

EDIT_REQUESTS = _struct(
    ("req_id", _L), ("entry_id", _L), ("actor", _S), ("seq", _L), ("name", _S),
    ("manager", _SEL), ("ai_tool", _SEL), ("purpose", _SEL), ("duration", _L),
    ("result_outcome", _S), ("notes", _S), ("requested_at", _TS),
)

DELETE_REQUESTS = _struct(
    ("req_id", _L), ("entry_id", _L), ("actor", _S), ("requested_at", _TS),
)

DUPLICATE_REQUESTS = _struct(
    ("req_id", _L), ("entry_id", _L), ("new_entry_id", _L), ("actor", _S), ("requested_at", _TS),
)

# When each stored row was delivered; an entry delivered twice has two rows.
LOG_ARRIVALS = _struct(("arrival_seq", _L), ("entry_id", _L), ("arrived_at", _TS))

# Edits and deletions already carried out on stored entries.
ENTRY_CHANGES = _struct(("change_id", _L), ("entry_id", _L), ("change", _S), ("changed_at", _TS))

# The fields a user changed in a copied draft before submitting it; NULL means left as copied.
DRAFT_CHANGES = _struct(
    ("req_id", _L), ("name", _S), ("manager", _SEL), ("ai_tool", _SEL), ("purpose", _SEL),
    ("duration", _L), ("result_outcome", _S), ("notes", _S),
)

APP_SETTINGS = _struct(("var_name", _S), ("var_value", _S))

# The canonical entry table: the stored log with a parsed timestamp and decoded legacy codes.
ENTRIES = _struct(
    ("entry_id", _L), ("name", _S), ("manager", _S), ("ai_tool", _S), ("purpose", _S),
    ("duration", _L), ("result_outcome", _S), ("notes", _S), ("ts", _TS),
    ("task_complexity", _S), ("workflow_impact", _S), ("satisfaction", _I),
    ("time_without_ai", _I),
)

# The nine columns an entry has in the application: id, the seven form fields and the time.
ENTRY_COLUMNS = [
    "entry_id", "name", "manager", "ai_tool", "purpose", "duration", "result_outcome",
    "notes", "ts",
]
ENTRY9 = T.StructType([f for f in ENTRIES.fields if f.name in ENTRY_COLUMNS])

# The seven fields a user fills in and may edit.
EDITABLE_COLUMNS = ["name", "manager", "ai_tool", "purpose", "duration", "result_outcome", "notes"]

# The four columns of old rows that the application no longer fills.
LEGACY_COLUMNS = ["task_complexity", "workflow_impact", "satisfaction", "time_without_ai"]

# Long report layout shared by the dashboards.
REPORT = _struct(
    ("scope", _S), ("panel", _S), ("key1", _S), ("key2", _S), ("metric", _S),
    ("value", T.DoubleType()),
)

# Panel/key/value layout of the statistics bundle and the digest.
BUNDLE = _struct(("panel", _S), ("key", _S), ("value", T.DoubleType()))

TABLE_SCHEMAS = {
    "usage_log": USAGE_LOG,
    "legacy_entries": LEGACY_ENTRIES,
    "submissions": SUBMISSIONS,
    "edit_requests": EDIT_REQUESTS,
    "delete_requests": DELETE_REQUESTS,
    "duplicate_requests": DUPLICATE_REQUESTS,
    "app_settings": APP_SETTINGS,
    "log_arrivals": LOG_ARRIVALS,
    "entry_changes": ENTRY_CHANGES,
    "draft_changes": DRAFT_CHANGES,
}
