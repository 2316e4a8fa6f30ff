"""Column expressions shared by the operators: text rules, timestamps and legacy codes."""

from usagelens.functions.codes import decode_task_complexity, decode_workflow_impact
from usagelens.functions.text import (
    WHITE_SPACE,
    first_selection,
    fold,
    is_blank,
    same_person,
    strip_ws,
)
from usagelens.functions.timestamps import (
    digest_window_end,
    display_date,
    iso_date,
    month_start,
    ntz_literal,
    parse_ts,
    week_end,
)

__all__ = [
    "WHITE_SPACE", "decode_task_complexity", "decode_workflow_impact", "digest_window_end",
    "display_date",
    "first_selection", "fold", "is_blank", "iso_date", "month_start", "ntz_literal", "parse_ts",
    "same_person", "strip_ws", "week_end",
]
