"""Decoding of the two legacy rating fields, which old rows hold as codes or labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagelens.functions.text import strip_ws

# Labels of the task-complexity codes 1-3.
TASK_COMPLEXITY_LABELS = {1: "Easy", 2: "Medium", 3: "Hard"}

# Labels of the workflow-impact codes 1-5.
WORKFLOW_IMPACT_LABELS = {
    1: "Little to none",
    2: "Minor improvement",
    3: "Moderate improvement",
    4: "Considerable improvement",
    5: "Significant improvement",
}

# Text that reads as a whole number: digits with an optional all-zero fraction.
_WHOLE_NUMBER = r"^\+?0*(\d{1,9})(?:\.0*)?\z"


def _code_map(labels: dict[int, str]) -> Column:
    return F.create_map(*[e for k, v in labels.items() for e in (F.lit(k), F.lit(v))])


def decode(c: Column | str, labels: dict[int, str]) -> Column:
    """Replace text that reads as a known code by its label; other values pass through.

    White space around the number and a zero fraction are allowed, so ``' 3'`` and
    ``'2.0'`` decode.
    """
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(strip_ws(c), _WHOLE_NUMBER, 1)
    code = F.when(digits != "", digits.cast("int"))
    return F.coalesce(F.try_element_at(_code_map(labels), code), c)


def decode_task_complexity(c: Column | str) -> Column:
    return decode(c, TASK_COMPLEXITY_LABELS)


def decode_workflow_impact(c: Column | str) -> Column:
    return decode(c, WORKFLOW_IMPACT_LABELS)
