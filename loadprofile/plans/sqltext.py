"""Text fragments for the expected-result SQL kept beside the reports."""

from loadprofile.schemas import SLOTS


def slot_list(slots=SLOTS) -> str:
    return ", ".join(slots)


def present_count(slots=SLOTS, prefix: str = "") -> str:
    return " + ".join(f"CAST({prefix}{s} IS NOT NULL AS INTEGER)" for s in slots)


def row_sum(slots=SLOTS, prefix: str = "") -> str:
    """Sum of the non-NULL slots of a row, NULL when all are NULL."""
    total = " + ".join(f"CAST(coalesce({prefix}{s}, 0) AS DECIMAL(18,9))" for s in slots)
    return f"(CASE WHEN {present_count(slots, prefix)} > 0 THEN CAST({total} AS DOUBLE) END)"


def total(expr: str) -> str:
    """Sum of an expression's non-NULL values in whole micro-kWh, as kWh."""
    return f"(sum(CAST(round(({expr}) * 1000000) AS BIGINT)) / 1e6)"


def mean(expr: str) -> str:
    return f"({total(expr)} / count({expr}))"


def slot_array(slots=SLOTS, prefix: str = "") -> str:
    return "[" + ", ".join(prefix + s for s in slots) + "]"
