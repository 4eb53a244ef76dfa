"""Map ten-year age brackets such as ``[60-70)`` to midpoints and broad age groups."""

from __future__ import annotations

from wardbook.functions import sql

MIDPOINTS = {f"[{start}-{start + 10})": start + 5 for start in range(0, 100, 10)}

# Inclusive age range of each group, in years.
GROUP_AGES = {
    "Young": (0, 29),
    "Middle": (30, 59),
    "Senior": (60, 79),
    "Elderly": (80, 99),
}
UNKNOWN = "Unknown"
GROUPS = (*GROUP_AGES, UNKNOWN)


def midpoint(bracket: str) -> str:
    """Return SQL for the bracket's midpoint in years; null unless the value exactly matches a known bracket."""
    return sql.translate(bracket, MIDPOINTS)


def group(bracket: str) -> str:
    """Return SQL for the bracket's age group; ``Unknown`` for null or unrecognized values."""
    group_by_bracket = {
        bracket_label: group_name
        for bracket_label, age in MIDPOINTS.items()
        for group_name, (min_age, max_age) in GROUP_AGES.items()
        if min_age <= age <= max_age
    }
    return sql.translate(bracket, group_by_bracket, UNKNOWN)
