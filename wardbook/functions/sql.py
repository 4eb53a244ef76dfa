"""Helpers for building Spark SQL expressions. Arguments named ``expr`` or ``condition`` are SQL strings.

Row-level rules are strings rather than ``Column`` objects because a catalog view can only be defined in SQL. This lets
catalog views and DataFrame jobs share one definition of each rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Constant = str | int | None


def literal(constant: Constant) -> str:
    """Render a Python constant as a SQL literal."""
    if constant is None:
        return "NULL"
    if isinstance(constant, str):
        return "'" + constant.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(constant)


def identifier(name: str) -> str:
    """Quote an identifier so that it can contain hyphens, dots or reserved words."""
    return "`" + name.replace("`", "``") + "`"


def array(constants: Iterable[Constant]) -> str:
    """Render Python constants as a SQL array."""
    return f"array({', '.join(map(literal, constants))})"


def is_in(expr: str, values: Iterable[Constant]) -> str:
    """Build a predicate that tests whether ``expr`` exactly equals one of ``values``. Null input yields null."""
    return f"{expr} IN ({', '.join(map(literal, values))})"


def is_in_null_safe(expr: str, values: Iterable[Constant]) -> str:
    """Like :func:`is_in`, but null input yields false."""
    return "(" + " OR ".join(f"{expr} <=> {literal(value)}" for value in values) + ")"


def flag(condition: str) -> str:
    """Convert a condition to 1 if it is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def null_if(expr: str, sentinel: str) -> str:
    """Replace ``expr`` with null when it exactly equals the string ``sentinel``."""
    return f"IF({expr} = {literal(sentinel)}, NULL, {expr})"


def case_when(conditions: Mapping[Constant, str], default: Constant = None) -> str:
    """Build a CASE expression that returns the label of the first true condition, or ``default``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def translate(
    expr: str, mapping: Mapping[Constant, Constant], default: Constant = None
) -> str:
    """Look up ``expr`` in a small static mapping. Null and unmapped values yield ``default``."""
    lookup = f"try_element_at(map_from_arrays({array(mapping.keys())}, {array(mapping.values())}), {expr})"
    return lookup if default is None else f"coalesce({lookup}, {literal(default)})"


def in_ranges(expr: str, ranges: Iterable[tuple[int, int]]) -> str:
    """Build a predicate that tests whether ``expr`` falls in any of the inclusive ranges."""
    clauses = (
        f"{expr} = {low}" if low == high else f"({expr} >= {low} AND {expr} <= {high})"
        for low, high in ranges
    )
    return " OR ".join(clauses)


def stack(exprs: Mapping[Constant, str], label_col: str, name: str) -> str:
    """Build a select expression that unpivots in a single scan: one row per entry of ``exprs``, including nulls."""
    stack_args = ", ".join(f"{literal(label)}, {expr}" for label, expr in exprs.items())
    return f"stack({len(exprs)}, {stack_args}) AS ({label_col}, {name})"


def bit_set(conditions: Iterable[str]) -> str:
    """Pack up to 63 non-null conditions into a BIGINT bitmask. Bit *i* is set when condition *i* is true."""
    bits = (
        f"shiftleft(CAST({condition} AS BIGINT), {bit})"
        for bit, condition in enumerate(conditions)
    )
    return f"({' | '.join(bits) or '0L'})"


def has_bit(bitmask: str, position: int | str) -> str:
    """Build a predicate that tests whether the bit at ``position`` is set in a :func:`bit_set` bitmask."""
    return f"(getbit({bitmask}, {position}) = 1)"


def join_bit_names(bitmask: str, names: Iterable[str], separator: str) -> str:
    """Concatenate the names of the set bits in code point order. ``names`` is ordered by bit position."""
    sorted_pairs = sorted((name, bit) for bit, name in enumerate(names))
    parts = ", ".join(
        f"IF({has_bit(bitmask, bit)}, {literal(name)}, NULL)"
        for name, bit in sorted_pairs
    )
    return f"concat_ws({literal(separator)}, {parts})"
