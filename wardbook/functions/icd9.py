"""Derive the type, numeric root and clinical category of ICD-9 diagnosis codes.

The nine categories follow Strack et al., "Impact of HbA1c Measurement on Hospital Readmission
Rates", BioMed Research International, 2014.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import sql

RootRanges = tuple[tuple[int, int], ...]


class Category(NamedTuple):
    name: str
    roots: RootRanges
    range_label: str
    description: str


# Clinical categories in display order: name, inclusive code root ranges, and the label and description for reports.
CATEGORIES = (
    Category(
        "Circulatory",
        ((390, 459), (785, 785)),
        "390-459, 785",
        "Diseases of the circulatory system: heart disease, hypertension, vascular disorders",
    ),
    Category(
        "Respiratory",
        ((460, 519), (786, 786)),
        "460-519, 786",
        "Diseases of the respiratory system: pneumonia, COPD, asthma, respiratory failure",
    ),
    Category(
        "Digestive",
        ((520, 579), (787, 787)),
        "520-579, 787",
        "Diseases of the digestive system: gastritis, ulcers, liver disease, GI bleeding",
    ),
    Category(
        "Diabetes",
        ((250, 250),),
        "250.xx",
        "Diabetes mellitus and its complications (all subcategories)",
    ),
    Category(
        "Injury",
        ((800, 999),),
        "800-999",
        "Injuries and poisonings: fractures, wounds, complications of medical care",
    ),
    Category(
        "Musculoskeletal",
        ((710, 739),),
        "710-739",
        "Diseases of the musculoskeletal system: arthritis, back disorders, joint disease",
    ),
    Category(
        "Genitourinary",
        ((580, 629), (788, 788)),
        "580-629, 788",
        "Diseases of the genitourinary system: kidney disease, UTI, urinary tract disorders",
    ),
    Category(
        "Neoplasms",
        ((140, 239),),
        "140-239",
        "Neoplasms (cancers): malignant, benign, and uncertain-behavior tumors",
    ),
    Category(
        "Other",
        (),
        "V-codes, E-codes, unclassified",
        "Supplementary classifications, external causes, and unclassified diagnoses",
    ),
)
CATEGORY_NAMES = tuple(category.name for category in CATEGORIES)
OTHER = CATEGORY_NAMES[-1]

# Prefixes of supplementary and external-cause codes; every other code has the numeric type.
LETTER_TYPES = ("V", "E")
NUMERIC_TYPE = "N"

_ROOT_PATTERN = r"^ *([0-9]{1,9}) *(?:\.|\z)"


def code_type(code: str) -> str:
    """Return SQL for the code type: ``V`` or ``E`` if the code has that prefix (case-sensitive), otherwise ``N``."""
    return sql.case_when(
        {letter: f"startswith({code}, '{letter}')" for letter in LETTER_TYPES},
        NUMERIC_TYPE,
    )


def root(code: str) -> str:
    """Return SQL that extracts the number before the first dot; null for V codes, E codes and malformed codes."""
    return f"CAST(nullif(regexp_extract({code}, {sql.literal(_ROOT_PATTERN)}, 1), '') AS INT)"


def is_malformed(code: str) -> str:
    """Return a SQL predicate for codes with neither a V or E prefix nor a numeric root; null for a null code."""
    return f"({code_type(code)} = '{NUMERIC_TYPE}' AND NOT {code} RLIKE {sql.literal(_ROOT_PATTERN)})"


def category(code_root: str) -> str:
    """Return SQL that maps a code root to its category; ``Other`` for null or unmatched roots."""
    conditions = {
        entry.name: sql.in_ranges(code_root, entry.roots)
        for entry in CATEGORIES
        if entry.roots
    }
    return sql.case_when(conditions, OTHER)


def group_bitmask(
    codes: Iterable[str], groups: Iterable[RootRanges], rest: int | None = None
) -> str:
    """Return SQL for a bitmask of the ``groups`` that non-null codes match; other codes set bit ``rest``, if given."""
    conditions = {
        1 << bit: sql.in_ranges("root", roots)
        for bit, roots in enumerate(groups)
        if roots
    }
    group_bit = sql.case_when(conditions, 0 if rest is None else 1 << rest)
    code_roots = (
        f"transform(array_compact(array({', '.join(codes)})), code -> {root('code')})"
    )
    return f"aggregate({code_roots}, 0L, (bits, root) -> bits | {group_bit})"


def category_bitmask(codes: Iterable[str]) -> str:
    """Return SQL for a bitmask of the non-null codes' categories, indexed by position in ``CATEGORIES``."""
    return group_bitmask(
        codes, (entry.roots for entry in CATEGORIES), rest=CATEGORY_NAMES.index(OTHER)
    )


def display_order(category_name: str) -> str:
    """Return SQL for a category's 1-based position in reports."""
    return sql.translate(
        category_name,
        {name: position for position, name in enumerate(CATEGORY_NAMES, 1)},
    )


def with_categories(df: DataFrame, code_columns: Mapping[str, str]) -> DataFrame:
    """Add a category column for each ``{new column: code column}`` entry; a null code has a null category."""
    roots_df = df.withColumns(
        {name: F.expr(root(code)) for name, code in code_columns.items()}
    )
    return roots_df.withColumns(
        {
            name: F.expr(f"IF({code} IS NULL, NULL, {category(name)})")
            for name, code in code_columns.items()
        }
    )
