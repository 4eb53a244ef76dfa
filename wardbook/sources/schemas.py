"""Explicit input schemas, so jobs never need an extra pass over the data for schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardbook.functions import sql
from wardbook.functions.medications import DRUG_COLUMNS

# The 50 columns of an encounter record, in file order.
ENCOUNTER_SCHEMA = {
    "encounter_id": "bigint",
    "patient_nbr": "bigint",
    "race": "string",
    "gender": "string",
    "age": "string",
    "weight": "string",
    "admission_type_id": "int",
    "discharge_disposition_id": "int",
    "admission_source_id": "int",
    "time_in_hospital": "int",
    "payer_code": "string",
    "medical_specialty": "string",
    "num_lab_procedures": "int",
    "num_procedures": "int",
    "num_medications": "int",
    "number_outpatient": "int",
    "number_emergency": "int",
    "number_inpatient": "int",
    "diag_1": "string",
    "diag_2": "string",
    "diag_3": "string",
    "number_diagnoses": "int",
    "max_glu_serum": "string",
    "a1cresult": "string",
    **dict.fromkeys(DRUG_COLUMNS, "string"),
    "med_change": "string",
    "diabetesmed": "string",
    "readmitted": "string",
}

# Envelope columns that a feed message carries in addition to the encounter record.
ENVELOPE_SCHEMA = {
    "message_id": "bigint",
    "sent_at": "timestamp_ntz",
    "change_type": "string",
    "hospital_id": "bigint",
    "admitted_at": "timestamp_ntz",
    "discharged_at": "timestamp_ntz",
}

# Schemas of the Parquet tables in a data directory.
TABLE_SCHEMAS = {
    "diabetic_data": ENCOUNTER_SCHEMA,
    "encounter_csv": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "ids_mapping": {"line_no": "bigint", "line_text": "string"},
    "encounter_feed": ENVELOPE_SCHEMA | ENCOUNTER_SCHEMA,
    "hospitals": {
        "hospital_id": "bigint",
        "hospital_name": "string",
        "peer_group": "string",
    },
    "stay_payments": {
        "payment_id": "bigint",
        "encounter_id": "bigint",
        "paid_at": "timestamp_ntz",
        "payment_type": "string",
        "amount_cents": "bigint",
    },
}

# Header names that differ from their column name by more than case and hyphens.
HEADER_ALIASES = {"change": "med_change"}

# Values of ``readmitted``: readmitted within 30 days, readmitted after 30 days, not readmitted.
OUTCOMES = WITHIN_30_DAYS, LATER, NEVER = ("<30", ">30", "NO")
GENDERS = ("Male", "Female", "Unknown/Invalid")


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def normalize_header(header: str) -> str:
    """The column that a header name such as ``A1Cresult`` or ``glyburide-metformin`` stands for."""
    name = header.strip().lower().replace("-", "_")
    return HEADER_ALIASES.get(name, name)


def conform_to_schema(encounters_df: DataFrame) -> DataFrame:
    """Rename, reorder and cast the columns of externally produced encounters to match the encounter schema.

    Nullable integer columns that another tool stored as floating point are rounded back to integers. A missing
    column raises ``ValueError`` immediately. Under Spark's default ANSI mode, an invalid cast also fails.
    """
    source_columns = {
        normalize_header(name): (sql.identifier(name), dtype)
        for name, dtype in encounters_df.dtypes
    }
    missing_columns = [name for name in ENCOUNTER_SCHEMA if name not in source_columns]
    if missing_columns:
        raise ValueError(
            f"the encounters lack the columns {', '.join(missing_columns)}"
        )

    def build_cast_expr(name: str) -> str:
        expr, dtype = source_columns[name]
        if dtype in ("float", "double"):
            expr = (
                f"nanvl({expr}, NULL)"
                if ENCOUNTER_SCHEMA[name] == "string"
                else f"rint(nanvl({expr}, NULL))"
            )
        return f"CAST({expr} AS {ENCOUNTER_SCHEMA[name]}) AS {name}"

    return encounters_df.selectExpr(*map(build_cast_expr, ENCOUNTER_SCHEMA))
