"""The staging layer: cleaned encounters, unpivoted diagnoses and medications, and the age and ICD-9 groupings.

Every model preserves duplicate rows and ids, and compares strings exactly. Data quality issues are reported by the data
tests, not hidden here. None of the models shuffles, and each scans its source once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardbook.functions import ages, icd9, medications, sql
from wardbook.models.views import View
from wardbook.sources.schemas import LATER, WITHIN_30_DAYS
from wardbook.storage.warehouse import Relation

RAW_ENCOUNTERS = Relation(
    "raw", "diabetic_data", "Inpatient stays as loaded, with repeated and null ids."
)

# Staged encounter columns, in order, mapped to their SQL expressions over the raw columns.
ENCOUNTER_COLUMNS = {
    "encounter_id": "encounter_id",
    "patient_id": "patient_nbr",
    "race": sql.null_if("race", "None"),
    "gender": "gender",
    "age_bracket": "age",
    "weight_bracket": sql.null_if("weight", "None"),
    "admission_type_id": "admission_type_id",
    "discharge_disposition_id": "discharge_disposition_id",
    "admission_source_id": "admission_source_id",
    "length_of_stay_days": "time_in_hospital",
    "payer_code": sql.null_if("payer_code", "None"),
    "medical_specialty": sql.null_if("medical_specialty", "None"),
    "num_lab_procedures": "num_lab_procedures",
    "num_procedures": "num_procedures",
    "num_medications": "num_medications",
    "num_outpatient_prior_year": "number_outpatient",
    "num_emergency_prior_year": "number_emergency",
    "num_inpatient_prior_year": "number_inpatient",
    "num_diagnoses": "number_diagnoses",
    "diagnosis_1_icd9": "diag_1",
    "diagnosis_2_icd9": "diag_2",
    "diagnosis_3_icd9": "diag_3",
    "max_glucose_serum": sql.null_if("max_glu_serum", "None"),
    "a1c_result": sql.null_if("a1cresult", "None"),
    "medication_changed_flag": sql.flag("med_change = 'Ch'"),
    "on_diabetes_medication_flag": sql.flag("diabetesmed = 'Yes'"),
    "readmitted_30d_flag": sql.flag(sql.is_in("readmitted", [WITHIN_30_DAYS])),
    "readmitted_any_flag": sql.flag(sql.is_in("readmitted", [WITHIN_30_DAYS, LATER])),
    "readmitted_raw": "readmitted",
}
_ENCOUNTER_SELECT = [f"{expr} AS {name}" for name, expr in ENCOUNTER_COLUMNS.items()]

# The 30-day readmission flag as an expression over a raw row, for jobs that also need raw columns.
RAW_OUTCOME = ENCOUNTER_COLUMNS["readmitted_30d_flag"]

DIAGNOSIS_COLUMNS = {
    1: "diagnosis_1_icd9",
    2: "diagnosis_2_icd9",
    3: "diagnosis_3_icd9",
}
UNPIVOT_DIAGNOSES_EXPR = sql.stack(DIAGNOSIS_COLUMNS, "diagnosis_position", "icd9_code")

STG_ENCOUNTERS = View(
    Relation(
        "staging",
        "stg_encounters",
        "One cleaned row per raw row that has an encounter id.",
    ),
    source=RAW_ENCOUNTERS,
    query=f"SELECT {', '.join(_ENCOUNTER_SELECT)} FROM $source WHERE encounter_id IS NOT NULL",
)

STG_DIAGNOSES = View(
    Relation(
        "staging",
        "stg_diagnoses",
        "One row per encounter row and filled diagnosis position.",
    ),
    source=STG_ENCOUNTERS.relation,
    query=f"""
        SELECT *, {sql.flag("diagnosis_position = 1")} AS is_primary_diagnosis_flag
        FROM (SELECT encounter_id, {UNPIVOT_DIAGNOSES_EXPR} FROM $source)
        WHERE icd9_code IS NOT NULL
    """,
)

STG_MEDICATIONS = View(
    Relation(
        "staging",
        "stg_medications",
        "One row per raw row and drug, also where the id or the status is null.",
    ),
    source=RAW_ENCOUNTERS,
    query=f"""
        SELECT
            encounter_id,
            medication_name,
            dose_status,
            {sql.flag(medications.is_taken("dose_status"))} AS on_medication_flag,
            {sql.flag(medications.is_changed("dose_status"))} AS dose_changed_flag,
            {medications.dose_direction("dose_status")} AS dose_direction
        FROM $source
        UNPIVOT INCLUDE NULLS (dose_status FOR medication_name IN ({", ".join(medications.NAMED_DRUG_COLUMNS)}))
    """,
)

INT_AGE_NUMERIC = View(
    Relation(
        "staging",
        "int_age_numeric",
        "One row per encounter row, with its age as a number and as a group.",
    ),
    source=STG_ENCOUNTERS.relation,
    query=f"""
        SELECT
            encounter_id,
            age_bracket,
            {ages.midpoint("age_bracket")} AS age_midpoint,
            {ages.group("age_bracket")} AS age_group
        FROM $source
    """,
)

INT_ICD9_GROUPED = View(
    Relation(
        "staging",
        "int_icd9_grouped",
        "One row per diagnosis, with the type, root and category of its code.",
    ),
    source=STG_DIAGNOSES.relation,
    query=f"""
        SELECT *, {icd9.category("icd9_integer")} AS diagnosis_category
        FROM (
            SELECT *, {icd9.code_type("icd9_code")} AS code_type, {icd9.root("icd9_code")} AS icd9_integer
            FROM $source
        )
    """,
)

# All views, in dependency order.
VIEWS = (
    STG_ENCOUNTERS,
    STG_DIAGNOSES,
    STG_MEDICATIONS,
    INT_AGE_NUMERIC,
    INT_ICD9_GROUPED,
)


def stg_encounters(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``STG_ENCOUNTERS`` to raw rows or feed messages, passing through the columns in ``keep``."""
    return raw.filter("encounter_id IS NOT NULL").selectExpr(*_ENCOUNTER_SELECT, *keep)
