"""The project's 61 data tests, grouped by layer."""

from __future__ import annotations

from wardbook.functions import ages, icd9, medications
from wardbook.models import marts, staging
from wardbook.quality.checks import define_checks
from wardbook.sources import schemas

_FLAG_VALUES = (0, 1)
_DIAGNOSIS_POSITIONS = tuple(staging.DIAGNOSIS_COLUMNS)
_DIAGNOSIS_KEY = ("encounter_id", "diagnosis_position", "icd9_code")

SOURCE_CHECKS = define_checks(
    staging.RAW_ENCOUNTERS,
    unique=["encounter_id"],
    not_null=["encounter_id", "patient_nbr", "readmitted"],
    accepted={"readmitted": schemas.OUTCOMES},
)

STAGING_CHECKS = [
    *define_checks(
        staging.STG_ENCOUNTERS.relation,
        unique=["encounter_id"],
        not_null=[
            "encounter_id",
            "patient_id",
            "length_of_stay_days",
            "readmitted_30d_flag",
            "readmitted_any_flag",
        ],
        accepted={
            "gender": schemas.GENDERS,
            "medication_changed_flag": _FLAG_VALUES,
            "on_diabetes_medication_flag": _FLAG_VALUES,
            "readmitted_30d_flag": _FLAG_VALUES,
            "readmitted_any_flag": _FLAG_VALUES,
        },
    ),
    *define_checks(
        staging.STG_DIAGNOSES.relation,
        not_null=_DIAGNOSIS_KEY,
        accepted={
            "diagnosis_position": _DIAGNOSIS_POSITIONS,
            "is_primary_diagnosis_flag": _FLAG_VALUES,
        },
    ),
    *define_checks(
        staging.STG_MEDICATIONS.relation,
        not_null=["encounter_id", "medication_name", "dose_status"],
        accepted={
            "dose_status": medications.DOSE_STATUSES,
            "on_medication_flag": _FLAG_VALUES,
            "dose_changed_flag": _FLAG_VALUES,
            "dose_direction": (-1, 0, 1),
        },
    ),
    *define_checks(
        staging.INT_ICD9_GROUPED.relation,
        not_null=[*_DIAGNOSIS_KEY, "diagnosis_category"],
        accepted={
            "diagnosis_position": _DIAGNOSIS_POSITIONS,
            "diagnosis_category": icd9.CATEGORY_NAMES,
            "code_type": (icd9.NUMERIC_TYPE, *icd9.LETTER_TYPES),
        },
    ),
]

MART_CHECKS = [
    *define_checks(
        marts.FCT_ENCOUNTER,
        unique=["encounter_id"],
        not_null=[
            "encounter_id",
            "patient_id",
            "primary_diagnosis_category",
            "readmitted_30d_flag",
        ],
        accepted={
            "primary_diagnosis_category": icd9.CATEGORY_NAMES,
            "age_group": ages.GROUPS,
            **dict.fromkeys(
                ["readmitted_30d_flag", "a1c_tested_flag", *marts.RISK_FLAGS],
                _FLAG_VALUES,
            ),
        },
    ),
    *define_checks(
        marts.DIM_PATIENT,
        unique=["patient_id"],
        not_null=["patient_id", "total_encounters", "patient_encounter_segment"],
        accepted={
            "patient_encounter_segment": marts.SEGMENTS,
            **{f"ever_{flag}": _FLAG_VALUES for flag in marts.RISK_FLAGS},
        },
    ),
    *define_checks(
        marts.DIM_DIAGNOSIS_CATEGORY,
        unique=["category_name", "display_order"],
        not_null=["category_name", "display_order", "total_encounters"],
        accepted={"category_name": icd9.CATEGORY_NAMES},
    ),
]

ALL_CHECKS = (*SOURCE_CHECKS, *STAGING_CHECKS, *MART_CHECKS)
