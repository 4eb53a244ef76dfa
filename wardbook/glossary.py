"""Column descriptions, used as column comments in the catalog. A column name has the same meaning in every table."""

from __future__ import annotations

from wardbook.functions.medications import DRUG_COLUMNS, DRUG_NAMES

_STAY_DESCRIPTIONS = {
    "encounter_id": "The hospital stay. A larger id is a later stay.",
    "patient_id": "The patient, who keeps this id from stay to stay.",
    "race": "The recorded race.",
    "gender": "Female, Male or Unknown/Invalid.",
    "age_bracket": "The age as a ten-year bracket, such as [60-70).",
    "age_midpoint": "The middle of the age bracket in years; null for an unknown bracket.",
    "age_group": "Young (below 30), Middle (30-59), Senior (60-79), Elderly (from 80) or Unknown.",
    "weight_bracket": "The weight as a bracket; mostly missing.",
    "admission_type_id": "How urgent the admission was; see raw.ids_admission_type.",
    "discharge_disposition_id": "Where the patient went afterwards; see raw.ids_discharge_disposition.",
    "admission_source_id": "Where the patient came from; see raw.ids_admission_source.",
    "length_of_stay_days": "Days from admission to discharge.",
    "payer_code": "Who pays for the stay.",
    "medical_specialty": "The specialty of the admitting physician.",
    "num_lab_procedures": "Lab tests during the stay.",
    "num_procedures": "Other procedures during the stay.",
    "num_medications": "Distinct medicines given during the stay.",
    "num_outpatient_prior_year": "Outpatient visits in the year before the stay.",
    "num_emergency_prior_year": "Emergency visits in the year before the stay.",
    "num_inpatient_prior_year": "Inpatient stays in the year before the stay.",
    "total_prior_year_encounters": "Visits of all three kinds in the year before; null when one count is.",
    "num_diagnoses": "All diagnoses recorded for the stay.",
    "diagnosis_1_icd9": "The primary diagnosis as an ICD-9 code.",
    "diagnosis_2_icd9": "The second diagnosis as an ICD-9 code.",
    "diagnosis_3_icd9": "The third diagnosis as an ICD-9 code.",
    "primary_diagnosis_category": "The clinical category of the primary diagnosis; Other without one.",
    "max_glucose_serum": "The highest serum glucose result, if it was tested.",
    "a1c_result": "The A1C result, if it was tested.",
    "a1c_tested_flag": "1 when A1C was tested during the stay, else 0.",
    "medication_changed_flag": "1 when the diabetes medication was changed, else 0.",
    "on_diabetes_medication_flag": "1 when any diabetes medication was prescribed, else 0.",
    "high_utilizer_flag": "1 with more than two visits in the year before, else 0.",
    "long_stay_flag": "1 for a stay of more than seven days, else 0.",
    "complex_case_flag": "1 with eight or more diagnoses, else 0.",
    "readmitted_30d_flag": "1 when the patient was back within 30 days, else 0.",
    "readmitted_any_flag": "1 when the patient was back at any time, else 0.",
    "readmitted_raw": "The outcome as reported: <30, >30 or NO.",
    "med_change": "Ch when the diabetes medication was changed, else No.",
    "diabetesmed": "Yes when any diabetes medication was prescribed, else No.",
    **{
        column: f"The dose of {drug}: No, Steady, Up or Down."
        for column, drug in zip(DRUG_COLUMNS, DRUG_NAMES)
    },
}

_DIAGNOSIS_AND_DRUG_DESCRIPTIONS = {
    "diagnosis_position": "1 for the primary diagnosis, 2 and 3 for the next ones.",
    "icd9_code": "The diagnosis as an ICD-9 code, as it was recorded.",
    "is_primary_diagnosis_flag": "1 for the primary diagnosis, else 0.",
    "code_type": "V for a supplementary code, E for an external cause, else N.",
    "icd9_integer": "The number before the first dot of a numeric code.",
    "diagnosis_category": "The clinical category of the code, one of nine.",
    "medication_name": "The drug or drug combination.",
    "dose_status": "No when the drug was not taken, else Steady, Up or Down.",
    "on_medication_flag": "0 when the status is No, else 1.",
    "dose_changed_flag": "1 when the dose went up or down, else 0.",
    "dose_direction": "1 for a raised dose, -1 for a lowered one, else 0.",
}

_DIMENSION_DESCRIPTIONS = {
    "total_encounters": "The number of stays.",
    "total_readmissions_30d": "Stays that were followed by a readmission within 30 days.",
    "total_readmissions_any": "Stays that were followed by a readmission at any time.",
    "readmission_rate_30d_pct": "The percentage of stays followed by a readmission within 30 days.",
    "readmission_rate_any_pct": "The percentage of stays followed by a readmission at any time.",
    "avg_length_of_stay_days": "The mean length of a stay in days.",
    "avg_num_medications": "The mean number of medicines in a stay.",
    "avg_num_lab_procedures": "The mean number of lab tests in a stay.",
    "max_inpatient_prior_year": "The most inpatient stays in the year before any stay.",
    "a1c_testing_rate_pct": "The percentage of stays with an A1C test.",
    "med_change_rate_pct": "The percentage of stays in which the diabetes medication was changed.",
    "ever_high_utilizer_flag": "1 when any stay followed more than two visits in a year, else 0.",
    "ever_long_stay_flag": "1 when any stay lasted more than seven days, else 0.",
    "ever_complex_case_flag": "1 when any stay had eight or more diagnoses, else 0.",
    "patient_encounter_segment": "The patient's volume: one stay, 2 to 5, 6 to 10, or more.",
    "category_name": "The clinical category of a diagnosis.",
    "icd9_range": "The ICD-9 codes that the category covers.",
    "clinical_description": "The conditions that the category covers.",
    "display_order": "The place of the category in reports, from 1.",
}

# Maps each column alias to the canonical column whose description it shares.
_COLUMN_ALIASES = {
    "patient_nbr": "patient_id",
    "age": "age_bracket",
    "weight": "weight_bracket",
    "time_in_hospital": "length_of_stay_days",
    "number_outpatient": "num_outpatient_prior_year",
    "number_emergency": "num_emergency_prior_year",
    "number_inpatient": "num_inpatient_prior_year",
    "number_diagnoses": "num_diagnoses",
    "diag_1": "diagnosis_1_icd9",
    "diag_2": "diagnosis_2_icd9",
    "diag_3": "diagnosis_3_icd9",
    "primary_diagnosis_icd9": "diagnosis_1_icd9",
    "max_glu_serum": "max_glucose_serum",
    "a1cresult": "a1c_result",
    "readmitted": "readmitted_raw",
}

_LINEAGE_DESCRIPTIONS = {
    "file_name": "The extract that the line came from.",
    "line_no": "The place of the line in its file, from 1.",
}

COLUMN_DESCRIPTIONS = (
    _STAY_DESCRIPTIONS
    | _DIAGNOSIS_AND_DRUG_DESCRIPTIONS
    | _DIMENSION_DESCRIPTIONS
    | _LINEAGE_DESCRIPTIONS
    | {
        alias: _STAY_DESCRIPTIONS[canonical]
        for alias, canonical in _COLUMN_ALIASES.items()
    }
)
