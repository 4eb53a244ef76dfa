"""The LACE index, a clinical score commonly used as a baseline for readmission models.

It sums points for length of stay, acute admission, comorbidity and emergency visits; see van Walraven et al.,
"Derivation and validation of an index to predict early death or unplanned readmission", CMAJ, 2010. The data only
supports an approximation: comorbidities come from three ICD-9 code roots, and visits span a year, not six months.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import icd9, sql
from wardbook.models.marts import OUTCOME_COLUMN
from wardbook.models.staging import DIAGNOSIS_COLUMNS
from wardbook.sources.code_lists import UNPLANNED_ADMISSIONS

# Maps each comorbidity to its weight and inclusive ICD-9 root ranges.
COMORBIDITIES = {
    "myocardial infarction": (1, ((410, 410), (412, 412))),
    "cerebrovascular disease": (1, ((430, 438),)),
    "peripheral vascular disease": (1, ((440, 441), (443, 443))),
    "diabetes": (1, ((250, 250),)),
    "heart failure": (2, ((428, 428),)),
    "chronic lung disease": (2, ((490, 496), (500, 505))),
    "mild liver disease": (2, ((571, 571),)),
    "cancer": (2, ((140, 172), (174, 195), (200, 208))),
    "dementia": (3, ((290, 290),)),
    "connective tissue disease": (3, ((710, 710), (714, 714), (725, 725))),
    "severe liver disease": (4, ((572, 572),)),
    "HIV infection": (4, ((42, 44),)),
    "metastatic cancer": (6, ((196, 199),)),
}

# Inclusive lower bounds: minimum days for each length-of-stay score, and minimum points for each risk band.
LENGTH_OF_STAY_POINTS = {7: 14, 5: 7, 4: 4, 3: 3, 2: 2, 1: 1}
RISK_BANDS = {"high": 10, "moderate": 5, "low": 0}


def lace_scores(encounters: DataFrame) -> DataFrame:
    """Compute each staged encounter's four LACE components, total (0-19) and risk band. Unknown values score 0."""
    comorbidity_weight = F.col("comorbidity_weight")
    components = {
        "length_points": F.coalesce(
            _bucket_by_thresholds("length_of_stay_days", LENGTH_OF_STAY_POINTS),
            F.lit(0),
        ),
        "acuity_points": F.when(
            F.col("admission_type_id").isin(*UNPLANNED_ADMISSIONS), 3
        ).otherwise(0),
        "comorbidity_points": F.when(comorbidity_weight >= 4, 5).otherwise(
            comorbidity_weight
        ),
        "emergency_points": F.least(
            F.greatest("num_emergency_prior_year", F.lit(0)), F.lit(4)
        ),
    }
    return (
        _with_comorbidity_weight(encounters)
        .withColumns(components)
        .withColumn("lace_score", F.expr(" + ".join(components)))
        .withColumn("risk_band", _bucket_by_thresholds("lace_score", RISK_BANDS))
        .select(
            "encounter_id",
            "patient_id",
            *components,
            "lace_score",
            "risk_band",
            OUTCOME_COLUMN,
        )
    )


def _with_comorbidity_weight(encounters: DataFrame) -> DataFrame:
    """Add the total ``comorbidity_weight``, counting each comorbidity once even if several codes match it."""
    weights, ranges = zip(*COMORBIDITIES.values())
    bitmask = F.expr(icd9.group_bitmask(DIAGNOSIS_COLUMNS.values(), ranges))
    weighted_sum = " + ".join(
        f"{weight} * getbit(present, {bit})" for bit, weight in enumerate(weights)
    )
    return encounters.withColumn("present", bitmask).withColumn(
        "comorbidity_weight", F.expr(weighted_sum)
    )


def _bucket_by_thresholds(
    column: str, thresholds: Mapping[sql.Constant, int]
) -> Column:
    return F.expr(
        sql.case_when(
            {
                bucket: f"{column} >= {lower_bound}"
                for bucket, lower_bound in thresholds.items()
            }
        )
    )
