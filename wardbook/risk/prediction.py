"""Predict readmission from features available at discharge, using a Spark ML pipeline.

The pipeline includes preprocessing, so a saved model can score fact rows directly, in batch or streaming jobs.
It uses the features in :mod:`wardbook.risk.bands` and handles nulls and unseen values.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.models.marts import OUTCOME_COLUMN
from wardbook.models.stays import deduplicate_stays
from wardbook.risk import bands
from wardbook.risk.validation import split_patients
from wardbook.storage.scratch import stash

# L2 penalty relative to the total loss. Shrinks rare bands toward the overall rate, with less effect as data grows.
_L2_PENALTY = 10
# Large enough to avoid hash collisions among the few dozen bands.
_NUM_HASH_FEATURES = 4_096


def create_band_hasher() -> FeatureHasher:
    """Create a hasher that one-hot encodes the band columns as ``features`` without a pass over the data."""
    columns = list(bands.BAND_COLUMNS)
    return FeatureHasher(
        inputCols=columns,
        categoricalCols=columns,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )


def train(stays: DataFrame, label_column: str = OUTCOME_COLUMN) -> PipelineModel:
    """Fit a ridge logistic regression to predict the 0/1 ``label_column``, scanning the fact rows once."""
    examples = bands.build_training_examples(stays, label_column)
    total_weight = examples.agg(F.sum("weight")).first()[0]
    band_transformer = SQLTransformer(
        statement=f"SELECT *, {', '.join(bands.BAND_SELECT)} FROM __THIS__"
    )
    hasher = create_band_hasher()
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_L2_PENALTY / total_weight,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    return PipelineModel(
        [band_transformer, hasher, regression.fit(hasher.transform(examples))]
    )


def load(path: str) -> PipelineModel:
    """Load the model saved at ``path``."""
    return PipelineModel.load(path)


def score(model: PipelineModel, stays: DataFrame) -> DataFrame:
    """Add the predicted probability to fact rows as ``risk``."""
    return model.transform(stays).select(
        *stays.columns, vector_to_array("probability")[1].alias("risk")
    )


def predict_stay_risks(raw: DataFrame, model_path: str) -> DataFrame:
    """Train on the deduplicated stays of 80% of patients, save the model, and score the held-out stays."""
    scored = _train_and_score_held_out(
        deduplicate_stays(raw), OUTCOME_COLUMN, model_path
    )
    return scored.select("encounter_id", "patient_id", OUTCOME_COLUMN, "risk")


def predict_patient_risks(raw: DataFrame, model_path: str) -> DataFrame:
    """Like :func:`predict_stay_risks`, but predict from a patient's first stay whether they are ever readmitted."""
    first_stays = (
        deduplicate_stays(raw)
        .groupBy("patient_id")
        .agg(
            F.min_by(
                F.struct("encounter_id", *bands.FEATURE_COLUMNS), "encounter_id"
            ).alias("stay"),
            F.max(OUTCOME_COLUMN).alias("ever_readmitted_flag"),
        )
        .select("patient_id", "ever_readmitted_flag", "stay.*")
    )
    scored = _train_and_score_held_out(first_stays, "ever_readmitted_flag", model_path)
    return scored.selectExpr(
        "patient_id",
        "encounter_id AS first_encounter_id",
        "ever_readmitted_flag",
        "risk",
    )


def _train_and_score_held_out(
    df: DataFrame, label_column: str, model_path: str
) -> DataFrame:
    train_df, held_out_df = split_patients(
        stash(
            df.select(
                "patient_id", "encounter_id", label_column, *bands.FEATURE_COLUMNS
            )
        )
    )
    train(train_df, label_column).save(model_path)
    return score(load(model_path), held_out_df)
