"""Detect license notices in documents with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over word unigrams and bigrams labels each paragraph with a license family or as
unknown. Families are trained on augmented templates, and the unknown class on hard negatives and background paragraphs
from the corpus. Probabilities are calibrated on held-out examples. A prediction is accepted only if the paragraph also
contains most of the n-grams of one of that family's templates. Notices wrapped across lines are merged, and when a
paragraph contains several notices, each is classified without the n-grams of the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import sql
from wardbook.llm.corpus import bounded_sample, split_words, select_clean_text
from wardbook.llm.license_templates import (
    TEMPLATES,
    UNKNOWN,
    generate_training_paragraphs,
)
from wardbook.operators.joins import lookup_join
from wardbook.operators.reshape import create_local_table, with_column_evaluated_once
from wardbook.storage.scratch import short_lived_stashes, stash

BACKGROUND_PARAGRAPHS = 2_000
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.75

# Words too common to be useful as features.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "be",
    "by",
    "for",
    "in",
    "is",
    "it",
    "of",
    "or",
    "the",
    "this",
    "to",
    "with",
)

_HELD_OUT_STEP = 5
_TEXT = ("doc_id", "content")

# In an SPDX expression such as "Apache-2.0 OR MIT", the tag applies to every identifier.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERAND = rf"(?i)((?:{_SPDX_TAG}|\G(?!^))[\s(]*[\w.+-]+(?:\s+WITH\s+[\w.+-]+)?[\s)]+)(?:OR|AND)\b"


class LicenseModel(NamedTuple):
    """Calibrated n-gram weights (one per entry in ``families``) and each family's templates as n-gram sets.

    The model size depends only on the templates.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Train the classifier, sampling up to ``background_paragraphs`` negatives from ``docs``, which may be empty."""
    spark = docs.sparkSession
    families = [UNKNOWN, *templates]
    labeled_phrases = [
        (family, phrase) for family, phrases in templates.items() for phrase in phrases
    ]
    template_rows = _with_ngrams(
        create_local_table(spark, labeled_phrases, "family string, paragraph string")
    ).collect()
    synthetic = _with_ngrams(
        create_local_table(
            spark,
            generate_training_paragraphs(templates),
            "family string, paragraph string",
        )
    )
    vocabulary = sorted(
        {ngram for row in [*template_rows, *synthetic.collect()] for ngram in row.grams}
    )

    sampled_ids = F.broadcast(
        bounded_sample(docs.select("doc_id"), background_paragraphs)
    )
    paragraphs = F.split("text", "\n")
    sampled_paragraph = F.get(
        paragraphs, F.pmod(F.hash("doc_id"), F.size(paragraphs))
    ).alias("paragraph")
    sampled = (
        select_clean_text(docs)
        .join(sampled_ids, "doc_id", "left_semi")
        .select(F.lit(UNKNOWN).alias("family"), sampled_paragraph)
    )
    all_templates = F.expr(
        f"array({', '.join(sql.array(row.grams) for row in template_rows)})"
    )
    background_candidates = _with_ngrams(
        sampled.distinct().orderBy("paragraph").limit(background_paragraphs)
    )
    background = background_candidates.filter(
        _template_share(all_templates) < MIN_TEMPLATE_SHARE
    )

    with short_lived_stashes(spark):
        examples = stash(
            synthetic.union(background)
            .repartition(1)
            .sortWithinPartitions("family", "paragraph")
        )
        intercepts, weights = _fit(examples, families, vocabulary)
    templates_by_family = {
        family: [row.grams for row in template_rows if row.family == family]
        for family in templates
    }
    return LicenseModel(
        families,
        intercepts.tolist(),
        dict(zip(vocabulary, weights.tolist())),
        templates_by_family,
    )


def find_license_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_template_share: float = MIN_TEMPLATE_SHARE,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Return confirmed notices as ``doc_id``, ``paragraph_number``, ``family``, ``probability``, ``template_share``.

    Text is split on the ``paragraph_break`` regex and paragraphs are numbered from 0. Each paragraph yields one row
    per detected family. A notice that spans paragraphs is reported under the number of the first.
    Null and empty texts have no notices, and notices from duplicate rows are deduplicated.
    """
    weights = create_local_table(
        docs.sparkSession, model.weights.items(), "gram string, weights array<double>"
    )
    passages = _with_adjacent_pairs(
        _merge_wrapped_lines(_extract_lines(docs, model, paragraph_break), model)
    )
    log_odds = F.array(
        *(
            F.sum(F.col("weights")[i]) + intercept
            for i, intercept in enumerate(model.intercepts)
        )
    )
    probability = F.expr(
        "round(1 / aggregate(log_odds, 0D, (total, other) -> total + exp(other - own)), 6)"
    )
    return (
        _find_candidates(passages, model, min_template_share)
        .withColumn("gram", F.explode("grams"))
        .join(F.broadcast(weights), "gram")
        .groupBy(*_TEXT, "paragraph_number", "wording", "family", "template_share")
        .agg(log_odds.alias("log_odds"))
        .withColumn(
            "own",
            F.expr(
                f"log_odds[array_position({sql.array(model.families)}, family) - 1]"
            ),
        )
        .select(
            "doc_id",
            "paragraph_number",
            "wording",
            "family",
            probability.alias("probability"),
            "template_share",
        )
        .filter(F.col("probability") >= min_probability)
        .distinct()
        .drop("wording")
    )


def classify_document_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``doc_id``, the most likely ``license`` with its scores, and all ``licenses`` for each row of ``docs``.

    ``licenses`` is a comma-separated list. A document without a confirmed notice is ``unknown``, with an empty list and
    null scores. Rows with the same id, including null, are treated as one document.
    """
    notice_stats = (
        find_license_notices(docs, model)
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("probability", "template_share", "family")).alias("best"),
            F.array_join(F.array_sort(F.collect_set("family")), ",").alias("licenses"),
            F.count("*").alias("n_notices"),
        )
    )
    return lookup_join(
        docs.select("doc_id"), notice_stats, ["doc_id"], null_matches=True
    ).selectExpr(
        "doc_id",
        f"coalesce(best.family, {sql.literal(UNKNOWN)}) AS license",
        "best.probability",
        "best.template_share",
        "coalesce(licenses, '') AS licenses",
        "coalesce(n_notices, 0) AS n_notices",
    )


def _extract_lines(
    docs: DataFrame, model: LicenseModel, paragraph_break: str
) -> DataFrame:
    """Return lines with in-vocabulary ``grams``, their boundary words and index (``place``) among lines with words."""

    def parse_line(line: Column, index: Column) -> Column:
        words = F.filter(_tokenize(line), lambda word: ~word.isin(*STOP_WORDS))
        return F.struct(
            index.alias("paragraph_number"),
            F.hash(line).alias("wording"),
            words.alias("words"),
        )

    lines = F.filter(
        F.transform(F.split("text", paragraph_break), parse_line),
        lambda line: F.size(line["words"]) > 0,
    )
    # A line with no in-vocabulary words has no features, so it is treated as unknown without being scored.
    vocabulary_words = [ngram for ngram in model.weights if " " not in ngram]
    return (
        select_clean_text(docs)
        .withColumn("content", F.xxhash64("text"))
        .select(*_TEXT, F.posexplode(lines).alias("place", "line"))
        .select(*_TEXT, "place", "line.*")
        .filter(f"exists(words, word -> {sql.is_in('word', vocabulary_words)})")
        .withColumns(
            {
                "grams": _ngrams(),
                "first_word": F.col("words")[0],
                "last_word": F.element_at("words", -1),
            }
        )
        .withColumn(
            "grams",
            F.expr(f"filter(grams, gram -> {sql.is_in('gram', model.weights)})"),
        )
        .drop("words")
        .repartition(*_TEXT)
        .distinct()
    )


def _merge_wrapped_lines(lines: DataFrame, model: LicenseModel) -> DataFrame:
    """Merge consecutive lines whenever the bigram spanning the line break appears in a template."""
    template_ngrams = sorted(
        {
            ngram
            for templates in model.templates.values()
            for template in templates
            for ngram in template
        }
    )
    window = Window.partitionBy(*_TEXT).orderBy("place")
    is_adjacent = F.lag("place").over(window) == F.col("place") - 1
    return (
        lines.withColumn(
            "seam",
            F.when(
                is_adjacent,
                F.concat_ws(" ", F.lag("last_word").over(window), "first_word"),
            ),
        )
        .withColumn(
            "seam", F.expr(f"IF({sql.is_in('seam', template_ngrams)}, seam, NULL)")
        )
        .withColumn(
            "start", F.max(F.when(F.col("seam").isNull(), F.col("place"))).over(window)
        )
        .groupBy(*_TEXT, "start")
        .agg(
            F.max("place").alias("end"),
            F.min("paragraph_number").alias("paragraph_number"),
            F.sum("wording").alias("wording"),
            F.expr(
                "array_compact(array_distinct(flatten(collect_set(array_append(grams, seam))))) AS grams"
            ),
        )
    )


def _with_adjacent_pairs(paragraphs: DataFrame) -> DataFrame:
    """Emit each paragraph alone and paired with the next (as ``halves``) to catch notices reworded at the break."""
    window = Window.partitionBy(*_TEXT).orderBy("start")
    next_ngrams = F.when(
        F.lead("start").over(window) == F.col("end") + 1, F.lead("grams").over(window)
    )
    single = (
        "named_struct('grams', grams, 'halves', CAST(array() AS ARRAY<ARRAY<STRING>>))"
    )
    pair = (
        "named_struct('grams', array_union(grams, next), 'halves', array(grams, next))"
    )
    return paragraphs.withColumn("next", next_ngrams).selectExpr(
        *_TEXT,
        "paragraph_number",
        "wording",
        f"inline(IF(next IS NULL, array({single}), array({single}, {pair})))",
    )


def _find_candidates(
    passages: DataFrame, model: LicenseModel, min_share: float
) -> DataFrame:
    """Return each ``family`` that matches a passage but neither of its halves, along with the ``grams`` to score.

    Another matching family's n-grams are excluded if this family matches fully or still matches without them.
    Otherwise both may be matching the same words, as with the GPL and the Lesser GPL, and the classifier decides.
    """
    family_structs = (
        f"named_struct('family', {sql.literal(family)}, 'templates', array({', '.join(map(sql.array, family_templates))}))"
        for family, family_templates in model.templates.items()
    )
    families = F.expr(f"array({', '.join(family_structs)})")
    matched_families = F.filter(
        families, lambda entry: _template_share(entry["templates"]) >= min_share
    )
    min_size = min(
        len(template)
        for family_templates in model.templates.values()
        for template in family_templates
    )
    templates = F.col("templates")

    def get_matched_ngrams(candidates: Column) -> Column:
        return F.flatten(
            F.filter(
                candidates,
                lambda template: _template_share(F.array(template)) >= min_share,
            )
        )

    def is_separate_notice(other: Column) -> Column:
        remaining_ngrams = F.array_except(
            "grams", get_matched_ngrams(other["templates"])
        )
        is_independent = (F.col("template_share") == 1) | (
            _template_share(templates, remaining_ngrams) >= min_share
        )
        return (other["family"] != F.col("family")) & is_independent

    other_ngrams = F.flatten(
        F.flatten(F.filter("named", is_separate_notice)["templates"])
    )
    return (
        with_column_evaluated_once(
            passages.filter(F.size("grams") / min_size >= min_share),
            "named",
            matched_families,
        )
        .select("*", F.inline("named"))
        .filter(
            ~F.exists(
                "halves", lambda half: _template_share(templates, half) >= min_share
            )
        )
        .withColumn("template_share", _template_share(templates))
        .withColumn(
            "grams",
            F.array_except(
                "grams", F.array_except(other_ngrams, get_matched_ngrams(templates))
            ),
        )
    )


def _tokenize(paragraph: Column) -> Column:
    tagged = F.regexp_replace(paragraph, _SPDX_OPERAND, f"$1{_SPDX_TAG}")
    paragraph = F.when(paragraph.contains(_SPDX_TAG), tagged).otherwise(paragraph)
    return split_words(F.regexp_replace(paragraph, "(?i)licence", "license"))


def _ngrams() -> Column:
    """Return the distinct unigrams and bigrams of ``words`` after removing stop words."""
    tokens = f"filter(words, word -> NOT {sql.is_in('word', STOP_WORDS)})"
    bigrams = f"zip_with({tokens}, slice({tokens}, 2, size(words)), (word, next) -> concat(word, ' ', next))"
    return F.expr(f"array_union({tokens}, array_compact({bigrams}))")


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    return (
        paragraphs.withColumn("words", _tokenize(F.col("paragraph")))
        .withColumn("grams", _ngrams())
        .drop("words")
    )


def _template_share(templates: Column, ngrams: Column | str = "grams") -> Column:
    """Return the largest fraction of any template's n-grams found in ``ngrams``."""
    return F.array_max(
        F.transform(
            templates,
            lambda template: F.size(F.array_intersect(template, ngrams))
            / F.size(template),
        )
    )


def _fit(
    examples: DataFrame, families: list[str], vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and calibrate the classifier, returning per-family intercepts and per-n-gram weights."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="grams", outputCol="features", binary=True
    )
    label = F.expr(f"CAST(array_position({sql.array(families)}, family) - 1 AS DOUBLE)")
    dataset = vectorizer.transform(examples).withColumn("label", label)
    is_held_out = F.pmod(F.hash("paragraph"), F.lit(_HELD_OUT_STEP)) == 0
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = estimator.fit(dataset.filter(~is_held_out))

    held_out = model.transform(dataset.filter(is_held_out)).select(
        vector_to_array(F.col("rawPrediction")), "label"
    )
    log_odds, labels = map(np.array, zip(*held_out.collect()))
    scale, shifts = _calibrate(log_odds, labels.astype(int))
    return (
        scale * model.interceptVector.toArray() + shifts,
        scale * model.coefficientMatrix.toArray().T,
    )


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the log-odds scale and unknown-class shift that minimize held-out log loss."""
    is_unknown = np.arange(log_odds.shape[1]) == 0

    def log_loss(params: tuple[float, float]) -> float:
        adjusted = params[0] * log_odds + params[1] * is_unknown
        return float(
            np.mean(
                np.logaddexp.reduce(adjusted, axis=1)
                - adjusted[np.arange(len(labels)), labels]
            )
        )

    scale, shift = min(
        product(np.geomspace(0.5, 2, 13), np.linspace(-3, 3, 25)), key=log_loss
    )
    return float(scale), shift * is_unknown
