"""Score document quality with an interpretable additive model whose terms are lookup tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.llm.additive_model import AdditiveModel, BoostingConfig
from outlay.llm.labelling import sample_labelled_docs
from outlay.llm.text_features import FEATURES, extract_text_features
from outlay.llm.texts import to_list_array, make_text_udf

MIN_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on at most ``max_examples`` documents that have a (``doc_id``, ``label``) row.

    ``FEATURES`` are extracted from the full text on the executors, and only the feature vectors are
    collected. Null labels and ids are ignored, and duplicate ids count once. The model predicts the
    smoothed base rate if all labels belong to one class, and 0.5 if there are no labels.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    examples = (
        docs.select("doc_id", "text")
        .join(sample_labelled_docs(docs, labels, max_examples), "doc_id")
        .withColumn(
            "features", make_text_udf(extract_feature_vectors, "array<double>")("text")
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    targets = examples["label"].to_numpy()
    return AdditiveModel.fit(features.reshape(-1, len(FEATURES)), targets, config)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability of high quality, based only on the full text. Null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return make_text_udf(score, "double")(text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``min_score``, preserving columns and duplicates."""
    return docs.filter(quality_score(model) >= min_score)
