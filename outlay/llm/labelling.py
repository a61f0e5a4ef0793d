"""Helpers for preparing labelled training data for classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.workspace import checkpointed, register_module_by_value

register_module_by_value(__name__)

FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for a deterministic sample of up to ``max_docs`` documents.

    Labels other than 0 and 1 are ignored, and conflicts resolve to 1. The result has a broadcast hint.
    """
    valid_labels = labels.filter("int(label) IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
    return F.broadcast(
        checkpointed(
            deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
        )
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
