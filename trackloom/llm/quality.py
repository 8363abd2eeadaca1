"""A quality classifier using gradient-boosted trees over document-level text statistics.

Each text is read once and reduced to about a hundred bytes of statistics. Training and scoring use only
these features, so text is never shuffled and a new model can score the corpus without rescanning it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast

from trackloom.llm.kernels.boosting import (
    BoostedTrees,
    BoostingParams,
    fit_boosted_trees,
)
from trackloom.llm.kernels.text_statistics import STATISTICS, text_statistics
from trackloom.llm.labels import training_sample
from trackloom.llm.texts import compute_text_metrics


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `STATISTICS` of `text` for each row of `docs`. Other columns are ignored."""
    schema = ", ".join(f"{name} float" for name in STATISTICS)
    return compute_text_metrics(docs.select("doc_id", "text"), text_statistics, schema)


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(np.float64)


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model on at most `max_training_rows` labelled documents, selected by `training_sample`.

    Duplicate ids are reduced to one example with the maximum feature array. The model is independent of input
    partitioning. It predicts 0.5 if there are no examples, and a constant if there is only one class.
    """
    examples = (
        statistics.join(
            broadcast(training_sample(labels, label_col, max_training_rows)), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.max(array(*STATISTICS)).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_boosted_trees(
        _to_feature_matrix(examples["features"].combine_chunks()),
        examples["label"].to_numpy(),
        params,
    )


def score_quality(statistics: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return `doc_id` and `score`, the probability of good quality, for each row from `document_statistics`.

    The score depends only on the text. Null text is scored as empty text, and rows with null or
    duplicate ids are scored like any other.
    """

    @arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return statistics.select(
        "doc_id", predict_probability(array(*STATISTICS)).alias("score")
    )
