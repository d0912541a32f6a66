"""Document quality classifier using gradient-boosted trees over full-text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shelfmate.llm.columns import ColumnOrName, map_texts
from shelfmate.llm.kernels.arrays import to_list_array
from shelfmate.llm.kernels.statistics import STATISTICS, text_statistics
from shelfmate.llm.kernels.trees import BoostingSettings, Forest, fit_forest
from shelfmate.llm.model_files import Saveable
from shelfmate.llm.samples import collect_sample, sample_labelled_texts


def document_statistics(text: ColumnOrName) -> Column:
    """Compute the classifier's feature vector, in ``STATISTICS`` order."""
    return map_texts(
        lambda texts: to_list_array(text_statistics(texts)), text, "array<float>"
    )


@dataclass(frozen=True)
class QualityModel(Saveable):
    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_class: int = 10_000,
        boosting: BoostingSettings = BoostingSettings(),
    ) -> QualityModel:
        """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is high quality and 0 is low.

        At most ``docs_per_class`` documents are sampled per label and reweighted to the true class sizes; only their
        features are collected to the driver. See :func:`sample_labelled_texts` for how invalid and duplicate rows are
        handled. Other columns are ignored. If either class is missing, every text is scored with the smoothed
        positive rate, or 0.5 if there are no examples at all.
        """
        texts, class_sizes = sample_labelled_texts(docs, labels, docs_per_class)
        statistics, targets = collect_sample(texts, document_statistics("text"))
        features = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
        return cls(
            fit_forest(
                features,
                targets,
                class_sizes[targets] / np.bincount(targets)[targets],
                boosting,
            )
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is high quality, based only on its full content. Null counts as empty."""
        forest = self.forest
        return map_texts(
            lambda texts: pa.array(forest.predict(text_statistics(texts))),
            text,
            "double",
        )
