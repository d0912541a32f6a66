"""A toxicity classifier that scores overlapping text windows with a recurrent network and takes the maximum."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.columns import ColumnOrName, map_texts
from shelfmate.llm.kernels.toxicity import Network, NetworkSettings, fit_network
from shelfmate.llm.model_files import Saveable
from shelfmate.llm.samples import (
    collect_sample,
    sample_labelled_texts,
    limit_to_byte_budget,
)


@dataclass(frozen=True)
class ToxicityModel(Saveable):
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_class: int = 4000,
        bytes_per_class: int = 8 << 20,
        settings: NetworkSettings = NetworkSettings(),
    ) -> ToxicityModel:
        """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where label 1 means toxic.

        The training sample contains deduplicated, untruncated texts, capped at ``docs_per_class`` and ``bytes_per_class``
        per label. See :func:`sample_labelled_texts` for edge case handling. Other columns are ignored. If either class
        has no examples, every text gets the same score, which is below 0.5 unless all examples are toxic.
        """
        texts, _ = sample_labelled_texts(docs, labels, docs_per_class)
        examples, targets = collect_sample(
            limit_to_byte_budget(texts, bytes_per_class), F.make_valid_utf8("text")
        )
        network = fit_network(examples, targets, settings)
        # Arrow would otherwise retain the memory allocated for the sample's words for the rest of the job.
        pa.default_memory_pool().release_unused()
        return cls(network)

    def score(self, text: ColumnOrName) -> Column:
        """Return the maximum toxicity probability over all windows, so clean ones cannot dilute it. Null is treated as empty."""
        network = self.network
        return map_texts(lambda texts: pa.array(network.score(texts)), text, "double")
