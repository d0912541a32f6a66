"""Near-duplicate document detection using the weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature for every text and collapse identical texts into one node.
2. Bucket nodes by LSH band. Nodes with similar signatures in the same bucket are linked into candidate components.
3. Verify candidates by the exact overlap of their shingle multisets. Linked documents form a duplicate class.

Only candidate texts are shuffled. Bucket and component sizes are not capped; see :mod:`shelfmate.llm.tiles`.

The full text is lowercased and split into words on whitespace. A text with fewer words than a shingle is a single
shingle, so null, empty and blank texts form one class. Documents are ordered by id with nulls last, and different
texts with the same id by hash. Empty input returns an empty result. Very long texts are not truncated; their
shingles are processed in chunks, which limits a task's shingle arrays to 16 bytes per word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.llm.bloom import seen_filter
from shelfmate.llm.columns import (
    ColumnOrName,
    wrap_rows,
    document_key,
    map_texts,
    null_to_empty,
    unwrap_rows,
    hash128,
)
from shelfmate.llm.components import add_component_stats
from shelfmate.llm.kernels.arrays import to_list_array
from shelfmate.llm.kernels.minhash import (
    BAND_SLOTS,
    signatures_agree,
    compute_text_signatures,
    texts_overlap,
)
from shelfmate.llm.tiles import find_group_components
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import MaterializedFrame, store

# When sizing blocks, a text counts as one extra document per this many bytes.
_DOCUMENT_BYTES = 16 << 10


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate is 1 in 1,500 at the threshold and 1 in 300,000 at similarity 0.85.
    ``block_docs`` only controls how large groups are split into blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    block_docs: int = 256

    def __post_init__(self) -> None:
        require_positive(
            shingle_words=self.shingle_words,
            bands=self.bands,
            block_docs=self.block_docs,
        )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )

    @property
    def least_slots(self) -> int:
        """Minimum matching slots for a pair to be verified, set five standard deviations below the threshold."""
        num_slots = self.bands * BAND_SLOTS
        return math.floor(
            num_slots * self.threshold
            - 5 * math.sqrt(num_slots * self.threshold * (1 - self.threshold))
        )

    def signature(self, text: ColumnOrName) -> Column:
        """Compute the MinHash signature as one 64-bit word per band, with one byte per slot."""
        width, bands = self.shingle_words, self.bands
        return map_texts(
            lambda texts: to_list_array(compute_text_signatures(texts, width, bands)),
            text,
            "array<bigint>",
        )


def near_duplicates(
    docs: DataFrame,
    minhash: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (id, class_id, class_size, kept) for every row. ``class_id`` is the id of the class's first document.

    Rows with the same id and text each count towards ``class_size`` and get the same result. Other columns are ignored.
    """
    classified = _assign_duplicate_classes(
        docs.select(document_key(id_column, text_column), null_to_empty(text_column)),
        minhash,
    )
    return classified.selectExpr(
        f"key.id AS `{id_column}`",
        "class_first.id AS class_id",
        "class_size",
        "key = class_first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per duplicate class: its first document, with all columns."""
    key = document_key(id_column, text_column)
    duplicates = store(
        _assign_duplicate_classes(
            docs.select(key, null_to_empty(text_column)), minhash
        ).where("class_size > 1")
    )
    key_hash = F.xxhash64("key")
    may_be_duplicate = seen_filter(duplicates.frame.select(key_hash), duplicates.rows)(
        key_hash
    )
    rows = wrap_rows(docs, key=key)
    keys_to_drop = duplicates.where("key != class_first").project("key")
    deduplicated = lookup(
        rows.where(may_be_duplicate).dropDuplicates(["key"]),
        keys_to_drop.frame.distinct(),
        "key",
        "anti",
        even_keys=True,
    )
    return unwrap_rows(rows.where(~may_be_duplicate).unionByName(deduplicated))


def _assign_duplicate_classes(
    keyed_docs: DataFrame, minhash: MinHashSettings
) -> DataFrame:
    """Assign each (key, text) row to a duplicate class and return (key, class_first, class_size)."""
    docs = keyed_docs.toDF("key", "text")
    load = F.expr(
        f"least(1 + octet_length(text) DIV {_DOCUMENT_BYTES}, {minhash.block_docs}) AS load"
    )
    digest = hash128("text").alias("digest")
    bands = minhash.signature("text").alias("bands")
    signatures = store(docs.select("key", digest, load, bands))
    distinct_texts = signatures.frame.groupBy("digest", "load", "bands").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")
    )
    nodes = store(distinct_texts.withColumn("node", F.monotonically_increasing_id()))

    buckets = _find_shared_buckets(nodes)
    match_signatures = partial(signatures_agree, least_slots=minhash.least_slots)
    candidate_components = find_group_components(
        buckets,
        nodes.project("node", "bands AS payload"),
        match_signatures,
        minhash.block_docs,
    )

    members = store(
        lookup(
            nodes.project("node", "first AS key", "load"),
            candidate_components,
            "node",
            even_keys=True,
        )
    )
    match_texts = partial(
        texts_overlap, width=minhash.shingle_words, threshold=minhash.threshold
    )
    groups = _build_verification_groups(members, buckets, minhash)
    labels = find_group_components(
        groups, _fetch_member_texts(members, docs), match_texts, minhash.block_docs
    )

    classes = add_component_stats(
        nodes.project("node", "digest", "first", "copies"), labels
    )
    return lookup(signatures.project("key", "digest"), classes, "digest").select(
        "key", "class_first", "class_size"
    )


def _find_shared_buckets(nodes: MaterializedFrame) -> MaterializedFrame:
    """Return (group, node, load, count) for LSH buckets with more than one node; ``count`` is the bucket size."""
    node_buckets = nodes.frame.selectExpr(
        "node",
        "explode(transform(bands, (word, band) -> xxhash64(band, word))) AS group",
    )
    bucket_sizes = node_buckets.groupBy("group").count().where("count > 1")
    return store(
        lookup(node_buckets, bucket_sizes, "group").withColumn("load", F.lit(1))
    )


def _build_verification_groups(
    members: MaterializedFrame, buckets: MaterializedFrame, minhash: MinHashSettings
) -> MaterializedFrame:
    """Return (group, node, load) with one group per candidate component, so each text is shuffled once, not per band.

    Large, sparse components (long chains of similar texts) are grouped by bucket instead, which yields far fewer pairs.
    """
    by_component = members.project("label AS group", "node", "load")
    size_threshold = minhash.bands * minhash.block_docs
    large_components = store(
        members.frame.groupBy("label")
        .agg(F.count("*").alias("size"))
        .where(f"size > {size_threshold}")
    )
    if not large_components.rows:
        return by_component
    bucket_members = store(
        lookup(
            buckets.project("group", "node", "count"),
            lookup(members, large_components, "label"),
            "node",
        )
    )
    pair_counts = bucket_members.frame.groupBy("label", "size").agg(
        F.sum("count").alias("pairs")
    )
    sparse_components = store(
        pair_counts.where(f"pairs / size + {size_threshold} < size").select("label")
    )
    by_bucket = lookup(bucket_members, sparse_components, "label", "semi").selectExpr(
        "xxhash64(group, label)", "node", "load"
    )
    return store(
        lookup(
            by_component, sparse_components.project("label AS group"), "group", "anti"
        ).union(by_bucket)
    )


def _fetch_member_texts(
    members: MaterializedFrame, docs: DataFrame
) -> MaterializedFrame:
    """Return each member's text as (node, payload). A Bloom filter keeps other documents out of the shuffle."""
    key_hash = F.xxhash64("key")
    prefiltered = docs.where(
        seen_filter(members.frame.select(key_hash), members.rows)(key_hash)
    )
    texts = lookup(
        prefiltered.dropDuplicates(["key"]),
        members.project("key", "node"),
        "key",
        even_keys=True,
    )
    return store(texts.select("node", F.make_valid_utf8("text").alias("payload")))
