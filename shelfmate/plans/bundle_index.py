"""A persisted inverted index of transactions for querying the support of any itemset.

Each item has one *posting* per transaction that contains it, and a bundle query scans only the postings of its rarest
item. A posting holds a bitmask of which of the 63 bestsellers are in the transaction, giving an exact membership test
for those items, and a Bloom signature of the other items. Only the few postings that pass both filters are verified
against the bundle's remaining items.

A bestseller's postings omit the bits of lower-ranked bestsellers, so they aggregate into few rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.mining.pairs import item_frequencies
from shelfmate.operators.joins import join_and_reduce, lookup
from shelfmate.sources.buckets import INDEX_BUCKETS, BucketedTable, write_buckets
from shelfmate.sources.files import VersionedOutput
from shelfmate.sources.scratch import MaterializedFrame, Table, store

BESTSELLERS = 63

_SIGNATURE = (
    "bit_or(if(bit = 0, shiftleft(1L, hash(item)) | shiftleft(1L, hash(item, 1)), 0L))"
)


def extract_candidate_bundles(baskets: DataFrame) -> DataFrame:
    """Return each distinct, non-empty itemset in ``item_list`` as a sorted ``bundle`` array."""
    bundles = baskets.selectExpr(
        "sort_array(array_remove(array_distinct(array_compact(item_list)), '')) AS bundle"
    )
    return bundles.where("size(bundle) > 0").distinct()


@dataclass(frozen=True)
class BundleIndex:
    """An itemset support index made of two tables, both bucketed by item.

    ``items`` holds (item, freq, bit) and ``postings`` holds (item, basket_id, copies, bestsellers, signature).
    """

    items: BucketedTable
    postings: BucketedTable

    @classmethod
    def write(cls, transactions: Table, path: str) -> BundleIndex:
        """Build the index from distinct (basket_id, item) rows, overwriting any existing index.

        Identical transactions are stored once, with a count.
        """
        entries = store(transactions).project("basket_id", "item")
        item_counts = store(item_frequencies(entries))
        top_items = item_counts.frame.orderBy(F.desc("freq"), "item").limit(BESTSELLERS)
        ranks = top_items.selectExpr(
            "posexplode(sort_array(collect_list(struct(-freq, item))).item) AS (place, item)"
        )
        ranked_items = lookup(item_counts, ranks, "item", "left", even_keys=True)
        items = store(
            ranked_items.selectExpr(
                "item", "freq", "coalesce(shiftleft(1L, place), 0L) AS bit"
            )
        )
        with VersionedOutput(entries.spark, path).staged() as staging_dir:
            write_buckets(items, f"{staging_dir}/items", "item", INDEX_BUCKETS)
            write_buckets(
                _build_postings(store(lookup(entries, items, "item"))),
                f"{staging_dir}/postings",
                "item",
                INDEX_BUCKETS,
            )
        return cls.open(entries.spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BundleIndex:
        return cls(
            BucketedTable.open(spark, f"{path}/items"),
            BucketedTable.open(spark, f"{path}/postings"),
        )

    def supports(self, bundles: DataFrame) -> DataFrame:
        """Return (bundle, support, max_freq, confidence) for each bundle, reading only the buckets of its items.

        ``max_freq`` is the transaction count of the bundle's most frequent item. ``confidence`` is the fraction of
        those transactions that contain the whole bundle, or null if none of its items was ever bought.
        """
        queries = store(
            bundles.select("bundle", F.monotonically_increasing_id().alias("id"))
        )
        query_items = store(
            queries.frame.select("id", F.explode("bundle").alias("item"))
        )
        members = store(
            lookup(query_items, self.items.matching(query_items), "item", "left")
        )
        query_plans = store(
            members.frame.groupBy("id").agg(
                F.expr("coalesce(max(freq), 0) AS max_freq"),
                F.expr("every(freq IS NOT NULL) AS is_possible"),
                F.expr("min(struct(bit != 0, freq, -bit, item)).item AS item"),
                F.expr("bit_or(bit) AS wanted_bestsellers"),
                F.expr(f"{_SIGNATURE} AS wanted_signature"),
                F.expr("greatest(count_if(bit = 0) - 1, 0) AS unsettled"),
            )
        )
        results = (
            queries.frame.join(query_plans.frame.select("id", "max_freq"), "id", "left")
            .join(self._count(query_plans.where("is_possible"), members), "id", "left")
            .fillna(0, ["support", "max_freq"])
        )
        return results.selectExpr(
            "bundle",
            "support",
            "max_freq",
            "try_divide(support, max_freq) AS confidence",
        )

    def _count(
        self, query_plans: MaterializedFrame, members: MaterializedFrame
    ) -> DataFrame:
        """Return (id, support) for bundles with nonzero support. Each plan's ``item`` is the bundle's rarest item."""
        non_bestsellers = lookup(
            members.where("bit = 0"), query_plans.project("id", "item AS rarest"), "id"
        )
        remaining = store(non_bestsellers.where("item != rarest").select("id", "item"))
        postings = store(
            self.postings.matching(
                remaining.frame.select("item").union(query_plans.frame.select("item"))
            )
        )

        def prefilter(matches: DataFrame) -> DataFrame:
            filtered = matches.where(
                "wanted_bestsellers & ~bestsellers = 0 AND wanted_signature & ~signature = 0"
            )
            basket_to_verify = F.expr("if(unsettled > 0, basket_id, NULL) AS basket_id")
            return filtered.groupBy("id", "unsettled", basket_to_verify).agg(
                F.sum("copies").alias("copies")
            )

        def verify(candidate_items: DataFrame) -> DataFrame:
            matched = lookup(
                candidate_items,
                postings.project("item", "basket_id"),
                ["item", "basket_id"],
                "semi",
            )
            match_counts = matched.groupBy(
                "id", "unsettled", "basket_id", "copies"
            ).count()
            return match_counts.where("count = unsettled").drop("count")

        candidates = store(
            join_and_reduce(query_plans, postings, "item", "id", prefilter)
        )
        verified = join_and_reduce(
            candidates.where("unsettled > 0"),
            remaining,
            "id",
            ["id", "basket_id"],
            verify,
        )
        return (
            verified.union(candidates.frame.where("unsettled = 0"))
            .groupBy("id")
            .agg(F.sum("copies").alias("support"))
        )


def _build_postings(entries: MaterializedFrame) -> DataFrame:
    """Build postings from (basket_id, item, bit) rows, deduplicating transactions by a 128-bit hash of their items."""
    content_hash = F.expr(
        "struct(bit_xor(xxhash64(1, item)), bit_xor(xxhash64(2, item))) AS content"
    )
    distinct_baskets = (
        entries.frame.groupBy("basket_id")
        .agg(
            F.expr("bit_or(bit) AS bestsellers"),
            F.expr(f"{_SIGNATURE} AS signature"),
            content_hash,
        )
        .groupBy("content", "bestsellers", "signature")
        .agg(F.min("basket_id").alias("basket_id"), F.count("*").alias("copies"))
    )
    grouped_postings = lookup(entries, distinct_baskets, "basket_id").groupBy(
        "item",
        F.expr("if(bit = 0, basket_id, NULL) AS basket_id"),
        F.expr("bestsellers & (bit | (bit - 1)) AS bestsellers"),
        F.expr("if(bit = 0, signature, 0L) AS signature"),
    )
    return grouped_postings.agg(F.sum("copies").alias("copies"))
