"""Pattern mining queries: frequent items, pairs, itemsets and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.functions.text import DELIMITED_SPLITTER
from shelfmate.mining import itemsets, pairs
from shelfmate.mining.miners import ItemsetMiner
from shelfmate.mining.sequences import frequent_sequences
from shelfmate.operators.baskets import (
    explode_items,
    order_lines_to_items,
    format_transaction_lines,
)
from shelfmate.plans.bundle_index import BundleIndex, extract_candidate_bundles
from shelfmate.plans.related_items import MiningSettings, run_mining
from shelfmate.queries import definitions as sql
from shelfmate.queries.inputs import (
    EXPORT_FORMAT,
    load_basket_items,
    export_text,
    load_line_occurrences,
    load_line_units,
)
from shelfmate.sources.scratch import materialize, new_scratch_path
from shelfmate.sources.sinks import write_lines
from shelfmate.sources.tables import load_table


def baskets_from_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one transaction line per warehouse order and write the lines as text input for the miners."""
    lines = materialize(
        format_transaction_lines(
            order_lines_to_items(load_table(spark, sf_dir, "lineitem"))
        )
    )
    write_lines(lines, f"{new_scratch_path(spark, 'order-baskets')}/transactions")
    return lines


BASKETS_FROM_ORDER_LINES_SQL = """
SELECT l_orderkey AS basket_id, string_agg(l_partkey::VARCHAR, ' ' ORDER BY l_partkey) AS line, count(*) AS n_items,
       count(DISTINCT l_partkey) AS n_distinct
FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY ALL"""


def frequent_item_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items that occur at least three times, ranked globally by frequency."""
    return pairs.frequent_items(
        pairs.item_frequencies(load_line_occurrences(spark, sf_dir)), min_support=3
    )


FREQUENT_ITEM_LIST_SQL = f"""
WITH {sql.line_items_sql()}, {sql.supports()}
SELECT item, freq, row_number() OVER (ORDER BY freq DESC, item) AS rank FROM freqs WHERE freq >= 3"""


def basket_pair_supports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all item pairs with a support of at least 2 in the transaction text, with no per-item top-k limit."""
    return pairs.pair_supports(load_line_units(spark, sf_dir), min_support=2)


BASKET_PAIR_SUPPORTS_SQL = f"""
WITH {sql.line_items_sql()}, {sql.supports()}
SELECT l_item AS item_a, r_item AS item_b, support FROM supports WHERE l_item < r_item AND support >= 2"""


def mine_pair_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pair miner and return the top 50 co-occurring items it stores for each item."""
    workspace = new_scratch_path(spark, "pair-patterns")
    transactions_path = export_text(spark, sf_dir, "basket_lines", workspace)
    result = run_mining(
        spark,
        transactions_path,
        f"{workspace}/output",
        MiningSettings(text=EXPORT_FORMAT),
    )
    top_pairs = result.patterns.selectExpr(
        "item AS l_item", "array_remove(itemset, item)[0] AS r_item", "rank", "support"
    )
    return pairs.with_item_stats(top_pairs, result.frequencies, "l")


MINE_PAIR_PATTERNS_SQL = f"""
WITH {sql.line_items_sql()}, {sql.top_partners_sql(50, 2)} SELECT l_item, r_item, rank, support, l_freq FROM partners"""


def mine_top_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the itemset miner and return the 50 most frequent itemsets it stores for each product tag."""
    workspace = new_scratch_path(spark, "top-itemsets")
    settings = MiningSettings(ItemsetMiner(), DELIMITED_SPLITTER, text=EXPORT_FORMAT)
    transactions_path = export_text(spark, sf_dir, "tag_lines", workspace)
    return run_mining(
        spark, transactions_path, f"{workspace}/output", settings
    ).patterns


MINE_TOP_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.line_items_sql("tag_lines", DELIMITED_SPLITTER)}, {sql.TOP_ITEMSETS}
SELECT item, rank, itemset, support FROM top_sets"""


def frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all itemsets that occur in at least three baskets."""
    patterns = itemsets.frequent_itemsets(
        load_basket_items(spark, sf_dir), min_support=3
    )
    return patterns.selectExpr("itemset", "size(itemset) AS n_items", "support")


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.BASKET_ITEMS}, {sql.ITEMSETS}
SELECT itemset, len(itemset)::INTEGER AS n_items, support FROM itemsets"""


def closed_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent itemsets with no superset of equal support, flagging the maximal ones as bundle candidates."""
    return itemsets.closed_itemsets(load_basket_items(spark, sf_dir), min_support=3)


CLOSED_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.BASKET_ITEMS}, {sql.ITEMSETS},
supersets AS (
    SELECT [x FOR x IN larger IF x <> item] AS itemset, max(support) AS best
    FROM (SELECT itemset AS larger, support, unnest(itemset) AS item FROM itemsets) GROUP BY 1)
SELECT itemset, support, best IS NULL AS is_maximal
FROM itemsets LEFT JOIN supersets USING (itemset) WHERE best IS NULL OR best < support"""


def top_closed_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's ten most frequent itemsets, keeping only closed ones to avoid redundant subsets."""
    return itemsets.top_itemsets(
        load_basket_items(spark, sf_dir), k=10, min_support=3, closed_only=True
    )


TOP_CLOSED_ITEMSETS_SQL = f"""
WITH members AS (SELECT *, unnest(itemset) AS item FROM ({CLOSED_ITEMSETS_SQL})),
{sql.top_k_sql("best", "members", "item", sql.ITEMSET_ORDER, 10)}
SELECT item, rank, itemset, support FROM best"""


def multi_item_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine single-consequent association rules with a minimum support of 3 and a minimum confidence of 0.5."""
    return itemsets.association_rules(
        load_basket_items(spark, sf_dir), min_support=3, min_confidence=0.5
    )


MULTI_ITEM_RULES_SQL = f"""
WITH RECURSIVE {sql.BASKET_ITEMS}, {sql.ITEMSETS},
candidates AS (
    SELECT [x FOR x IN itemset IF x <> consequent] AS antecedent, consequent, support
    FROM (SELECT *, unnest(itemset) AS consequent FROM itemsets))
SELECT antecedent, consequent, c.support, c.support / a.support AS confidence,
       c.support / a.support * (SELECT count(DISTINCT basket_id) FROM items) / b.support AS lift
FROM candidates c JOIN itemsets a ON a.itemset = antecedent JOIN itemsets b ON b.itemset = [consequent]
WHERE 2 * c.support >= a.support"""


def purchase_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine purchase sequences of two or three items shared by at least four users."""
    return frequent_sequences(
        explode_items(load_table(spark, sf_dir, "baskets"), "user_id", "event_time"),
        min_users=4,
    )


PURCHASE_SEQUENCES_SQL = f"""
WITH {sql.BASKET_ITEMS},
steps AS (
    SELECT user_id, a.item AS one, b.item AS two, min(b.event_time) AS reached
    FROM items a JOIN items b USING (user_id) WHERE a.event_time < b.event_time GROUP BY ALL),
frequent AS (SELECT * FROM steps QUALIFY count(*) OVER (PARTITION BY one, two) >= 4)
SELECT [one, two] AS item_sequence, count(*) AS n_users FROM frequent GROUP BY one, two
UNION ALL
SELECT [one, two, item], count(DISTINCT user_id) FROM frequent JOIN items USING (user_id) WHERE event_time > reached
GROUP BY one, two, item HAVING count(DISTINCT user_id) >= 4"""


def support_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the items, pairs and related-item lists that remain at each minimum support threshold."""
    return pairs.sweep_min_support(load_line_units(spark, sf_dir), (1, 2, 3, 5, 10, 20))


SUPPORT_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.line_items_sql()}, {sql.top_partners_sql(50, 1)}
SELECT min_support, (SELECT count(*) FROM freqs WHERE freq >= min_support) AS frequent_items,
       (SELECT count(*) FROM supports WHERE support >= min_support) AS n_pairs,
       (SELECT count(DISTINCT l_item) FROM supports WHERE support >= min_support) AS items_with_list,
       (SELECT count(*) FROM partners WHERE support >= min_support) AS kept_pairs
FROM (SELECT unnest([1, 2, 3, 5, 10, 20]) AS min_support)"""


def trending_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find item pairs whose relative support at least doubled month over month."""
    return pairs.find_trending_pairs(load_basket_items(spark, sf_dir, "event_time"))


TRENDING_PAIRS_SQL = f"""
WITH {sql.BASKET_ITEMS},
dated AS (SELECT *, date_trunc('month', {sql.UTC_EVENT_DATE})::DATE AS month_start FROM items WHERE event_time IS NOT NULL),
volumes AS (SELECT month_start, count(DISTINCT basket_id) AS n FROM dated GROUP BY ALL),
monthly AS (
    SELECT a.month_start, a.item AS item_a, b.item AS item_b, count(*) AS support
    FROM dated a JOIN dated b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY ALL)
SELECT m.*, coalesce(e.support, 0) AS previous_support, (m.support / v.n) / ((previous_support + 1) / p.n) AS growth
FROM monthly m JOIN volumes v USING (month_start) JOIN volumes p ON p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly e ON e.month_start = p.month_start AND e.item_a = m.item_a AND e.item_b = m.item_b
WHERE m.support >= 2 AND m.support * p.n >= 2 * (previous_support + 1) * v.n"""


def lookup_bundle_supports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the support of each order's full itemset in a stored index of the transaction text."""
    index = BundleIndex.write(
        load_line_occurrences(spark, sf_dir).distinct(),
        f"{new_scratch_path(spark, 'bundles')}/index",
    )
    return index.supports(
        extract_candidate_bundles(load_table(spark, sf_dir, "baskets"))
    )


LOOKUP_BUNDLE_SUPPORTS_SQL = f"""
WITH {sql.line_items_sql()},
bundles AS (SELECT DISTINCT list_sort(list_distinct(list_filter(item_list, lambda x: x <> ''))) AS bundle FROM baskets),
numbered AS MATERIALIZED (SELECT bundle, len(bundle) AS size, row_number() OVER () AS id FROM bundles WHERE size > 0),
members AS (SELECT id, size, unnest(bundle) AS item FROM numbered),
whole AS (SELECT id FROM members JOIN items USING (item) GROUP BY id, size, basket_id HAVING count(*) = size),
commonest AS (
    SELECT id, coalesce(max(freq), 0) AS max_freq
    FROM members LEFT JOIN (SELECT item, count(*) AS freq FROM items GROUP BY ALL) USING (item) GROUP BY ALL)
SELECT bundle, coalesce(n, 0) AS support, max_freq, coalesce(n, 0) / nullif(max_freq, 0) AS confidence
FROM numbered JOIN commonest USING (id) LEFT JOIN (SELECT id, count(*) AS n FROM whole GROUP BY ALL) USING (id)"""
