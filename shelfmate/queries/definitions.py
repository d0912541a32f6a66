"""Shared DuckDB common table expressions (CTEs) used to build the reference SQL for the standard queries."""

from __future__ import annotations

IN_WINDOW = "dt BETWEEN DATE '2024-07-28' - 179 AND DATE '2024-07-28'"
UTC_EVENT_DATE = "CAST(make_timestamp(epoch_us(event_time)) AS DATE)"
ARRIVED_ON_TIME = f"dt - {UTC_EVENT_DATE} BETWEEN 0 AND 7"
HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"
ITEM_INDEX = "CAST(xor(item_id, item_id >> 32) & 2147483647 AS INTEGER)"

PARSED_LINES = r"""
split AS (SELECT *, regexp_split_to_array(line, '[,\t]') AS f FROM pref_lines),
parsed AS (
    SELECT line_id, folder, len(f) AS n_fields,
           CASE WHEN regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(folder AS DATE) END AS dt,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
           CASE WHEN coalesce(f[3], '') = '' THEN 1
                WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS pref
    FROM split)"""

TEXT_RATINGS = f"""{PARSED_LINES},
ratings AS (
    SELECT user_id, item_id, max(pref) AS pref FROM parsed WHERE {HAS_IDS} GROUP BY ALL HAVING max(pref) <> 0)"""

INTERACTIONS = f"""holdings AS (
    SELECT user_id, item_id, 1e0 AS pref, min(dt) AS dt FROM preferences WHERE {HAS_IDS} GROUP BY ALL)"""

FINITE_PREFS = f"""finite AS (
    SELECT user_id, item_id, coalesce(pref, 1) AS pref, event_time FROM preferences
    WHERE {HAS_IDS} AND isfinite(coalesce(pref, 1)))"""

RATINGS = f"""{FINITE_PREFS},
ratings AS (SELECT user_id, item_id, max(pref) AS pref FROM finite GROUP BY ALL HAVING max(pref) <> 0)"""

EVENTS = (
    f"views AS (SELECT * FROM preferences WHERE {HAS_IDS} AND event_time IS NOT NULL)"
)

BASKET_ITEMS = """items AS (
    SELECT DISTINCT basket_id, user_id, event_time, dt, item, 1 AS units
    FROM (SELECT *, unnest(item_list) AS item FROM baskets) WHERE item <> '')"""

EXCEPTIONS = "exceptions AS (SELECT DISTINCT unnest(string_split(item_csv, ',')) AS item FROM exception_lists)"

TANIMOTO = "d / (n_a + n_b - d)"
COSINE = "dot / sqrt(squares_a * squares_b)"
EUCLIDEAN = "1 / (1 + sqrt(greatest(squares_a + squares_b - 2 * dot, 0)))"


def line_items_sql(table: str = "basket_lines", delimiter_regex: str = "[ ]") -> str:
    """Build the ``items`` CTE (basket_id, item, units) from a table of text lines."""
    return f"""items AS (
    SELECT line_id AS basket_id, item, count(*) AS units
    FROM (SELECT line_id, unnest(regexp_split_to_array(line, '{delimiter_regex}')) AS item FROM {table})
    WHERE trim(item, ' ') <> '' GROUP BY ALL)"""


def vector_cells_sql(
    table: str = "matrix_rows", name: str = "cells", keys: str = "row_id"
) -> str:
    """Build a CTE that explodes a table of sparse vectors into valid, deduplicated cells (keys, col_id, weight)."""
    return f"""{name} AS (
    SELECT {keys}, c.col_id AS col_id, max(c.weight) AS weight FROM (SELECT {keys}, unnest(t.cells) AS c FROM {table} t)
    WHERE row_id IS NOT NULL AND c.col_id IS NOT NULL AND isfinite(c.weight) AND c.weight <> 0 GROUP BY ALL)"""


def item_cells_sql(source: str, max_items: int | None = None) -> str:
    """Build the ``cells`` CTE of the item-by-user matrix, optionally downsampling each user to ``max_items`` items."""
    sample_clause = f"QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY md5(user_id || ',' || item_id)) <= {max_items}"
    from_clause = f"{source} {sample_clause}" if max_items else source
    return f"cells AS (SELECT item_id AS row_id, user_id AS col_id, pref AS weight FROM {from_clause})"


def loglikelihood_sql(
    population: str = "(SELECT count(DISTINCT col_id) FROM cells)",
) -> str:
    """Build the log-likelihood similarity expression over the pair counts in :func:`scored_pairs_sql`."""
    n = f"CAST({population} AS DOUBLE)"
    contingency_table = [
        ("d", "n_a", "n_b"),
        ("n_a - d", "n_a", f"{n} - n_b"),
        ("n_b - d", f"{n} - n_a", "n_b"),
    ]
    contingency_table.append((f"{n} - n_a - n_b + d", f"{n} - n_a", f"{n} - n_b"))
    terms = (
        f"if({k} > 0, ({k}) * ln(({k}) * {n} / (({row_total}) * ({col_total}))), 0)"
        for k, row_total, col_total in contingency_table
    )
    return f"1 - 1 / (1 + 2 * ({' + '.join(terms)}))"


def scored_pairs_sql(
    similarity_expr: str, pairing: str = "a.row_id <> b.row_id"
) -> str:
    """Build the ``scored`` CTE: the similarity of each ordered pair of matrix rows in ``cells`` that share a column."""
    return f"""
norms AS (
    SELECT row_id, count(*) AS n, sum(weight * weight) AS squares, sum(abs(weight)) AS mass FROM cells GROUP BY ALL),
sums AS (
    SELECT a.row_id, b.row_id AS neighbour_id, count(*) AS d, sum(a.weight * b.weight) AS dot,
           sum(least(abs(a.weight), abs(b.weight))) AS common
    FROM cells a JOIN cells b ON a.col_id = b.col_id AND {pairing} GROUP BY ALL),
scored AS (
    SELECT *, {similarity_expr} AS similarity FROM sums
    JOIN (SELECT row_id, n AS n_a, squares AS squares_a, mass AS mass_a FROM norms) USING (row_id)
    JOIN (SELECT row_id AS neighbour_id, n AS n_b, squares AS squares_b, mass AS mass_b FROM norms)
    USING (neighbour_id))"""


def top_k_sql(name: str, source: str, keys: str, order_by: str, k: int) -> str:
    """Build a CTE that selects the top ``k`` rows per key from ``source`` and adds a ``rank`` column."""
    rank_expr = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
    return f"\n{name} AS (SELECT *, CAST({rank_expr} AS INTEGER) AS rank FROM {source} QUALIFY {rank_expr} <= {k})"


def neighbours(
    similarity_expr: str,
    k: int,
    predicate: str = "round(similarity, 9) > 0",
    pairing: str = "a.row_id <> b.row_id",
) -> str:
    """Build the ``neighbours`` CTE: the top ``k`` pairs in ``scored`` for each matrix row, ranked by similarity."""
    top_k_cte = top_k_sql(
        "neighbours",
        f"scored WHERE {predicate}",
        "row_id",
        "round(similarity, 9) DESC, neighbour_id",
        k,
    )
    return f"{scored_pairs_sql(similarity_expr, pairing)},{top_k_cte}"


NEIGHBOUR_PAIRS = """picked AS (
    SELECT least(row_id, neighbour_id) AS item_a, greatest(row_id, neighbour_id) AS item_b,
           max(similarity) AS similarity, max(d) AS shared_users
    FROM neighbours GROUP BY ALL)"""


def supports(source: str = "items") -> str:
    """Build the ``freqs`` (item, freq) and ``supports`` (l_item, r_item, support, l_freq, r_freq) CTEs from basket rows."""
    return f"""
counted AS (SELECT * FROM {source}),
freqs AS (SELECT item, CAST(sum(units) AS BIGINT) AS freq FROM counted GROUP BY ALL),
supports AS (
    SELECT a.item AS l_item, b.item AS r_item, CAST(sum(a.units * b.units) AS BIGINT) AS support,
           l.freq AS l_freq, r.freq AS r_freq
    FROM counted a JOIN counted b ON a.basket_id = b.basket_id AND a.item <> b.item
    JOIN freqs l ON l.item = a.item JOIN freqs r ON r.item = b.item GROUP BY ALL)"""


def top_partners_sql(k: int, min_support: int, source: str = "items") -> str:
    """Build the ``partners`` CTE: the top ``k`` pairs in ``supports`` for each item, ranked by support."""
    top_k_cte = top_k_sql(
        "partners",
        f"supports WHERE support >= {min_support}",
        "l_item",
        "support DESC, r_item",
        k,
    )
    return f"{supports(source)},{top_k_cte}"


def rules(
    score_expr: str, k: int = 100, predicate: str = "true", min_frequency: int = 1
) -> str:
    """Build the ``rules`` CTE: ``partners`` with rule metrics, filtered by ``predicate`` and ranked by ``score_expr``."""
    return f"""
listed AS (SELECT * EXCLUDE (rank), count(*) OVER (PARTITION BY r_item) AS rec_times FROM partners),
measured AS (
    SELECT *, support / l_freq AS confidence, support / (l_freq + r_freq - support) AS loyalty,
           ln((SELECT count(*) FROM freqs WHERE freq >= {min_frequency}) / rec_times) AS idf
    FROM listed WHERE l_freq + r_freq > support),
kept AS (SELECT *, {score_expr} AS score FROM measured WHERE {predicate}),
{top_k_sql("rules", "kept", "l_item", "round(score, 9) DESC, r_item", k)}"""


LINEAR_SCORE = "ln(1 + support * idf * loyalty)"
DAMPED_SCORE = "ln(1 + sqrt(support) * idf * loyalty)"

# Requires WITH RECURSIVE. Each frequent itemset is extended with items from its baskets that sort after its last item.
ITEMSETS = """
grown (itemset, holders) AS (
    SELECT [item], list(basket_id) FROM items GROUP BY item HAVING count(*) >= 3
    UNION ALL
    SELECT list_append(itemset, item), list(basket_id)
    FROM (SELECT itemset, unnest(holders) AS basket_id FROM grown) JOIN items USING (basket_id)
    WHERE item > itemset[-1] GROUP BY itemset, item HAVING count(*) >= 3),
itemsets AS (SELECT itemset, len(holders) AS support FROM grown)"""

ITEMSET_ORDER = "support DESC, len(itemset) DESC, itemset"

TOP_ITEMSETS = f"""{ITEMSETS},
{top_k_sql("top_sets", "(SELECT *, unnest(itemset) AS item FROM itemsets)", "item", ITEMSET_ORDER, 50)}"""


def sessions_sql(source: str) -> str:
    """Build the ``sessions`` CTE, which assigns a per-user session number to each event in ``source``."""
    return f"""sessions AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session
    FROM (SELECT *, CASE WHEN epoch_us(event_time) - lag(epoch_us(event_time))
                              OVER (PARTITION BY user_id ORDER BY event_time) <= 1800e6 THEN 0 ELSE 1 END AS opens
          FROM {source}))"""
