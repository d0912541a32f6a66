"""Queries that apply the corpus operators, with production settings, to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.llm.bpe import BytePairCodec
from shelfmate.llm.clustering import cluster_vectors
from shelfmate.llm.columns import set_default_arrow_batch_size
from shelfmate.llm.embedding_dedup import find_near_duplicate_vectors
from shelfmate.llm.exact_dedup import find_exact_duplicates
from shelfmate.llm.line_dedup import remove_repeated_lines
from shelfmate.llm.near_dedup import near_duplicates
from shelfmate.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from shelfmate.llm.quality import QualityModel
from shelfmate.llm.samples import is_held_out
from shelfmate.llm.token_counts import TokenCountCache, TokenCounter
from shelfmate.llm.tokens import ids_to_bytes, tokenize, tokenizer_path
from shelfmate.llm.toxicity import ToxicityModel
from shelfmate.llm.url_filter import classify_urls
from shelfmate.sources.scratch import new_scratch_path
from shelfmate.sources.tables import load_table

# Minimum scores for classifying a document as high quality and as toxic, respectively.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

# Model context window size, in tokens.
CONTEXT_TOKENS = 4096

URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the documents table and configure the session's Arrow batch size for text processing."""
    set_default_arrow_batch_size(spark)
    return load_table(spark, sf_dir, "documents")


EXACT_COPIES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(load_documents(spark, sf_dir))


def byte_pair_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = load_documents(spark, sf_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_to_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def load_training_labels(
    spark: SparkSession, sf_dir: str, label_column: str
) -> DataFrame:
    """Load (doc_id, label) from one column of the labels table, excluding held-out documents."""
    return (
        load_table(spark, sf_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )


def toxicity_score(spark: SparkSession, sf_dir: str) -> Column:
    """Fit a toxicity model on the labelled documents and return its score for the ``text`` column."""
    docs = load_documents(spark, sf_dir)
    labels = load_training_labels(spark, sf_dir, "toxic")
    return ToxicityModel.fit(docs, labels).score("text")


def quality_score(spark: SparkSession, sf_dir: str) -> Column:
    """Fit a quality model on the labelled documents and return its score for the ``text`` column."""
    docs = load_documents(spark, sf_dir)
    labels = load_training_labels(spark, sf_dir, "quality")
    return QualityModel.fit(docs, labels).score("text")


def toxicity_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag."""
    return _predict(
        load_documents(spark, sf_dir), toxicity_score(spark, sf_dir), TOXICITY_THRESHOLD
    )


def quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    return _predict(
        load_documents(spark, sf_dir), quality_score(spark, sf_dir), QUALITY_THRESHOLD
    )


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class (five-word shingles, weighted Jaccard similarity >= 0.8)."""
    return near_duplicates(load_documents(spark, sf_dir))


TEXTS_WITHOUT_REPEATS_SQL = r"""
    WITH texts AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
    windows AS (
        SELECT doc_id, position, lines[position:position + 2] AS content
        FROM texts, unnest(range(1, len(lines) - 1)) AS starts(position)),
    later AS (
        SELECT doc_id, position FROM windows WHERE regexp_matches(array_to_string(content, ''), '\S')
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, position) > 1),
    covered AS (SELECT doc_id, list(DISTINCT position + step) AS gone FROM later, range(3) AS steps(step) GROUP BY 1)
    SELECT doc_id,
        if(gone IS NULL, text, coalesce(array_to_string(
            list_filter(lines, lambda line, number: NOT list_contains(gone, number)), chr(10)), '')) AS text,
        coalesce(len(gone), 0)::INTEGER AS removed_lines
    FROM texts LEFT JOIN covered USING (doc_id)
"""


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with duplicate three-line windows removed, and the number of lines removed."""
    docs = load_documents(spark, sf_dir).select("doc_id", "text")
    return remove_repeated_lines(docs).drop("removed_spans")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.95."""
    dedup_results = find_near_duplicate_vectors(load_table(spark, sf_dir, "embeddings"))
    return dedup_results.select(
        "vec_id", "n_links", "component_id", "kept", "component_size"
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters after three iterations, with inertia and a centroid checksum.

    Distances and inertia values that overflow 63 bits are null.
    """
    clustering = cluster_vectors(load_table(spark, sf_dir, "embeddings"))
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").try_cast("bigint").alias("cluster_inertia"),
        F.lit(clustering.inertia()).try_cast("bigint").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined = clustering.assignments.join(F.broadcast(clusters), "cluster")
    return joined.select(*clustering.assignments.columns, *clusters.columns[1:])


def document_token_counts(
    spark: SparkSession, sf_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Uses a new cache by default."""
    cache = TokenCountCache(spark, cache_dir or new_scratch_path(spark, "token-counts"))
    token_counts = cache.count(
        load_documents(spark, sf_dir),
        TokenCounter(tokenizer_path("piece_bpe_32k.model")),
    )
    return token_counts.rows.withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence, each with a checksum of its ids."""
    pieces = split_into_pieces(
        docs,
        tokenize("text", tokenizer_path("byte_bpe_50k.json")),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packing_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        document_pieces(load_documents(spark, sf_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Assemble packed pieces into sequences, padding each to full length unless its length is a power of two."""
    powers_of_two = [1 << exponent for exponent in range(SEQUENCE_TOKENS.bit_length())]
    return assemble_sequences(
        packed_pieces, SEQUENCE_TOKENS, END_OF_DOCUMENT, unpadded=powers_of_two
    )


URL_VERDICTS_SQL = f"""
    WITH rules AS (
        SELECT rule, verdict, split_part(rule, '/', 1) AS domain, rule[len(domain) + 1:] AS prefix
        FROM (VALUES {", ".join(map(str, URL_RULES))}) AS given(rule, verdict)),
    parts AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule. Unmatched URLs are allowed."""
    rules = spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, URL_RULES))} AS rules(rule, verdict)"
    )
    return classify_urls(
        load_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    ).drop("url")
