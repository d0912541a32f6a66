"""Small test corpora built entirely from synthetic words."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Synthetic placeholders for insults.
TOXIC_WORDS = ("zorgwit", "zorglump", "blaxhead")

_SYLLABLES = (
    "an",
    "be",
    "ci",
    "do",
    "él",
    "fu",
    "ga",
    "hi",
    "ko",
    "lu",
    "me",
    "nö",
    "pa",
    "ri",
    "su",
    "te",
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, n_lines: int) -> str:
    return "\n".join(
        " ".join(words(rng, rng.randint(8, 25))).capitalize() + "."
        for _ in range(n_lines)
    )


def add_toxic_words(rng: random.Random, text: str) -> str:
    tokens = text.split(" ")
    for _ in range(2 + len(tokens) // 50):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def corrupt_text(rng: random.Random, text: str) -> str:
    """Apply one random corruption: uppercase with exclamation marks, pipe separators or repeated words."""
    repeated = re.sub(r"\S+ ", lambda match: match[0] * 6, text)
    return rng.choice(
        [text.replace(" ", "!! ").upper(), text.replace(" ", " | "), repeated]
    )


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    edited = list(tokens)
    for position in rng.sample(range(len(tokens)), n_edits):
        edited[position] = f"x{rng.getrandbits(40)}"
    return edited


def make_labelled_corpus(count: int, seed: int = 0) -> list[tuple[int, str, int, int]]:
    """Generate labelled rows (doc_id, text, quality, toxic)."""
    rng, docs = random.Random(seed), []
    for doc_id in range(count):
        is_high_quality = rng.random() < 0.75
        is_toxic = rng.random() < 0.2
        text = generate_text(rng, rng.randint(2, 9))
        text = text if is_high_quality else corrupt_text(rng, text)
        docs.append(
            (
                doc_id,
                add_toxic_words(rng, text) if is_toxic else text,
                int(is_high_quality),
                int(is_toxic),
            )
        )
    return docs


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def collect_sorted(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
