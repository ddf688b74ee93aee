"""Synthetic texts and vectors, and brute-force reference results."""

import random
from collections.abc import Iterable

import numpy as np

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def words(count: int, seed: object) -> list[str]:
    """Generate seeded random words that are very unlikely to repeat."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=7)) for _ in range(count)
    ]


def make_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def replace_words(
    original: list[str], positions: Iterable[int], seed: object
) -> list[str]:
    positions, replacements = set(positions), words(len(original), ("edit", seed))
    return [
        replacements[i] if i in positions else word for i, word in enumerate(original)
    ]


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    noise = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components, edges = {vertex: vertex for vertex in ids}, list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
