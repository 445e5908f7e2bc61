"""Small test corpora and naive reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from staygrid.runtime import local_table

SYLLABLES = {
    "en": "th he in er an re on at tion wh".split(),
    "de": "sch ung ein ich keit zu pf ä ü ß".split(),
    "ja": "の に は を た が で て と し".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "a\x00b",
    "É é",
    "🏠 🏠",
    "12 34 !?",
    "x" * 70_000,
    "la " * 9_000,
]
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "id item key row size score shard slot matches n_hit length rank position spans digest".split()


def random_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 8
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    df = local_table(spark, rows, "doc_id bigint, text string").repartition(partitions)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in COLLIDING_COLUMN_NAMES), "1 AS `a.b`"
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def ascii_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = ascii_words(text, r"[^\x20\x09-\x0D]+")
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's component id (the minimum reachable id) and link count by checking all row index pairs."""
    components = [{row} for row in range(len(ids))]
    link_counts = [0] * len(ids)
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            link_counts[i] += 1
            link_counts[j] += 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    min_ids = (
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    )
    return list(zip(min_ids, link_counts))
