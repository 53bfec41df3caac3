"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "key row id line lines start words size group number rank node root spans cut found peers digest".split()
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "Ünï cödé 漢字 😀 \x00 İstanbul ΟΔΟΣ é ́x"),
    (9006, "a row that is given twice"),
    (9006, "a row that is given twice"),
    (9007, "two texts share this id"),
    (9007, "and this is the other of them"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "the smallest id of all"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, with extra columns to expose name collisions."""
    return (
        frame(spark, DOCUMENT_SCHEMA, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
        .coalesce(3)
    )


def random_text(seed: object, num_words: int) -> str:
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase + "é"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_word(text: str, index: int, replacement: str) -> str:
    """Return the text with the word at ``index`` replaced."""
    words = text.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows: Iterable) -> list:
    """Sort rows deterministically so they can be compared as multisets."""
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def min_id_per_component(
    ids: Sequence[int | None], labels: Sequence[int]
) -> list[int | None]:
    """Return the smallest non-null ID in each item's component, or None if there is none."""
    return [
        min(
            (
                item_id
                for item_id, item_label in zip(ids, labels)
                if item_label == label and item_id is not None
            ),
            default=None,
        )
        for label in labels
    ]
