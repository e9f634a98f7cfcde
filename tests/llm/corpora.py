"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.building import DataFactory

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "version",
    "spans",
    "start",
    "digest",
    "node",
    "count",
    "score",
    "ids",
    "a.b",
)

EDGE_CASE_DOCS: list[Doc] = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "one"),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (904, "a row that is there twice"),
    (904, "a row that is there twice"),
    (905, "two texts under one id"),
    (905, "and this is the other"),
    (-(2**63), "nul\0byte, no\u00a0break, 日本語 and 🙂"),
    (2**63 - 1, "ÉCOLE école\vTab\fFeed\r\n"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdeféß"
) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = split_words(
            generate_text(rng, rng.randint(0, 1))
        )
    return " ".join(words)


def generate_repetitive_docs(seed: int) -> list[Doc]:
    """Generate a corpus with heavily repeated content.

    It includes exact and near duplicates, a passage shared by a third of the rows, periodic texts
    and one very long text.
    """
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 70)
    base_text = generate_text(rng, 400)
    texts = [
        f"{generate_text(rng, n % 40)} {shared_passage} {generate_text(rng, n % 7)}"
        for n in range(60)
    ]
    texts += [apply_random_edits(rng, base_text, n) for n in range(25)]
    texts += [base_text[n * 37 : n * 37 + 150 + 3 * n] for n in range(40)]
    texts += [generate_text(rng, 50)] * 30 + [generate_text(rng, 60) for _ in range(20)]
    texts += [
        "a" * 70_000,
        "ab " * 900,
        "x y z " * 9,
        shared_passage.replace(" ", "\n "),
    ]
    texts += [f"{generate_text(rng, 40_000)} {base_text[500:1200]}"]
    ids = rng.sample(range(800), len(texts))
    duplicate_doc = (906, generate_text(rng, 45))
    null_id_text = generate_text(rng, 45)
    return [
        *zip(ids, texts, strict=True),
        duplicate_doc,
        duplicate_doc,
        (None, null_id_text),
        (907, null_id_text),
        *EDGE_CASE_DOCS,
    ]


def documents(factory: DataFactory, docs: list[Doc]) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    df = factory.frame("doc_id bigint, text string", docs)
    return df.select(
        "*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls last, matching :func:`tests.comparing.rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
