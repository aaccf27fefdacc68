"""Helpers for building small synthetic test corpora."""

import random

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "result",
    "path",
    "run",
    "split",
    "ticket",
    "lines",
    "cut",
    "text_hash",
    "_metadata",
    "_salt",
    "a.b",
)


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


def random_text(seed, n_words):
    return " ".join(random_words(seed, n_words))


def with_substitutions(text, positions):
    return " ".join(
        f"changed{pos}x{sum(positions)}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def corpus(spark, rows):
    """Create a DataFrame from texts, which get sequential ids, or from ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], SCHEMA).coalesce(
        2
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
