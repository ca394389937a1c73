"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "copy",
    "block",
    "doc",
    "cut",
    "spans",
    "kept",
    "words",
    "offset",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "12 34 !?",
    "😀\0\u00a0é\u2028",
    "x" * 70_000,
    "ab " * 9_000,
]


def table(spark, rows, ddl, num_partitions=3):
    column_names = [column.split()[0] for column in ddl.split(", ")]
    arrow_schema = spark.createDataFrame([], ddl).limit(0).toArrow().schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, ddl).coalesce(num_partitions)


def make_documents(spark, rows):
    """Build documents from (id, text) pairs, with extra columns to expose name collisions."""
    docs = table(spark, rows, "doc_id long, text string")
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def generate_words(seed, num_words, syllables="ba de ki lo mu na pe ri so tu"):
    """Generate a list of synthetic words from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def apply_random_edits(words, num_edits, seed):
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or replacements."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, words[index]]]
        )
    return words
