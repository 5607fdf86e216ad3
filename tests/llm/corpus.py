"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def build_shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def generate_text(seed, num_words):
    """Generate text from synthetic words and English stop words, with random sentence and line breaks."""
    rng = random.Random(seed)

    def generate_word():
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0]
        for _ in range(num_words)
    ).strip()


def mutate_words(text, num_changes, seed):
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def generate_tokenizer_edge_cases(count):
    """Generate random strings that exercise the boundary cases of a tokenizer's split pattern."""
    rng = random.Random(count)
    fragments = [
        *"  \n\t''.!aZ19é漢😀—\xa0\x85\x1c\u2003\u3000\u0301²_",
        "s",
        "ll",
        "re",
        " the",
        "ing",
        "\r\n",
    ]
    # This letter is only assigned in the newest Unicode versions.
    fragments.append("\U000323b0")
    return ["".join(rng.choices(fragments, k=n % 25)) for n in range(count)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    " Ünï çödé  ÉÈ 漢字 😀😀 next\x85line\x00nul\x1cend ",
    "it's  they'll   'Re <|endoftext|> 12,345.6\n\n\n  x\t\ty  ",
    "z" * 30_000,
    "same same same same same same",
    "same same same same same same",
    generate_text("long", 40_000),
]

# Includes IDs that are null, duplicated, negative or too large to represent exactly as a double.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (3, "a"),
    (3, "b"),
    (-5, "low"),
    (2**62 + 1, "far"),
    (2**62, "up"),
]


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))


def create_documents_df(spark, rows, clashing=()):
    """Create a (doc_id, text) DataFrame with three partitions, adding ``clashing`` columns to test name collisions."""
    rows = list(rows)
    table = pa.table(
        [[r[0] for r in rows], [r[1] for r in rows]],
        pa.schema({"doc_id": "int64", "text": "string"}),
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("other") for name in clashing})
    )


def collect_row_counts(df, *columns):
    """Collect rows into a Counter for order-independent comparison."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
