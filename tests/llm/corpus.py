"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

# Output and intermediate column names used by operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "fields",
    "bytes",
    "findings",
    "leaks",
    "own",
    "kept",
    "Rank",
    "a.b",
)


def random_text(seed, n_words, syllables="ba ko mi ru te lo sa ne di pu ga vo".split()):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows(first_id=1000):
    """Return null, empty, blank, non-ASCII and very long texts, duplicate rows and ids, and null ids."""
    duplicate_row = (first_id + 5, random_text("repeated", 120))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t "),
        (first_id + 3, "Ünï 😀 漢字 x \x00 <|endoftext|> é  It's.\r\n\n 12,5"),
        (first_id + 4, random_text("long", 30_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 5, random_text("same id", 90)),
        (None, random_text("no id", 80)),
        (None, None),
    ]


def make_documents_df(spark, rows, *, clashing=True):
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return (
        df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def sorted_row_reprs(rows):
    return sorted(map(repr, map(tuple, rows)))
