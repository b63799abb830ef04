"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "chunk",
    "shard",
    "slot",
    "score",
    "word",
    "row",
    "identity",
    "verdict",
    "dropped",
    "count",
)


def random_text(seed, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no long substring in common."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, num_changes: int, seed) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def make_df(spark, rows, partitions: int = 3, **types: pa.DataType):
    columns = list(zip(*rows, strict=True)) or [[]] * len(types)
    table = pa.table(
        [
            pa.array(values, dtype)
            for values, dtype in zip(columns, types.values(), strict=True)
        ],
        [*types],
    )
    return spark.createDataFrame(table).coalesce(partitions)


def make_documents_df(spark, rows, partitions: int = 3):
    """Create a DataFrame from (doc_id, text) rows, with extra columns that collide with internal column names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    return make_df(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        partitions,
        doc_id=pa.int64(),
        text=pa.string(),
        **extra_columns
    )


def sorted_rows(rows) -> list:
    return sorted((tuple(row) for row in rows), key=repr)
