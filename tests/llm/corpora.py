"""Builders for small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.session import create_local_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "block row count size start tokens kept position rate copies id _slice".split()
)


def generate_words(
    rng: Random, count: int, alphabet: str = "abcdeéfghijk"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[index : index + num_removed] = generate_words(rng, num_added)
    return words


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short, repetitive, Unicode and very long texts, with duplicates."""
    long_text = " ".join(generate_words(Random(99), 30_000))
    unicode_text = "Ünï\x00code 😀\tand\r\nline\x0bends\x0c  " * 12
    return [
        None,
        "",
        " \n\t ",
        "one",
        "ONE",
        "a" * 700,
        "la di " * 200,
        unicode_text,
        long_text,
        long_text,
        None,
    ]


def documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra columns to test name conflicts."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_documents_df(spark, list(rows))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
