"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "row key kept size score cell block text_hash position count words weight pool cut labels start".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu shel va dor pi nes ga bru".split()
    words = []
    for _ in range(num_words):
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if rng.random() < 0.3
            else pseudo_word
        )
        word = word.capitalize() if not words or "." in words[-1] else word
        words.append(word + rng.choices([" ", ". ", ".\n"], [88, 10, 2])[0])
    return "".join(words).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with generated tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, "en", *(rest or ["web"]), None if text is None else len(text))
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(data_dir / f"{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)


# Covers nulls in every column, empty, blank, very long and non-ASCII text, duplicate rows and boundary doc_ids.
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c ", "a"),
    (4, prose(4, 60_000), "b"),
    (5, "Ünï çode   ТЕКСТ 文字 😀 Kelvin İ\x00\x1c .\n\n  tail  ", None),
    (6, prose(6, 80), "b"),
    (6, prose(6, 80), "b"),
    (7, prose(7, 40), ""),
    (7, prose(8, 30), "a"),
    (None, prose(9, 50), "a"),
    (None, prose(10, 50), None),
    (-(2**63), "one", "Z"),
    (2**63 - 1, "One  two", "é"),
]
