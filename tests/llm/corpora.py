"""Small test corpora and helpers for building them. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_df
from tradehall.llm.corpus import DOCUMENTS
from tradehall.table import Table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names the operators use internally, plus a dotted name that requires quoting.
CONFLICTING_COLUMNS = (
    *"doc identity content key row rows size label lot views score kept digest line dropped result spans".split(),
    *"shard slot position arc rank blob findings domain n_words copies target piece length bucket _salt a.b".split(),
)


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words mixed with a few frequent stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu ma ne pi ro su ta ve wi xo zé ñu".split()
    generated_words = [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0]
        for word in generated_words
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f\n",
    "one",
    "no break em\x1cfile\x85next \x00 😀 ÄÖ İ é",
    "x" * 100_000,
    prose(1, 40_000),
    prose(2),
    prose(2),
]

# The edge-case texts, then a row that is null except for its text, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "en", f"site{doc_id % 2}", text and len(text) or None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, prose(3), None, None, None),
    *[(2**40, prose(4), "de", "", 7)] * 2,
    (-1, prose(5), "en", "site0", 0),
    (-1, prose(6), "en", "site0", 0),
]


def make_document_rows(
    texts: Iterable[str | None], source: str = "site", first_id: int = 0
) -> list[tuple]:
    return [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def create_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, DOCUMENTS, rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def get_conflicting_values() -> tuple[str, ...]:
    return ("extra",) * len(CONFLICTING_COLUMNS)


def write_table(directory: Path, table: Table, rows: Iterable[Sequence]) -> str:
    pq.write_table(create_arrow_table(table, rows), directory / f"{table.name}.parquet")
    return str(directory)


def read_rows(directory: str, table: Table) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{directory}/{table.name}.parquet", columns=table.columns
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
