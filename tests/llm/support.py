"""Helpers for building synthetic corpora. All words, languages and insults are made up for these tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": ["ka", "tuk", "rik", "sko", "bre", "ulf", "hå", "gn"],
    "south": ["mi", "ñe", "lla", "dó", "pe", "zu", "cia", "vo"],
    "east": ["жи", "ба", "ну", "мол", "ди", "фэ", "тя", "шу"],
}
INSULTS = ("nitwit", "blockhead", "dolt", "oafish")


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


def generate_rare_insult_corpus() -> tuple[list, list, list[str]]:
    """Return synthetic documents, their labels and 1,500 synthetic insults, each just frequent enough to be learned."""
    rng = random.Random(0)
    words = list(
        dict.fromkeys(
            "".join(rng.sample("bdfghklmnprstvz", 7)) + "a" for _ in range(70_000)
        )
    )
    insults = words[:1500]
    neutral_words = words[1500:]
    texts = [f"{insult} {neutral_words.pop()}" for insult in insults * 6]
    labels = [(doc_id, int(doc_id < len(texts))) for doc_id in range(len(texts) + 6000)]
    texts += [" ".join(rng.sample(neutral_words, 12)) for _ in range(6000)]
    return list(enumerate(texts)), labels, insults


def rows_to_arrow(rows, schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, rows, schema_ddl: str = "doc_id bigint, text string"):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    return spark.createDataFrame(rows_to_arrow(rows, schema_ddl))


def with_conflicting_columns(df, *names: str):
    """Add columns of an incompatible type whose names collide with an operator's output or temporary columns."""
    return df.selectExpr(
        "*",
        *(f"array('stale') AS `{name}`" for name in (*names, "computed", "odd.name")),
    )


def write_tables(data_dir: Path, **tables: tuple[list, str]) -> str:
    for name, (rows, schema_ddl) in tables.items():
        pq.write_table(rows_to_arrow(rows, schema_ddl), data_dir / f"{name}.parquet")
    return str(data_dir)
