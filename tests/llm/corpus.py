"""Synthetic test documents and a pure-Python reference for the operators' word tokenization."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " two words ",
    "ÉCOLE École école İ ΟΔΟΣ é ́x",
    "no break wide\u0085next line",
    "😀 \x00 \x01 x\x01 it's <|endoftext|> <|ENDOFTEXT|> 1234",
]


def words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)

    def make_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(
            "ba do fi gu ke lo mi na ru ta".split()[int(digit)]
            for digit in str(word_id)
        )

    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(make_word() + separator for separator in separators)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0, coalesced to three partitions."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in names})


def connect_to_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "labels", "pages", "embeddings", "conversations"):
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def load_document_texts(data_dir: str) -> dict[int, str]:
    return dict(
        connect_to_corpus(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
