"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "It's  we'll 　 'd ''s 12.5%\r\n\n x\x00 \x1c\x85",
    "<|endoftext|> <s></s> a<|endoftext|><|endoftext",
    "|>▁marked ▁▁ é É 漢字 😀👍🏽 �",
    " " * 70 + "-" * 300 + "a" * 300,
]

# Text fragments that tokenizers treat specially, randomly concatenated to build test inputs.
FRAGMENTS = [*" \n\r\t 　\x85\x1c'lersa1!.é漢😀▁\x00́", "   ", " " * 17]
FRAGMENTS += ["'s", "'re", "'ll", "the", "23", "---", "<|endoftext|>", "<|", "<s>"]


def generate_prose(rng: random.Random, num_words: int, words_per_line: int = 25) -> str:
    """Generate lines of random synthetic words."""
    syllables = [
        "an",
        "ber",
        "co",
        "di",
        "el",
        "fu",
        "ga",
        "his",
        "in",
        "lo",
        "mu",
        "ner",
        "ñé",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_edge_case_rows() -> list[tuple]:
    """Build (id, text) rows with null, empty, unusual and long texts, and null or duplicate ids."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000),
        *(generate_prose(rng, 20 * size) for size in range(1, 30)),
    ]
    rows = list(enumerate(texts, start=-2))
    return [*rows, rows[-1], (None, "no id"), (None, None)]


def create_corpus_df(spark: SparkSession, rows, extra_columns: str = "") -> DataFrame:
    """Create a documents DataFrame with up to three partitions, padding short rows with nulls.

    ``extra_columns`` lists space-separated columns to add, for testing name collisions.
    """
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows]
    )
    return docs_df.coalesce(3).withColumns(
        {name: F.lit("extra") for name in extra_columns.split()}
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def compute_crc(ids: list[int]) -> int:
    """Return the CRC-32 of token ids serialized as little-endian uint32 values."""
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents and labels tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in ("documents", "labels"):
            conn.read_parquet(str(Path(data_dir) / f"{table}.parquet")).to_view(table)
        return conn.sql(query).to_arrow_table()
