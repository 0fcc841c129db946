"""Small test corpora with synthetic words and languages."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stubmill.llm.tokens import TOKEN, resolve_vocabulary_path
from stubmill.session import create_local_df

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ein ber zu ge ö ach".split(),
    "cc": "eau oi que ré ent ai ç les".split(),
    "dd": "да но ви ст ра ко ли жу".split(),
}

# Null, empty, blank, non-alphabetic and very long texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "12 + 34 = 46"),
    (
        5,
        "It's Été,  ΟΔΟΣ 漢字 🎫\u00a0e\u0301\x00 <|endoftext|> a^b ^ aaaaaaa.\n\n  Done ",
    ),
    (6, "the same row twice"),
    (6, "the same row twice"),
    (7, "one text of this id"),
    (7, "another text under that id"),
    (None, "a text without an id"),
    (-(2**62), " ".join(f"long{i % 977} text," for i in range(40_000))),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc row text_hash fingerprint score ids length position line_no template dropped bucket group".split()


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return create_local_df(spark, rows, schema).withColumns(
        {name: lit("kept") for name in CONFLICTING_COLUMNS}
    )


def get_vocabulary_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies.")
    return resolve_vocabulary_path(name)


def pack_token_ids(token_ids: Iterable[int]) -> bytes:
    return np.array(list(token_ids), TOKEN).tobytes()


def write_corpus(output_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)
