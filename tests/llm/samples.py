"""Small test corpora for the text operators. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
import struct
import zlib
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from duesight.llm.tokenization import DEFAULT_VOCABULARY, vocabulary_path
from tests.comparison import get_data_dir

Row = tuple[int | None, str | None]

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = ["ka", "lo", "mi", "ne", "tu", "ré", "shi", "ван", "pa", "do", "Ber", "un"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_article(seed: int, lines: int = 6) -> str:
    """Generate synthetic sentences that pass the quality filters."""
    line_seeds = range(seed + 1, seed + lines + 1)
    return "\n".join(
        f"The {generate_text(n, 6)} of the {generate_text(10**6 + n, 3)} and a."
        for n in line_seeds
    )


def replace_random_words(text: str, seed: int, edits: int) -> str:
    """Return ``text`` with ``edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build rows covering null, empty, blank and long texts, duplicate rows and ids, and null ids."""
    duplicate_text = generate_text(900, 60)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        (9003, "one"),
        (9004, "no\u00a0break \u2003 wide \x00 nul \U0001f600 smile"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, f"{generate_text(901, 50)} {generate_text(902, 45)}"),
        (9006, f"{generate_text(902, 45)}\n{generate_text(903, 20)}"),
        (None, f"{generate_text(904, 10)} {generate_text(901, 50)}"),
        (None, None),
        (-7, generate_text(905, 40_000)),
        (9007, "x" * 3000),
    ]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def load_dataset_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(
        f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[column].to_pylist() for column in columns)))


def find_true_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open spans of consecutive true values in ``flags``."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def library(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def encode_with_reference_tokenizer(
    text: str | None, end_id: int, name: str = DEFAULT_VOCABULARY
) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def compute_checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
