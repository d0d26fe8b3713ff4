"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns. See each
stage's operator for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesight.llm.decontamination import find_contamination
from duesight.llm.frames import ColumnPassthrough
from duesight.llm.near_dedup import drop_near_duplicates
from duesight.llm.packing import pack_documents
from duesight.llm.quality import judge_quality
from duesight.llm.queries import PACKED_END_ID, read_table
from duesight.llm.sanitisation import sanitise
from duesight.llm.tokenization import vocabulary_path
from duesight.operators.relational import with_columns
from duesight.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    passthrough = ColumnPassthrough(docs, "text")
    return passthrough.finish(judge_quality(passthrough.rows).filter("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping one lowest-id row per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    passthrough = ColumnPassthrough(docs, "doc_id", "text")
    flagged = find_contamination(
        passthrough.rows, read_table(spark, sf_dir, "benchmark")
    )
    return passthrough.finish(flagged.filter("NOT contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in each document's text and recompute ``n_chars`` if the column is present."""
    passthrough = ColumnPassthrough(docs, "doc_id", "text", "n_chars")
    length = "cast(length(sanitised_text) AS bigint)"
    return passthrough.finish(
        with_columns(sanitise(passthrough.rows), text="sanitised_text", n_chars=length)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return chunks of token ids with their positions in 1,024-token sequences."""
    return pack_documents(docs, vocabulary_path(), PACKED_END_ID)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, writing each result as Parquet and reading it back."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.conclude(stage(spark, docs, sf_dir), name)
    return docs
