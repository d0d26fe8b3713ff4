"""Tests for ordered concatenation across Arrow batch boundaries and for a very large group."""

from __future__ import annotations

import random
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest

from duesight.operators.concatenation import concat_by_key
from tests.comparison import assert_same_rows

LONG_CHAT_SCRIPT = """
from duesight.operators.chats import transcripts
from duesight.session import build_session

spark = build_session("local[4]", {"spark.driver.memory": "1800m", "spark.sql.shuffle.partitions": "4"})
lines = spark.range(4_000_000).selectExpr(
    "7L AS loanmstid",
    "TIMESTAMP_NTZ'2026-06-30' - INTERVAL '0.5' SECOND * id AS messagedate",
    "lpad(id, 47, '.') AS content",
)
shown = ["line_count", "length(all_messages)", "substr(all_messages, 41, 7)", "right(all_messages, 2)"]
print(*transcripts(lines).selectExpr(*shown).collect()[0])
"""


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_groups_are_concatenated_in_order_across_batches(spark, settings, batch_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    choose = random.Random(1).choice
    texts = [None, "", "a", "B", " | ", "é\n\U0001f600"]
    skewed_keys = [0] * 9 + [*range(20)]
    rows = [
        (choose(skewed_keys), choose("xy"), choose(range(4)), choose(texts))
        for _ in range(150)
    ]
    groups = defaultdict(list)
    for number, letter, _, text in sorted((*row[:3], row[3] or "") for row in rows):
        groups[number, letter].append(text)
    df = spark.createDataFrame(
        rows, "number long, letter string, place int, said string"
    )
    actual = concat_by_key(df, ["number", "letter"], ["place"], "said", "+").collect()
    assert_same_rows(
        actual, [(*key, "+".join(items), len(items)) for key, items in groups.items()]
    )


def test_builds_200_mb_transcript_with_limited_heap():
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", LONG_CHAT_SCRIPT], cwd=repo_root, text=True, timeout=600
    )
    assert stdout.split()[-4:] == ["4000000", "199999997", "3999999", ".0"]
