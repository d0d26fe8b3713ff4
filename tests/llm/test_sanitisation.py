"""Tests for PII detection and disclosure risk against regex, hand-computed and Python references.

All names, addresses and numbers in these tests are synthetic.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log

import pytest
import regex

from duesight.llm import queries
from duesight.llm.sanitisation import TERM_PATTERN, sanitise
from tests.comparison import assert_same_rows, get_data_dir
from tests.llm.samples import (
    documents,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
    load_dataset_rows,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    weighted_digits = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted_digits) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> tuple[tuple[str, int, int], ...]:
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def mask_pii(text: str | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_pii_spans(text), key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def forms(word: str) -> set[str]:
    return {word, word[:3] + "*" * (len(word) > 3)}


def distances(text: str) -> dict[tuple, int]:
    """Return the minimum word distance for each entity-term pair with no identifier in between."""
    spans = sorted(find_pii_spans(text), key=lambda span: span[1:])
    min_distances = {}
    cursor = 0
    for (kind, start, end), next_start in zip(
        spans, [*(span[1] for span in spans[1:]), len(text)]
    ):
        value = text[start:end].lower()
        entity = kind, (
            value if kind in ("email", "ip") else tuple(extract_digits(value))
        )
        preceding_words = regex.findall(TERM_PATTERN, text[cursor:start].lower())
        cursor = max(cursor, end)
        min_distances[entity, None] = 0
        for context_words in (
            reversed(preceding_words),
            regex.findall(TERM_PATTERN, text[cursor:next_start].lower()),
        ):
            for distance, word in enumerate(context_words, start=1):
                for term in forms(word):
                    min_distances[entity, term] = min(
                        distance, min_distances.get((entity, term), distance)
                    )
    return min_distances


def brute_force_term_spans(texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Return the spans of high-risk terms in each text by scoring every entity-term pair."""
    doc_frequency = Counter()
    for text in texts:
        doc_frequency.update(
            set().union(*map(forms, regex.findall(TERM_PATTERN, text.lower())))
        )
    distances_per_text = list(map(distances, texts))
    cooccurrences = defaultdict(list)
    for min_distances in distances_per_text:
        for pair, distance in min_distances.items():
            cooccurrences[pair].append(distance)
    risky_terms_by_entity = defaultdict(set)
    for (entity, term), pair_distances in cooccurrences.items():
        if term is not None:
            evidence = sum(1 / distance for distance in set(pair_distances))
            disclosure = 1 - log(doc_frequency[term] / len(pair_distances)) / log(
                len(texts) / len(cooccurrences[entity, None])
            )
            if disclosure * evidence / (evidence + 0.075) >= 0.8:
                risky_terms_by_entity[entity].add(term)
    spans = []
    for text, min_distances in zip(texts, distances_per_text):
        risky_terms = set().union(
            *(
                risky_terms_by_entity[entity]
                for entity, term in min_distances
                if term is None
            )
        )
        words = regex.finditer(TERM_PATTERN, text)
        spans.append(
            [("term", *word.span()) for word in words if word[0].lower() in risky_terms]
        )
    return spans


def test_pii_detection_matches_regex_reference(spark):
    fragments = [*"@.-_+ (9a\n\U0001f600\ufeff", "a@b.c", "10.0.255.", "256", "007"]
    fragments += ["+1 555", "4111 1111 1111 1111"]
    rng = random.Random(4)
    texts = [
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)),
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 0000000000001.2.3.4 +1234567 +12345678 4111111111111112",
        " ".join(f"é{n}@x.test" for n in range(3000)),
        f"{'1-' * 30_000} a@{'b.' * 30_000}c",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = sanitise(documents(spark, rows), max_disclosure=1)
    assert_same_rows(
        [
            (row.doc_id, tuple(span[:3] for span in row.spans), row.sanitised_text)
            for row in result_df.collect()
        ],
        [(doc_id, find_pii_spans(text), mask_pii(text)) for doc_id, text in rows],
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_high_risk_terms_are_generalised_or_redacted(spark):
    filler = generate_text(1, 40)
    texts = [
        "write to Marwenna Zyxt at mz@mail.test today",
        "the desk of Marwenna Zyxt: MZ@mail.test",
        "ask marwenna ZYXT, mz@mail.test",
        f"Zyxt spoke. {filler} mz@mail.test",
        "Marwenna has no address here",
        # Duplicate passages count as one co-occurrence, too little evidence to flag a term this distant.
        *["Quorl at the desk of the market 10.1.2.3"] * 5,
        "Ulbrecht today, ask Ottoline Vesk at ov@mail.test",
        *(
            f"ask the desk of the market, write to {i} today at {filler}"
            for i in range(100)
        ),
    ]
    results_by_id = {
        row.doc_id: row
        for row in sanitise(documents(spark, list(enumerate(texts)))).collect()
    }
    assert [results_by_id[i].sanitised_text for i in range(len(texts))] == [
        "write to Mar* <TERM> at <EMAIL> today",
        "the desk of Mar* <TERM>: <EMAIL>",
        "ask mar* <TERM>, <EMAIL>",
        f"<TERM> spoke. {filler} <EMAIL>",
        texts[4],
        *["Quorl at the desk of the market <IP>"] * 5,
        "Ulbrecht today, ask <TERM> <TERM> at <EMAIL>",
        *texts[11:],
    ]
    assert [span[:3] for span in results_by_id[0].spans] == [
        ("email", 26, 38),
        ("term", 9, 17),
        ("term", 18, 22),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_many_distant_cooccurrences_reach_disclosure_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("duesight.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [
        *(
            f"Often {'and ' * (40 + i)} 10.0.0.1 or +1 555 0100 199 x@y.test"
            for i in range(20)
        ),
        *(f"Twice {'and ' * (40 + i)} 10.0.0.2" for i in range(2)),
        *["and or"] * 200,
    ]
    actual = sorted(sanitise(documents(spark, list(enumerate(texts)))).collect())
    spans = [[span[:3] for span in row.spans if span.kind == "term"] for row in actual]
    assert (
        spans == brute_force_term_spans(texts) == [[("term", 0, 5)]] * 20 + [[]] * 202
    )


def test_personal_data_query(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data(spark, get_data_dir("sf0.01")).collect()
    }
    rows = load_dataset_rows("documents", "doc_id", "text")
    assert len(results_by_id) == len(rows)
    term_spans_per_text = brute_force_term_spans([text for _, text in rows])
    assert any(term_spans_per_text)
    for (doc_id, text), term_spans in zip(rows, term_spans_per_text):
        pii_spans, row = find_pii_spans(text), results_by_id[doc_id]
        formatted_spans = ",".join(":".join(map(str, span)) for span in pii_spans)
        assert [row[f"n_{kind}"] for kind in PII_PATTERNS] == [
            formatted_spans.count(kind) for kind in PII_PATTERNS
        ]
        assert row.base_sha256 == sha256(formatted_spans.encode()).hexdigest()
        assert row.spans == ",".join(
            ":".join(map(str, span)) for span in [*pii_spans, *term_spans]
        )
