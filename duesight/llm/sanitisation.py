"""Redact PII and the terms that disclose it, using only DataFrame functions.

Masking an address is of little use if the name that always appears next to it remains. Following Sánchez
and Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), every direct
identifier is a protected entity ``c``, and a term ``t`` discloses the fraction

    PMI(c, t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

of its information. Here ``p(c)`` is the fraction of all documents that mention ``c``, and ``p(c | t)`` is the
fraction of the documents containing ``t`` in which the two *co-occur*: at any distance, but with no other
identifier between them.

By that measure alone, any word that occurs only once in the corpus would fully disclose an identifier in its
document. The score is therefore scaled by a confidence, ``evidence / (evidence + doubt)``, where ``doubt``
is a smoothing constant. Each distinct word distance ``d`` at which the two co-occur adds ``1 / d`` to the
evidence. One adjacent co-occurrence thus counts as much as many distant ones, and duplicate passages count once.

A term that reaches the disclosure threshold is generalised to its prefix if that is safe by the same measure,
and is redacted otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.values import literal
from duesight.llm.frames import (
    DOCUMENT_KEY,
    ColumnPassthrough,
    join_counts,
    count_by_key,
    prefilter_by_keys,
    require,
    salted_join,
)
from duesight.llm.identifiers import MENTIONS
from duesight.llm.span_expressions import (
    fixed_width_substring,
    to_fixed_width,
    let,
    find_matches,
    replace_spans,
    prefix_scan,
)
from duesight.operators.relational import aggregate, with_columns, project
from duesight.scratch import Scratch

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
STEM_CHARS = 3

_KEY_COLUMNS = list(DOCUMENT_KEY)
# Evidence is summed as fixed-point integers at this scale, so that the sum does not depend on row order.
_EVIDENCE_SCALE = 10**17


def sanitise(
    documents: DataFrame, max_disclosure: float = 0.8, doubt: float = 0.075
) -> DataFrame:
    """Find and mask the identifiers in each text, along with the terms that disclose them.

    A term is sanitised throughout the documents that mention an identifier if its disclosure score for that
    identifier is at least ``max_disclosure``. With the default ``doubt``, a name that occurs only once reaches
    the threshold from up to three words away. A document without an identifier is never changed, and with a
    ``max_disclosure`` of 1 only identifiers are masked.

    Adds ``spans`` and ``sanitised_text``. A span has ``kind`` (email, ip, card, phone or term, in that
    order), ``start`` and ``end`` in code points, and a ``replacement`` such as ``<EMAIL>``, ``Mar*`` or
    ``<TERM>``. Spans of different kinds may overlap, in which case they are merged for replacement.

    A null text has no spans and stays null. Every row counts towards the statistics, including
    duplicates, and its result does not depend on its id.
    """
    require(0 < max_disclosure <= 1, "max_disclosure must be above 0 and at most 1")
    require(doubt > 0, "doubt must be positive")
    passthrough = ColumnPassthrough(documents, "doc_id", "text")
    scratch = Scratch(documents.sparkSession)
    keyed = with_columns(passthrough.rows, **DOCUMENT_KEY)

    pii_documents = scratch.save(_find_documents_with_identifiers(keyed), "mentions")
    pairs = scratch.save(
        _find_confident_pairs(pii_documents, max_disclosure, doubt, scratch), "pairs"
    )
    risky_pairs = _compute_disclosures(keyed, pairs, scratch).filter(
        f"disclosure >= {literal(max_disclosure)}"
    )
    risky_terms = scratch.conclude(
        _find_risky_terms(pii_documents, scratch.save(risky_pairs, "risks")),
        "risky-terms",
    )

    annotated = with_columns(
        keyed.join(risky_terms, _KEY_COLUMNS, "left"),
        spans=f"concat({_identifier_mask_spans()}, {_term_spans()})",
    )
    return passthrough.finish(
        annotated, spans="spans", sanitised_text=replace_spans("text", "spans")
    )


def _stem(term: str) -> str:
    """Build SQL that generalises ``term`` to its prefix plus ``*``, leaving short terms unchanged."""
    return f"if(length({term}) > {STEM_CHARS}, concat(left({term}, {STEM_CHARS}), '*'), {term})"


def _extract_words(text: str) -> str:
    return f"regexp_extract_all(lower({text}), {literal(TERM_PATTERN)}, 0)"


def _hash_terms_and_stems(words: DataFrame) -> DataFrame:
    """Explode ``word`` into hashed ``term`` rows: one for the word and one for its stem, if any."""
    word_hash = "xxhash64(word)"
    stem_hash = f"xxhash64({_stem('word')})"
    terms = f"if(length(word) > {STEM_CHARS}, array({word_hash}, {stem_hash}), array({word_hash}))"
    return with_columns(words, term=f"explode({terms})").drop("word")


def _explode_distinct_terms(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and a hashed ``term`` for each distinct word and stem in each document."""
    terms = let(
        f"""array_union(
            transform(words, word -> xxhash64(word)),
            transform(words, word -> xxhash64({_stem("word")}))
        )""",
        words=f"array_distinct({_extract_words('text')})",
    )
    return project(documents, *columns, term=f"explode({terms})")


def _find_documents_with_identifiers(documents: DataFrame) -> DataFrame:
    """Return rows containing PII, with ``entities`` in text order and the surrounding text as ``stretches``."""
    sorted_mentions = "sort_array(transform(found, mention -> struct(mention.start, mention.end, mention.entity)))"
    segments = let(
        f"zip_with(starts, ends, (start, end) -> {fixed_width_substring('wide', 'start', 'greatest(start, end)')})",
        wide=to_fixed_width("text"),
        starts=f"concat(array(0), {prefix_scan('mentions.end', '(far, stop) -> greatest(far, stop)')})",
        ends="concat(mentions.start, array(length(text)))",
    )
    # Use a generator: a filter would be pushed down below the identifier search, evaluating it twice.
    matched = with_columns(
        documents, found=f"explode(filter(array({MENTIONS}), each -> size(each) > 0))"
    )
    return project(
        with_columns(matched, mentions=sorted_mentions),
        *_KEY_COLUMNS,
        "text",
        row_no="monotonically_increasing_id()",
        entities="mentions.entity",
        stretches=segments,
    )


def _explode_entities(pii_documents: DataFrame) -> DataFrame:
    return project(pii_documents, "row_no", entity="explode(array_distinct(entities))")


def _find_confident_pairs(
    pii_documents: DataFrame, min_confidence: float, doubt: float, scratch: Scratch
) -> DataFrame:
    """Return (``entity``, ``term``) pairs whose ``confidence`` is at least ``min_confidence``.

    ``together`` counts the documents in which the pair co-occurs. Confidence is an upper bound on
    disclosure, so no other pair can reach the threshold.
    """

    def confidence_expr(evidence: str) -> str:
        return f"1 - {literal(doubt)} / ({evidence} + {literal(doubt)})"

    contexts = """transform(entities, (entity, place) -> array(
        struct(entity AS entity, true AS leads, stretches[place] AS stretch),
        struct(entity AS entity, false AS leads, stretches[place + 1] AS stretch)))"""
    contexts = pii_documents.selectExpr("row_no", f"inline(flatten({contexts}))")
    entity_counts = scratch.save(
        count_by_key(_explode_entities(pii_documents), "entity"), "entities"
    )
    contexts = join_counts(
        contexts, entity_counts, "entity", salt="row_no", how="inner"
    )
    words_by_distance = let(
        "if(leads, reverse(words), words)", words=_extract_words("stretch")
    )
    words = contexts.selectExpr(
        "row_no",
        "entity",
        "weight",
        f"posexplode({words_by_distance}) AS (words_between, word)",
    )
    # An entity that appears in only one document gets all its evidence from one distance, so prune early.
    candidates = words.filter(
        f"weight > 1 OR {confidence_expr('1 / (words_between + 1)')} >= {literal(min_confidence)}"
    )
    group_keys = ["entity", "weight", "term"]
    cooccurrences = aggregate(
        _hash_terms_and_stems(candidates),
        ["row_no", *group_keys],
        distance="min(words_between) + 1",
    )
    pairs = aggregate(
        cooccurrences,
        group_keys,
        together="count(*)",
        confidence=confidence_expr(
            f"sum(DISTINCT {_EVIDENCE_SCALE} div distance) / {_EVIDENCE_SCALE}"
        ),
    )
    return pairs.filter(f"confidence >= {literal(min_confidence)}").withColumnRenamed(
        "weight", "with_entity"
    )


def _compute_disclosures(
    documents: DataFrame, pairs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each pair's ``disclosure`` score, and its term's document frequency as ``weight``."""
    candidate_terms = scratch.save(count_by_key(pairs, "term"), "terms")
    doc_frequencies = count_by_key(
        prefilter_by_keys(_explode_distinct_terms(documents), candidate_terms, "term"),
        "term",
    )
    joined = salted_join(
        pairs, doc_frequencies, "term", weights=candidate_terms, salt="entity"
    )
    information_content = f"ln({documents.count()} / with_entity)"
    return with_columns(
        joined,
        disclosure=f"confidence * (1 - try_divide(ln(weight / together), {information_content}))",
    )


def _find_risky_terms(pii_documents: DataFrame, risky_pairs: DataFrame) -> DataFrame:
    """Collect the terms and stems in each document that disclose an entity in the same document."""
    term_counts = risky_pairs.select("term", "weight").distinct()
    terms = _explode_distinct_terms(pii_documents, *_KEY_COLUMNS, "row_no")
    candidate_terms = join_counts(
        terms, term_counts, "term", salt="row_no", how="left_semi"
    )
    candidate_pairs = salted_join(
        candidate_terms, risky_pairs, "term", weights=term_counts, salt="row_no"
    )
    matched_pairs = candidate_pairs.join(
        _explode_entities(pii_documents), ["row_no", "entity"], "left_semi"
    )
    return aggregate(matched_pairs, _KEY_COLUMNS, risky="collect_set(term)")


def _span_struct(kind: str, source: str, replacement: str) -> str:
    return (
        f"struct({kind} AS kind, {source}.start AS start, {source}.end AS end, "
        f"{replacement} AS replacement)"
    )


def _identifier_mask_spans() -> str:
    mask = _span_struct(
        "mention.kind", "mention", "concat('<', upper(mention.kind), '>')"
    )
    return f"transform({MENTIONS}, mention -> {mask})"


def _term_spans() -> str:
    def is_risky(term: str) -> str:
        return f"array_contains(risky, xxhash64({term}))"

    term = "lower(word.value)"
    replacement = f"if({is_risky(_stem(term))}, '<TERM>', {_stem('word.value')})"
    risky_words = (
        f"filter({find_matches('text', TERM_PATTERN)}, word -> {is_risky(term)})"
    )
    spans = f"transform({risky_words}, word -> {_span_struct(literal('term'), 'word', replacement)})"
    return f"if(risky IS NULL, array(), {spans})"
