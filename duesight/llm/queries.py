"""Predefined jobs over a directory of ``documents``, ``pages``, ``benchmark`` and ``labels`` Parquet tables.

Each job applies one operator to a whole table and returns counts and checksums instead of the full
output, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesight.llm.decontamination import find_contamination
from duesight.llm.filter_audit import audit_filter_orders, judge_by_filters
from duesight.llm.frames import ColumnPassthrough
from duesight.llm.identifiers import IDENTIFIER_KINDS
from duesight.llm.near_dedup import group_near_duplicates
from duesight.llm.packing import pack_documents
from duesight.llm.page_differencing import extract_main_text
from duesight.llm.periodic_runs import find_periodic_runs
from duesight.llm.quality import judge_quality
from duesight.llm.sanitisation import sanitise
from duesight.llm.suffix_array_dedup import remove_repeated_bytes
from duesight.llm.suffix_tree_dedup import remove_repeated_words
from duesight.llm.token_store import TokenStore
from duesight.llm.tokenization import vocabulary_path
from duesight.llm.url_filter import UrlRule, filter_urls
from duesight.operators.relational import aggregate, with_columns, lookup_join, project
from duesight.session import new_work_folder

PACKED_END_ID = 2
STORED_END_ID = 0

SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _total_span_length(spans_col: str) -> str:
    return f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report the removals per document."""
    return project(
        remove_repeated_bytes(read_table(spark, data_dir, "documents")),
        "doc_id",
        n_bytes=f"octet_length(kept_bytes) + {_total_span_length('removed')}",
        n_removed=_total_span_length("removed"),
        n_spans="cast(size(removed) AS bigint)",
        kept_sha256="sha2(kept_bytes, 256)",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each piece's placement."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents, vocabulary_path(), PACKED_END_ID).drop("ids")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word sequence and report the removals per document."""
    return project(
        remove_repeated_words(read_table(spark, data_dir, "documents")),
        "doc_id",
        "n_words",
        n_removed=_total_span_length("removed"),
        kept_sha256="sha2(kept_text, 256)",
    )


def compute_page_verdicts(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Return each page's verdict from ``SITE_RULES``, falling back to ``block_list`` if no rule matches."""
    verdicts_df = filter_urls(pages, block_list, SITE_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, similarity 0.75) and ``kept`` flag."""
    clusters_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return project(
        find_contamination(*tables),
        "doc_id",
        "n_words",
        n_hit="cast(size(hit_words) AS bigint)",
        n_items="cast(size(item_ids) AS bigint)",
        items_sha256="sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256)",
        contaminated="contaminated",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, read them back, and return a summary per document."""
    store = TokenStore(new_work_folder(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"), vocabulary_path(), STORED_END_ID
    )
    return project(
        store.read(spark), "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, posterior quality and ``kept`` flag."""
    scored_df = judge_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return project(
        extracted_df, "page_id", "url", "text", n_chars="cast(length(text) AS bigint)"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, plus the spans of identifiers and terms that reveal them."""

    def format_spans(spans_expr: str) -> str:
        format_lambda = "span -> concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({spans_expr}, {format_lambda}), ',')"

    count_exprs = {
        f"n_{kind.name}": f"cast(size(filter(spans, span -> span.kind = '{kind.name}')) AS bigint)"
        for kind in IDENTIFIER_KINDS
    }
    identifiers_expr = "filter(spans, span -> span.kind <> 'term')"
    return project(
        sanitise(read_table(spark, data_dir, "documents")),
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({format_spans(identifiers_expr)}, 256)",
        spans=format_spans("spans"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the five standard filters remove per language, at each step of all 120 orderings.

    A document with multiple rows in ``labels`` counts as good, or toxic, if any row has that label.
    """
    documents = ColumnPassthrough(
        read_table(spark, data_dir, "documents"), "doc_id", "text", "lang"
    ).rows
    labels = aggregate(
        read_table(spark, data_dir, "labels"),
        ["doc_id"],
        good="bool_or(quality = 1)",
        bad="bool_or(toxic = 1)",
    )
    filter_results_df = judge_by_filters(documents).select("doc_id", "lang", "failed")
    losses = {"good_lost": "good", "toxic_lost": "bad"}
    return audit_filter_orders(
        lookup_join(filter_results_df, labels, ["doc_id"]), part="lang", losses=losses
    )


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, the run with the most repetitions, and two checksums.

    Ties go to the first run. The four columns describing that run are null if the document has no runs.
    """
    has_more_repeats_expr = "run.length * best.period > best.length * run.period"
    best_run_expr = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats_expr}, run, best))"
    format_lambda = (
        "run -> concat(concat_ws(',', run.start, run.length, run.period), char(10))"
    )
    return project(
        with_columns(
            find_periodic_runs(documents.select("doc_id", "text")), best=best_run_expr
        ),
        "doc_id",
        n_runs="cast(size(runs) AS bigint)",
        start="best.start",
        length="best.length",
        period="best.period",
        exponent_milli="1000 * best.length div best.period",
        runs_sha256=f"sha2(array_join(transform(runs, {format_lambda}), ''), 256)",
        collapsed_sha256="sha2(collapsed_text, 256)",
    )
