"""Data quality queries for the sources and the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesight.functions.values import literal
from duesight.operators.attempts import CALL_CHANNELS, read_attempts
from duesight.operators.dispositions import read_classified
from duesight.operators.relational import with_columns, union_by_name
from duesight.plans.link_audit import AUDITED_TABLES, LinkAudit
from duesight.quality import coverage, profiles
from duesight.queries.inputs import (
    DEFAULT_REQUEST,
    SourceInput,
    open_scope,
    open_sources,
)
from duesight.request import ReportRequest
from duesight.rules.labels import build_label_overview
from duesight.rules.vocabulary import Vocabulary
from duesight.session import new_work_folder
from duesight.sources.schemas import ALIASES, RANKING, RULES


def source_profile(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Profile the nine sources: row counts, distinct and duplicate keys, and nulls per column."""
    return profiles.profile_sources(open_sources(spark, data))


def duplicate_keys(
    spark: SparkSession, data: SourceInput, strict: bool = False
) -> DataFrame:
    """Find duplicate queue ids per contact log. If ``strict``, a duplicate raises, naming the table."""
    return profiles.find_duplicate_queue_ids(open_sources(spark, data), strict)


def join_row_count_check(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Check whether joining each source to the cohort keeps one row per loan, and report the fan-out."""
    return profiles.profile_join_fan_out(open_scope(spark, data, request))


def filter_funnel(
    spark: SparkSession, data: SourceInput, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Count the rows remaining in each log after each successive report filter."""
    return profiles.filter_funnel(open_scope(spark, data, request))


def disposition_lookup(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Resolve the alias and ranking tables into one lookup, showing duplicate and unranked entries."""
    sources = open_sources(spark, data)
    return build_label_overview(sources.read(ALIASES), sources.read(RANKING))


def rule_hit_counts(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Count how often each classification rule matches and how often it takes precedence."""
    sources = open_sources(spark, data)
    return coverage.count_rule_hits(read_attempts(sources), sources.read(RULES))


def unranked_outcome_texts(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Find call outcome texts that match neither a rule nor a ranking entry."""
    sources = open_sources(spark, data)
    return coverage.find_unrecognised_texts(
        read_classified(sources, Vocabulary(sources), CALL_CHANNELS)
    )


def carrier_failure_codes(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Count failed calls by the failure code in the carrier's text."""
    sources = open_sources(spark, data)
    calls = read_attempts(sources, CALL_CHANNELS)
    return coverage.count_carrier_failures(calls, sources.read(RULES))


def source_link_audit(spark: SparkSession, data: SourceInput) -> DataFrame:
    """Quarantine the responses and payments that would credit the wrong customer, and return them."""
    audit = LinkAudit(open_sources(spark, data), new_work_folder(spark, "audit"))
    audit.run()
    return union_by_name(
        with_columns(
            audit.quarantined(table),
            table_name=literal(table.name),
            row_time=table.time,
        )
        for table in AUDITED_TABLES
    ).select(
        "table_name",
        "loanmstid",
        "bankmstid",
        "row_time",
        "voicebotqueueid",
        "whatsappqueueid",
        "status",
        "disbursementid",
        "collectedamt",
        "fault",
        "proposed_loanmstid",
    )
