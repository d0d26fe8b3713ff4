"""Helpers that open sources and scopes for the built-in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from duesight.plans.scope import Scope
from duesight.request import Period, ReportRequest
from duesight.sources.tables import ParquetSources, Sources

SourceInput = str | Sources

# Used when the caller does not pass a request.
DEFAULT_REQUEST = ReportRequest(Period.month_of("2026-06-01"))


def open_sources(spark: SparkSession, data: SourceInput) -> Sources:
    return data if isinstance(data, Sources) else ParquetSources(spark, data)


def open_scope(spark: SparkSession, data: SourceInput, request: ReportRequest) -> Scope:
    return Scope(open_sources(spark, data), request)
