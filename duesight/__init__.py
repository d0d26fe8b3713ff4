"""Collections reporting on Spark: contact attempts, customer responses and payments."""

from duesight.errors import (
    DataCheckError,
    DuesightError,
    InvalidRequestError,
    MissingTableError,
    SourceError,
)
from duesight.plans.extracts import ExtractSources
from duesight.plans.report import WrittenReport, build_report, generate_report
from duesight.plans.scope import Scope
from duesight.request import Period, Policy, ReportRequest
from duesight.rules.standard import standard_vocabulary
from duesight.rules.vocabulary import Vocabulary
from duesight.session import build_session
from duesight.sources.database import DatabaseSettings, DatabaseSources
from duesight.sources.tables import (
    CatalogSources,
    FrameSources,
    ParquetSources,
    Sources,
)

__all__ = [
    "CatalogSources",
    "DataCheckError",
    "DatabaseSettings",
    "DatabaseSources",
    "DuesightError",
    "ExtractSources",
    "FrameSources",
    "InvalidRequestError",
    "MissingTableError",
    "ParquetSources",
    "Period",
    "Policy",
    "ReportRequest",
    "Scope",
    "SourceError",
    "Sources",
    "Vocabulary",
    "WrittenReport",
    "build_report",
    "build_session",
    "generate_report",
    "standard_vocabulary",
]
