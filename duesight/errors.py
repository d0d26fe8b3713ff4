"""Exceptions raised by duesight."""


class DuesightError(Exception):
    """Base class for all duesight exceptions."""


class InvalidRequestError(DuesightError, ValueError):
    """A request or option is invalid."""


class SourceError(DuesightError):
    """A source cannot be read or is missing required data."""


class MissingTableError(SourceError):
    """A table does not exist."""


class DataCheckError(DuesightError):
    """A data quality check, such as key uniqueness, failed."""


class EmptyReportError(DataCheckError):
    """No accounts match the request, so no report is written."""
