"""Custom exceptions raised by the jobs. Error messages never include row data."""


class AdweirError(Exception):
    """Base class for all adweir errors."""


class ConfigError(AdweirError, ValueError):
    """An option, field list or template is missing or invalid."""


class MissingTableError(AdweirError):
    """A job references a table that does not exist."""


class WriteConflictError(AdweirError):
    """Another writer created or modified the table first."""


class InvalidRecordError(AdweirError):
    """A job in fail-fast mode encountered a record that it cannot load or count."""


class ImbalanceError(AdweirError):
    """A reconciliation check failed, indicating lost, duplicated or modified rows."""


class ServiceError(AdweirError):
    """An external service rejected a request or returned a response that does not match it."""
