"""Exceptions that jobs raise explicitly, as opposed to Spark failures or bugs."""


class JobError(RuntimeError):
    """Base class for expected job failures."""


class MissingData(JobError):
    """Required input data is missing."""


class TableDefinitionError(JobError):
    """A table definition is invalid; nothing was created."""


class LoadRejectedError(JobError):
    """A load was rejected; the target table is unchanged."""


class UnsupportedFormatError(JobError):
    """An export format is unknown, or this Spark installation cannot write it."""


class QualityCheckError(JobError):
    """A data quality check or row count validation failed."""


class QualityGateError(QualityCheckError):
    """The quality gate failed on `check_name`; `observed` holds the value that check measured."""

    def __init__(self, check_name: str, observed: int, violations: str):
        super().__init__(f"Check {check_name} failed: {violations}")
        self.check_name = check_name
        self.observed = observed


class OutOfOrderError(JobError):
    """A stream received on-time rows that were already behind its watermark."""
