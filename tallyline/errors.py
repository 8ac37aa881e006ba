"""Exceptions that abort a job."""

from collections.abc import Iterable


class JobError(Exception):
    """Base class for errors that abort a job."""


class MissingColumnsError(JobError):
    """Raised when an input lacks required columns. Lists every missing column."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"{table} lacks required columns: {', '.join(self.columns)}")


class MissingInputError(JobError):
    """Raised when required inputs do not exist. Lists every missing input."""

    def __init__(self, inputs: Iterable[str]):
        self.inputs = list(inputs)
        super().__init__(f"missing input: {', '.join(self.inputs)}")


class NoUsableRulesError(JobError):
    """Raised when none of the rule workbooks contains a decision table."""


class StageFailedError(JobError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception):
        self.stage = stage
        super().__init__(f"the {stage} stage failed: {cause}")
