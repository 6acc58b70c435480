"""Exceptions that jobs raise to their callers."""


class BarwiseError(Exception):
    """Base class for this package's exceptions."""


class NoBarsError(BarwiseError):
    """There are no bars to store or report on. Existing data is left unchanged."""


class NotPublishedError(BarwiseError):
    """A table or report was read before any version of it was published."""


class ConcurrentWriteError(BarwiseError):
    """Another writer published a version of the table first."""


class RunStoppedError(BarwiseError):
    """A run stopped before its report was complete. Rerun it to resume."""


class BackdatedRunError(BarwiseError):
    """A run's timestamp predates the data it would overwrite. Existing data is left unchanged."""
