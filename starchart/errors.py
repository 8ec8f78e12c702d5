"""Exceptions for expected conditions that callers may handle separately from other failures."""


class NotLoadedError(LookupError):
    """Raised when a required table or rows are missing because an upstream step has not run."""


class OutOfOrderError(ValueError):
    """Raised when a run's load time is earlier than that of a run already in the warehouse."""
