"""Exceptions that callers may want to handle separately."""


class SchemaError(ValueError):
    """A table or column is missing, or a column's type does not match the declared schema."""


class NotPublishedError(LookupError):
    """A target was read before any run had completed a write to it."""


class RunActiveError(RuntimeError):
    """Another run of the same job holds the lock."""


class BackdatedRowsError(ValueError):
    """New rows have arrival timestamps within the time range of an already completed load."""
