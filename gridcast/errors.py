"""Exceptions raised when invalid input must fail a job."""


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


class RejectedInputError(ValueError):
    """Raised when strict validation rejects any documents, areas or rows."""


class MergeError(ValueError):
    """Raised when a merge input has duplicate values for a key declared unique."""
