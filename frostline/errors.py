"""Exceptions raised for expected job failures."""


class FrostlineError(Exception):
    """Base class for input or configuration errors that the user can fix."""


class MissingInputError(FrostlineError):
    """Raised when a table, a required column or the rows needed for training are missing."""


class MissingModelError(FrostlineError):
    """Raised when a saved model or part of a model bundle is missing."""


class KeyViolationError(FrostlineError):
    """Raised when rows violate the warehouse's key constraints. No data is loaded."""


class TooLargeError(FrostlineError):
    """Raised when data that every task must hold in memory exceeds its size limit."""
