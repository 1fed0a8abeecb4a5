"""Exceptions raised to abort a run."""


class KerbsideError(Exception):
    """Base class for errors raised by this package."""


class UnreadableValueError(KerbsideError):
    """A line or value could not be parsed in strict mode."""


class UnseenValueError(KerbsideError):
    """A value was not found in the fitted dictionary in strict mode."""


class ReconciliationError(KerbsideError):
    """A job's output row counts do not reconcile with its input."""


class StoreConflictError(KerbsideError):
    """A store was modified by another writer, or belongs to a run with different arguments."""


class ConvergenceError(KerbsideError):
    """Model training did not converge when convergence was required."""


class ModelTooLargeError(KerbsideError):
    """A model table has too many rows to fit in memory."""
