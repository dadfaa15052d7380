"""Custom exceptions raised by jobs."""


class DataQualityError(ValueError):
    """Raised when data fails a blocking quality check, such as a primary key or row count constraint."""


class ConvergenceError(RuntimeError):
    """Raised when training reaches its iteration limit without converging, leaving unreliable weights."""
