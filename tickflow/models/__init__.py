"""Models fitted to bars or ticks with Spark aggregations and applied as column expressions."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
