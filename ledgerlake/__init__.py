"""ledgerlake: Spark jobs that load, check, reconcile and analyse company financial statements."""

__version__ = "0.1.0"
