"""txnwatch: suspicious-transaction monitoring as Spark DataFrame jobs.

The package decodes framed transaction messages, builds per-sender features over
event-time windows, scores them with two-cluster models, maintains keyed alert,
archive and metrics tables, and summarises the stored metrics.  Every public job
is a function from DataFrames (or a session plus a data folder) to a DataFrame,
so the same code runs in batch, inside ``foreachBatch`` and in tests.
"""

from txnwatch.settings import Settings

__all__ = ["Settings"]
