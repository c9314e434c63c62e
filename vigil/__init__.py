"""vigil: a PySpark data-quality engine.

Checks are declared as rows of a definitions table (or called directly on
DataFrames) and evaluated by Spark: freshness of a timestamp against an SLA,
uniqueness of single or composite keys, agreement of the named metrics of two
queries within a relative tolerance, and reconciliation of keys between two
datasets. Verdicts (OK, KO or ERROR, with their evidence) are appended to a
date-partitioned results history. Change-capture operators keep the
definitions (or any keyed table) current, and Structured Streaming monitors
re-evaluate checks as data arrives.
"""

from vigil.session import use_utc, work_dir

__all__ = ["use_utc", "work_dir"]
