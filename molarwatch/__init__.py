"""molarwatch: review moderation, abuse detection and patient retention analytics on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function; nothing runs until the caller
triggers an action or a write.  ``molarwatch.plans.reports`` binds the operators to tables
stored as Parquet in one folder.
"""

from molarwatch.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
