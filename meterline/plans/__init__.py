"""Jobs: each reads the stored tables under one folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults,
so it can be scheduled as is. Side outputs (quarantine, late events, reports,
exports) go under the session's work folder (see :mod:`meterline.session`).
"""
