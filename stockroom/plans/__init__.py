"""Report jobs: read the tables of a data folder, apply the standard parameters, return the result.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults
are the standard report settings; callers pass their own to run another
period, store list or item.
"""
