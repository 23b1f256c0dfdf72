"""Retail stock, revenue and customer analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``: reading the warehouse exports, schema checks, sheet loading,
  partitioned writes and the ingest jobs that clean raw exports.
- ``functions``: column-level helpers (list parameters, numeric text, ledger
  movement rules, age classes, month calendars).
- ``operators``: DataFrame-in, DataFrame-out building blocks, both generic
  (exact quantiles, histograms, densities, keyed updates) and domain ones
  (inventory, stock on hand, revenue, customers).
- ``plans``: the report jobs: each reads the tables from a folder, applies the
  standard parameters and returns the result DataFrame.
- ``streaming``: Structured Streaming versions of the ledger and revenue jobs.
"""

__version__ = "0.1.1"
