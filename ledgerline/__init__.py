"""ledgerline: subscription-billing ELT and analytics on Spark DataFrames.

The package turns appended snapshots of a billing document store (users,
companies, subscriptions, invoices, subscription payments) into deduplicated
staging and production tables, parsed billing periods and reports such as the
weekly churn report. Everything is expressed with Spark's own DataFrame
operators so Catalyst plans it and the work scales with the cluster.

Layout:

- ``schemas``: entity definitions, field names, allow-lists.
- ``functions``: column expressions (dates, weeks, periods, categories).
- ``operators``: DataFrame operators (latest version per key, ranking,
  flattening, renaming, stamping, conditional counts).
- ``sources``: raw tables, exported JSON documents, table writes.
- ``plans``: table-level jobs, reports and end-to-end flows.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one callable per named job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
