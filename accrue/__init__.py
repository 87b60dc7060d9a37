"""accrue: revenue recognition, cohort retention and financial reporting on Spark.

The package turns an insurance agency's policy, transaction, payment, ledger
and sales records into written, earned and deferred premium and revenue,
amortisation schedules, audit projections, customer lifecycle and cohort
tables, running liabilities, expense summaries and sales funnels.

Layout:

* ``functions`` - column expressions: exact money arithmetic, date helpers,
  skew-safe row numbering.
* ``sources`` - landed tables, record exports, deal pages, snapshots and sinks.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks, one module per
  subject (policies, ledger, earning, amortisation, ...).
* ``plans`` - the jobs a team runs: each takes ``(spark, source_dir)`` and
  returns a DataFrame, plus the two whole-run jobs that publish every output.
* ``streaming`` - incremental landing of new source files with Structured
  Streaming.
"""

from accrue.config import Settings

__all__ = ["Settings"]
