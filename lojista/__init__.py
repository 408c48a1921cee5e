"""lojista: commerce and customer-success analytics as Spark DataFrame jobs.

The package turns the raw tables of a commerce platform (accounts, companies,
orders, legacy orders, receivables, purchases, invoices, surveys, tickets and
freight) into reports: order KPIs, cohorts, churn signals, recurring revenue,
payout schedules, freight margins, identity resolution and a per-company
customer view, behind data-quality gates.

Layout:

* ``functions``  column expressions (text keys, identifiers, money, time, status)
* ``operators``  DataFrame -> DataFrame building blocks (versions, KPIs, joins,
  windows, graph components, fuzzy matching)
* ``sources`` / ``sinks``  typed readers and idempotent writers
* ``plans``      the reports; each has a DataFrame-level function and a
  ``run_*`` job that takes ``(spark, tables_dir)``
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
