"""ledgerlens: customer and product metrics for a digital bank, built on Spark.

From the raw exports of a bank's app backend (users, account transactions, app
events and payment cards) the library builds cleaned staging relations, daily
user activity, an onboarding funnel, a customer dimension with lifetime value
and engagement segments, an enriched transaction fact, cohort retention, churn
and activation marts, dashboard reports, data-quality checks, streaming
variants and a few behavioural models.  Every step is a function from
DataFrames to DataFrames built from Spark's own operators, so Catalyst plans
the whole chain and the work scales out with the cluster.
"""

from ledgerlens.sources.raw import RawTables, load_raw_tables_from

__all__ = ["RawTables", "load_raw_tables_from"]
