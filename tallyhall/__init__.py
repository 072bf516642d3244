"""tallyhall: warehouse pipelines and business metrics on Apache Spark.

The library takes raw exports through bronze, silver and gold layers into a star schema, evaluates
reusable measures at any grain, and checks results with data-quality and reconciliation operators.
On that base it provides delivery reports, unit costing with overhead allocation, ledger audits,
fleet emissions, procurement and service-ticket analytics, and incremental loads.

Every operator is a plain function from DataFrames to a DataFrame built from Spark's own
operators, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
