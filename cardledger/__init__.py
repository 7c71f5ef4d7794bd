"""cardledger: a credit-card ledger on Apache Spark.

Loads members, charges, payments and statements; validates and posts new
activity in batches or from streams; bills statements; audits balances and
orphaned records; maintains a denormalized reporting table; and reports by
member, provider, category, region and month. Every job is a DataFrame plan
with exact decimal arithmetic, so Catalyst and adaptive execution choose the
physical strategy and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
