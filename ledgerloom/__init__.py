"""ledgerloom: management-accounting data jobs on Apache Spark.

Allocation ("shredding") of balances between organisational units, funds
transfer pricing, data-quality checks, file import and export, upload life
cycle, monitoring and ledger reports, each expressed as lazy DataFrame plans.
"""

__version__ = "0.1.0"
