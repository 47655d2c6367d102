"""ledgerflow: personal-finance ledger analytics for all users at once, on Spark.

Import bank statements in bulk or as they arrive, skip rows already loaded,
learn and apply payee categories, and report on cash flow, spending and
budgets as composable DataFrame operations.
"""

__version__ = "0.1.0"
