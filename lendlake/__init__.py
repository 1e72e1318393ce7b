"""lendlake: consumer-credit ETL, reconciliation and daily risk reporting on Spark.

Every job is a composition of DataFrame transformations over the credit,
drawdown, status and profile extracts of a consumer lender. Catalyst plans the
work; nothing is collected to the driver except bounded lookup tables and
one-row check results.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
