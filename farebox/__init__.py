"""farebox: a PySpark pipeline for monthly taxi-trip files.

It turns raw green and yellow trip files into a typed raw layer, a staged and
deduplicated trip model, a star schema (trip fact, zone and vendor dimensions),
monthly revenue reports and data-quality checks.  Every step is a function over
DataFrames that Catalyst plans as a whole; the jobs in ``farebox.plans.jobs``
compose them end to end.
"""

__version__ = "0.1.0"
