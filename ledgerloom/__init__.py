"""A Spark warehouse and analytics library for company financial statements."""

from datetime import date

__version__ = "0.1.0"

# Jobs default to this fixed run date so that results never depend on the system clock.
DEFAULT_RUN_DATE = date(2025, 4, 1)
