"""Prebuilt reports and batch jobs, each a function that takes a Spark session and a source.

A source is a folder of tables, several folders, or a ``Tables`` object. A report returns a lazy
DataFrame. A job also takes an ``output`` folder, publishes its tables there and returns a summary.
"""

from datetime import date

# Cutoff date of the current extract, used as the default as-of date for plans.
REPORTING_DATE = date(2026, 6, 15)
