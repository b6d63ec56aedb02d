"""Quarterly box-office totals, rankings and genre reports from weekly cinema charts, on Spark."""

__version__ = "0.1.0"
