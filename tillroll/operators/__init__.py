"""Reusable DataFrame-to-DataFrame operators built from Spark built-ins."""
