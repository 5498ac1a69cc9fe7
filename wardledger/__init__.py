"""A hospital billing warehouse on Spark: extraction, cleaning, patient history, star schema and reports."""

__version__ = "0.1.0"
