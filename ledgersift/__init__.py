"""Bank-transaction warehousing and anti-money-laundering reporting on Spark."""

__version__ = "0.1.0"
