"""Purchase-order loading and reporting on Spark.

Cleans a flat table of landed order lines, loads it into linked supplier,
order, item and invoice tables, and reports on them, all as DataFrame jobs.
"""

__version__ = "0.1.0"
