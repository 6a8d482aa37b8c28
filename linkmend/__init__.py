"""linkmend: keep the product-to-URL mapping of crawled web shops working, on Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), end-to-end jobs
(``plans``) and continuously running variants of some of them (``streaming``).
"""

__version__ = "0.1.0"

__all__ = ["__version__", "functions", "operators", "plans", "sources", "streaming"]
