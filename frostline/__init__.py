"""Spoilage risk and shelf-life analytics for perishable freight, on Apache Spark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` handles I/O, ``models``
fits and applies tree ensembles, ``fitting`` trains them on large datasets, and ``plans`` and ``streaming``
compose these into runnable jobs.
"""

__version__ = "0.1.0"
