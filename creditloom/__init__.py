"""Credit features and first-payment default models for a cooperative's loan book, on Spark.

Runnable jobs are in :mod:`creditloom.plans`; the other packages provide the DataFrame
transformations that those jobs are built from.
"""

__version__ = "0.1.0"
