"""Feature engineering, data validation and model monitoring on Apache Spark.

The subpackages provide column expressions (``functions``), DataFrame transformations
(``operators``), I/O and table storage (``sources``), batch jobs (``plans``) and streaming jobs
(``streaming``).

Missing values are represented as null throughout. The readers in ``sources`` convert NaN to null;
pass other DataFrames through :func:`driftloom.operators.missing.nan_to_null`.
"""

__version__ = "0.1.0"
