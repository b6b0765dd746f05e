"""salesflow: cleaning, loading and reporting on sales feeds with Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (table and CSV
readers), ``operators`` (DataFrame-to-DataFrame steps and reports), ``plans``
(composite jobs and table stores), ``streaming`` (continuous ingestion).
``jobs`` exposes every query as a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
