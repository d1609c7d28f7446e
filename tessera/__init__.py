"""tessera: analytics jobs for viewing, retail, airline, flight-telemetry and price data on Spark.

Sub-packages:

* ``sources``   -- table scans, CSV/JSON ingest, stored tables and views.
* ``functions`` -- reusable column expressions (lenient casts, time-zone helpers, rounding).
* ``operators`` -- DataFrame -> DataFrame building blocks (quality, churn, panel, retail, airline,
  telemetry, market).
* ``models``    -- feature preparation, training, metrics and the model store (``pyspark.ml``).
* ``streaming`` -- Structured Streaming ingest and scoring jobs.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)`` and returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "models", "streaming", "plans"]
