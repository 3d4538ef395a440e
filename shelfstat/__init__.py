"""shelfstat: Spark jobs that profile a product catalogue and its reviews,
derive product features from nested catalogue columns, and train rating models.

Layers:

* ``shelfstat.sources``   - declared schemas, table readers, the text-export
  decoder, and the report/table sinks.
* ``shelfstat.functions`` - reusable Column expressions and aggregate helpers.
* ``shelfstat.operators`` - DataFrame -> DataFrame jobs (profiling, integrity,
  features, embedding, encoding, models).
* ``shelfstat.plans``     - end-to-end jobs of ``(spark, data_dir)`` that read
  the tables, run operators and save their reports.
* ``shelfstat.streaming`` - Structured Streaming versions of the ingest and
  rating jobs.
"""

__version__ = "0.1.0"
