"""martkit: warehouse and mart building blocks written as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers and writers for landed files, REST pages, JDBC and Parquet footers.
* ``functions`` -- column expressions: validation rules, safe casts, dates, JSON, arrays, hashes.
* ``operators`` -- DataFrame -> DataFrame building blocks: deduplication, batching, windows,
  sequence analytics and file validators.
* ``plans``     -- complete jobs over the platform's tables: marts, warehouse loads, reports.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
