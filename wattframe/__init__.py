"""wattframe: smart-meter cleaning and load-profile features on Apache Spark.

The library turns raw interval readings (one row per meter and timestamp) into
feature tables.  Every public function takes and returns Spark DataFrames, so a
job is a chain of declarative transformations that Catalyst plans and the
cluster runs across all meters at once.

Sub-packages:

* ``sources``    declared schemas, readers and adapters for each delivery format
* ``functions``  column expressions (array folds, symbolic levels, parsing)
* ``operators``  DataFrame -> DataFrame building blocks (regularise, clean, ...)
* ``plans``      end-to-end jobs that read tables, write results and return them
* ``streaming``  Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
