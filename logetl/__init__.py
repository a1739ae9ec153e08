"""logetl: PySpark jobs that turn delivered service logs into typed daily datasets.

The package is organised by role:

* ``functions``  - column expressions for the text, number, time and JSON rules
  the log producers follow (JVM trim and split, strict integers, lenient JSON).
* ``sources``    - the log-group table (batch and stream), flattening, daily
  dataset and keyed-table sinks, and the day-partitioned ORC archive.
* ``operators``  - filters, routing and one parser per log store; every parser
  returns its rows together with a reject reason, so bad logs are kept aside.
* ``plans``      - the named jobs and reports, each a function of
  ``(spark, data_dir)`` that returns a DataFrame.
* ``streaming``  - checkpointed, idempotent Structured Streaming runners for
  the same parsers.
"""

__version__ = "0.1.0"
