"""fleetpulse: Spark-native analytics for bus-fleet GPS telemetry.

The library turns landed feed envelopes (one poll of the fleet: a capture
time plus one position string per vehicle) into typed observations with a
motion state, rolls them up per carrier and route, keeps a rolling detail
table and a deduplicated metric history in partitioned Parquet, and answers
the operational questions a fleet dashboard asks of those tables.

Layout:

* ``functions``  column expressions (strict number parsing, time parsing,
  rounding, labels)
* ``sources``    table readers and writers (envelopes, stores, dimensions)
* ``operators``  DataFrame-to-DataFrame building blocks (parse, roll up,
  latest rows, activity windows, catalog voting, audits)
* ``plans``      table-level jobs that read a folder of tables and compose
  operators; one function per published dataset
* ``streaming``  Structured Streaming versions of the ingest cycle
"""

__version__ = "0.1.0"
