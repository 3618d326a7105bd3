"""Table-level jobs: each reads a folder of fleet tables and returns one dataset.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, so it can be scheduled as is. ``tables_dir`` holds
``feed_envelopes``, ``metric_history``, ``carrier_names`` and
``route_catalog`` as Parquet datasets.
"""
