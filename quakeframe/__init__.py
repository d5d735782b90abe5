"""quakeframe: a Spark-native engine for geolocated seismic events.

The package turns catalog deliveries, country bounding boxes and landed monthly
files into a cleaned, country-tagged detail table with daily, weekly and monthly
rollups, plus the dashboard, quality, ingest and streaming jobs built around
them. Everything is expressed with the DataFrame, Spark SQL and Structured
Streaming APIs so that Catalyst plans the work and it scales with the cluster.

Layout:

- ``functions``: column expressions (magnitude bands, time parts, text parsing, geometry).
- ``sources``: readers with explicit schemas (tables, catalog versions, responses, landed files, boxes).
- ``operators``: DataFrame-to-DataFrame steps (tagging, cleaning, rollups, statistics, windows, sequences).
- ``sinks``: partitioned writers, CSV exports, warehouse tables and snapshot expiry.
- ``plans``: whole jobs taking ``(spark, tables_dir)``: the dashboard queries and the load and refresh jobs.
- ``streaming``: Structured Streaming versions of ingest, deduplication, upserts and rollups.
"""

__version__ = "0.1.0"
