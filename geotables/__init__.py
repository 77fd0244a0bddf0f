"""geotables: entity summaries and map-ready layers as Spark DataFrame jobs.

The package turns raw operational tables (a roster of entity IDs, entity
coordinates, per-day measurements, dated daily file sets and a typed, weighted
edge list) into:

* an entity summary (coordinates and mean measured values per roster row),
* point and line feature layers with colours, widths, bounds and popups,
* spreadsheet-friendly CSV, layered GeoJSON and validation reports.

Everything is expressed with the DataFrame API so that Catalyst can prune,
push down and plan the work; Python code runs inside tasks only where a file
format needs decoding (workbooks).

Sub-packages:

``functions``  column expressions (number and date parsing, geometry, styling, JSON)
``operators``  DataFrame-to-DataFrame building blocks (joins, aggregates, positions,
               file versions, validation, graph components, sketches)
``sources``    readers for text CSV (CP932 and UTF-8), typed CSV, dated file sets and
               workbooks
``sinks``      writers for BOM CSV, GeoJSON feature collections and layered products,
               with restart-safe product commits
``plans``      the composite jobs: entity summary, layers, manifests and the batch run
``streaming``  incremental versions of the daily-file and relation jobs
"""

__version__ = "0.1.0"
