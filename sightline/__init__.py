"""sightline: occurrence-record analytics on Apache Spark.

Sightings (who saw which organism, where and when), their photos, a taxonomy
tree, observers and the history of snapshot imports are processed as Spark
DataFrames.  Every report is a function from DataFrames to a DataFrame, so
Catalyst can push filters into the Parquet scan, prune columns and choose the
join strategy; the few numerical pieces (geodesic distance, ellipsoidal cell
area, trigram similarity) are plain Column expressions that stay inside
whole-stage code generation.

Layout:

* ``sightline.sources``   reading snapshots and raw snapshot text, validation,
  change detection, versioned publishing and the run log.
* ``sightline.functions`` Column-expression building blocks (geo, taxonomy,
  text, numeric rounding).
* ``sightline.operators`` the reports: scope filter, counts, activity,
  observers, taxonomy, search, grids, species-area, anomalies, data quality.
* ``sightline.sinks``     CSV / JSON / GeoJSON / KML / Darwin Core exports.
* ``sightline.plans``     multi-step jobs: rollup refresh, snapshot merge,
  incremental refresh, the nightly import, SQL views.
* ``sightline.streaming`` continuous ingest of snapshot segments.
"""

__version__ = "0.1.0"
