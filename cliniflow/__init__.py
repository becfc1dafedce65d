"""cliniflow: clinical-trial sample tracking and slide inventory jobs on Apache Spark.

The package turns raw clinical, laboratory, biorepository, assay and pathology feeds into
analysis-ready tables. Everything is expressed with the DataFrame API so that Catalyst can push
filters into the scans, prune columns and plan the shuffles:

* ``cliniflow.functions`` -- ``Column`` builders (identifier cleaning, dates, paths, code lookups).
* ``cliniflow.operators`` -- ``DataFrame -> DataFrame`` building blocks (top-1 per group,
  null-safe joins, lineage flattening, unpivot, upsert, graph closure, validity intervals).
* ``cliniflow.sources`` -- readers and writers (declared-schema tables, CSV feeds with drifting
  headers, JSON rule files, file-tree listings, JDBC, versioned state snapshots).
* ``cliniflow.plans`` -- the end-to-end jobs, one function per published table.
* ``cliniflow.streaming`` -- Structured Streaming upkeep of the "latest record" tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
