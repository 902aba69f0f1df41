"""stagegate: release-compliance analytics on Spark.

Reads the landed responses of release-compliance scans (Dev / Test / Prod
workspace listings, version-control status, deployment history and commit
history), reconciles them per deployment pipeline, scores every item against
the release rules, and serves the reporting views and dashboard measures built
on top of the result.

Layout:

* ``sources``   -- typed readers for landed JSON documents and model tables
* ``functions`` -- reusable column expressions (name keys, mixed timestamps, rules)
* ``operators`` -- table-in / table-out jobs (ingest, rules, views, dashboard)
* ``plans``     -- end-to-end jobs composed from operators (scan, history, publish)
* ``sinks``     -- snapshot store, schema conformance and JDBC export
* ``streaming`` -- Structured Streaming jobs (refresh on arrival, deployment log)
"""

__version__ = "0.1.0"
