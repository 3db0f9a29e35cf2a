"""skyjoin: cross-matching astronomical surveys with PySpark.

Subpackages: ``functions`` (column expressions for sky geometry and ids),
``sources`` (declared schemas, file configurations, raw files, dataset
sinks), ``operators`` (shaping, ingest, publish, matching, cells, ranking),
``plans`` (the jobs, each a function of a session and a table folder) and
``streaming`` (file-stream ingest and cross-match).
"""
