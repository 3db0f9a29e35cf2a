"""DataFrame-to-DataFrame operators: shaping, ingest, publish, matching, cells, ranking."""
