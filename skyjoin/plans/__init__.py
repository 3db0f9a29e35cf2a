"""Jobs over a folder of survey tables, each a function of (spark, folder, **parameters)."""
