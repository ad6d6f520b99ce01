"""The jobs, each a function of (spark, data_dir): reports, quality, listings, changes, tables."""
