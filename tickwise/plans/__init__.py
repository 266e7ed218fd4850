"""Jobs that compose operators and write tables: loaders, the daily pipeline, SQL views and functions."""
