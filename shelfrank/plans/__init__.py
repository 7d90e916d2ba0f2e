"""Jobs over a warehouse folder, refresh pipelines and plain-SQL statements of their results."""
