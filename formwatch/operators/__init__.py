"""DataFrame -> DataFrame operators: views, reports, dimensions, quality checks, run
history, incremental processing, layout, identity resolution and classification."""
