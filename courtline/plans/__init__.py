"""Jobs: the incremental loads, load requests and the report queries, each over the landed tables."""
