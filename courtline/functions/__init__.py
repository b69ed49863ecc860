"""Column-level building blocks: season specs, date parsing and payload classification."""
