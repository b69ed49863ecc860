"""courtline: Spark jobs that turn landed basketball game logs and box-score responses into clean,
analysis-ready tables, incremental box-score stores and BI exports."""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
