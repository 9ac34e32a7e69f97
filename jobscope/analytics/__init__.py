"""DataFrame transformations that analyze scheduler metadata for jobs, runs, tasks and tables."""
