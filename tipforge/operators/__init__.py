"""DataFrame transformations for ingestion, validation, cleaning, splitting, ranking and profiling."""
