"""DataFrame-to-DataFrame operators: conform, validate, dedupe, reports, profiling."""
