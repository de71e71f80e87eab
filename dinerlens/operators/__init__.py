"""DataFrame operators: staging, scoring, reports, checks, selection, flattening, runs."""
