"""DataFrame operators: derived columns, reports, checks, measures, dashboard datasets and analyses."""
