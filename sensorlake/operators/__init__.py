"""DataFrame-in, DataFrame-out operators: reports, series, monitor, ingest, integrity and forecast."""
