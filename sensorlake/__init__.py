"""sensorlake: industrial sensor telemetry as Spark DataFrame jobs.

Sub-packages: ``sources`` (readers and sinks), ``functions`` (column
expressions, time floors, bucketed positions), ``operators`` (reports,
series, monitor, ingest, integrity, forecast), ``plans`` (jobs and named
queries) and ``streaming`` (watermarked monitors and resumable loads).
"""
