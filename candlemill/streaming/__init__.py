"""Structured Streaming jobs over incoming files and deliveries.

A correction may arrive any time after its bar, so jobs use no watermarks and never drop late data.
Results are independent of arrival order, batch boundaries and restarts. Running min/max aggregates
per ticker or bar are kept in Spark's on-disk state store. Per-delivery state is kept in
time-partitioned tables, and each batch reads only the partitions it touches.
"""
