"""Structured Streaming jobs that incrementally update stored tables.

Sensor data and log entries can arrive weeks late and must not be dropped, so no job sets a
watermark. Per-reading state therefore lives in the stored tables, where each micro-batch looks up
only the affected days. Spark's state store holds at most one small row per aircraft-day.
"""
