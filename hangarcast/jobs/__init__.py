"""Batch entry points. Each reads sources, publishes one output version and returns a DataFrame.

Invalid rows never fail a job: they are written to the output's ``quarantine`` directory.
"""
