"""Sampling, model training with Spark ML, scoring and evaluation."""
