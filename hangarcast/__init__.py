"""Predictive maintenance for aircraft fleets on Apache Spark.

For each aircraft and day, the library predicts whether an unscheduled maintenance event will
start within seven days.

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``learning``: sampling, model training and model evaluation.
* ``sources``: readers and writers.
* ``jobs`` and ``streaming``: entry points that read sources and publish outputs.
* ``plans``: predefined queries over a directory of fleet tables.
"""

__version__ = "0.1.0"
