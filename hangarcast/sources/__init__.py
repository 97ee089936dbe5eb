"""Data sources and sinks.

Jobs take their inputs as ``Source`` objects, so each input can be a database table, a file-based
table, a directory of raw text or the output of an upstream job.
"""

from hangarcast.sources.kept import RunningMeans
from hangarcast.sources.libsvm import MatrixFolder
from hangarcast.sources.mean_store import MeanStore
from hangarcast.sources.models import SavedModel, SparkTreeFolder
from hangarcast.sources.sensor_folder import SensorFolder
from hangarcast.sources.tables import DatabaseTable, FileTable, Source

__all__ = [
    "DatabaseTable",
    "FileTable",
    "MatrixFolder",
    "MeanStore",
    "RunningMeans",
    "SavedModel",
    "SensorFolder",
    "Source",
    "SparkTreeFolder",
]
