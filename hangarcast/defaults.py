"""Constants and default values shared by all jobs."""

from datetime import date

# The grain of the analysis, and the join key for nearly every join.
AIRCRAFT_DAY_KEY = ("aircraft_id", "day")

# The subsystem monitored by the sensor, and the event types in the maintenance log.
TARGET_SUBSYSTEM = "3453"
UNSCHEDULED_KINDS = ("Delay", "AircraftOnGround", "Safety")
SCHEDULED_KINDS = ("Maintenance", "Revision")

# A day is labelled 1 if an event starts within this many days, including the day itself.
HORIZON_DAYS = 7

# Feature columns, ordered by their 1-based index in LibSVM files and tree node tables.
FEATURES = ("flight_hours", "flight_cycles", "delayed_minutes")
FEATURES_WITH_SENSOR = (*FEATURES, "sensor_avg")

# Default training parameters for the decision tree.
HOLDOUT_FRACTION = 0.3
BALANCE_FACTOR = 1.7
MAX_DEPTH = 5
MAX_BINS = 32
MAX_CATEGORIES = 5
SEED = 42

# The first day to score, and the placeholder label for unknown outcomes in exports.
SCORING_START = date(2016, 9, 7)
UNKNOWN_LABEL = 99

# Number of sample rows a job logs for manual inspection.
SAMPLE_ROWS = 5
