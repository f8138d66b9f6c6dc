"""Column layout of stop exports, the code tables of the rule encoders and the feature sets.

Everything here is plain data. The operators take these as default arguments, so the same
jobs run on exports with another layout by passing other names.
"""

from __future__ import annotations

# The 35 text fields of one exported stop row, in export order.
EXPORT_FIELDS: tuple[str, ...] = (
    "date_of_stop", "time_of_stop", "agency", "subagency", "description", "location",
    "latitude", "longitude", "accident", "belts", "personal_injury", "property_damage",
    "fatal", "commercial_license", "hazmat", "commercial_vehicle", "alcohol", "work_zone",
    "state", "vehicle_type", "year", "make", "model", "color", "violation_type", "charge",
    "article", "contributed_to_accident", "race", "gender", "driver_city", "driver_state",
    "dl_state", "arrest_type", "geolocation",
)

# The 27 fields a stop record keeps, in record order. Each one sits at its export position
# (EXPORT_FIELDS.index(name)); date, sub-agency, coordinates, charge, article, arrest type and
# geolocation are not kept.
RECORD_FIELDS: tuple[str, ...] = (
    "time_of_stop", "agency", "description", "location", "accident", "belts",
    "personal_injury", "property_damage", "fatal", "commercial_license", "hazmat",
    "commercial_vehicle", "alcohol", "work_zone", "state", "vehicle_type", "year", "make",
    "model", "color", "violation_type", "contributed_to_accident", "race", "gender",
    "driver_city", "driver_state", "dl_state",
)

RECORD_POSITIONS: tuple[tuple[str, int], ...] = tuple(
    (name, EXPORT_FIELDS.index(name)) for name in RECORD_FIELDS
)

# Field counts a data line may have after splitting: all 35 fields, or 34 when the trailing
# geolocation is empty (and so discarded with the other trailing empty fields).
KEPT_FIELD_COUNTS: tuple[int, ...] = (34, 35)

# Layout of an export line: field separator and the length of the trailer after the last field.
FIELD_SEPARATOR = ";"
TRAILER_LENGTH = 4

# The eleven Yes/No flag columns, in record order.
FLAG_COLUMNS: tuple[str, ...] = (
    "accident", "belts", "personal_injury", "property_damage", "fatal", "commercial_license",
    "hazmat", "commercial_vehicle", "alcohol", "work_zone", "contributed_to_accident",
)

# Integer code columns written by the rule encoders, in output order.
CODE_COLUMNS: tuple[str, ...] = (
    "day_part", "vehicle_code", "model_year", "race_code", "gender_code", "violation_code",
) + FLAG_COLUMNS

# Race labels and their codes; anything else is -1. The literal "No" is one of the labels,
# because shifted export rows put a flag value into the race field.
RACE_CODES: tuple[tuple[str, int], ...] = (
    ("WHITE", 0), ("ASIAN", 1), ("BLACK", 2), ("OTHER", 3), ("No", 4),
    ("NATIVE AMERICAN", 5), ("HISPANIC", 6),
)
# Gender labels and their codes; anything else is -1.
GENDER_CODES: tuple[tuple[str, int], ...] = (("M", 0), ("F", 1))
# Violation types and their codes; anything else is -1.
VIOLATION_CODES: tuple[tuple[str, int], ...] = (("Citation", 0), ("Warning", 1))
# Yes/No flag values and their codes; anything else is -1.
FLAG_CODES: tuple[tuple[str, int], ...] = (("Yes", 1), ("No", 0))
# The code for an unrecognised value.
UNKNOWN_CODE = -1

# Model-year cleaning: years outside [MIN_YEAR, MAX_YEAR], or not 4 digits, become FILL_YEAR.
MIN_YEAR = 1940
MAX_YEAR = 2017
FILL_YEAR = 2001

# Hour bounds of the parts of day: night 0-5 is 0, morning 6-11 is 1, afternoon 12-17 is 2 and
# evening 18-23 shares code 2 by default.
NIGHT_CODE, MORNING_CODE, AFTERNOON_CODE, EVENING_CODE = 0, 1, 2, 2

# Registration state of the home jurisdiction, coded 0; other well-formed states are 1.
HOME_STATE = "MD"

# Feature sets, in vector order. BASE leaves out personal_injury, so it can predict injury;
# GENDER_FEATURES leaves out gender_code, so it can predict gender. Both contain race and gender
# or violation codes: callers who must not use such attributes pass their own list.
BASE_FEATURES: tuple[str, ...] = (
    "day_part", "vehicle_code", "model_year", "race_code", "gender_code", "violation_code",
    "contributed_to_accident", "accident", "belts", "property_damage", "fatal",
    "commercial_license", "hazmat", "commercial_vehicle", "alcohol", "work_zone",
)
ALT_FEATURES: tuple[str, ...] = (
    "day_part", "vehicle_code", "model_year", "race_code", "contributed_to_accident",
    "accident", "belts", "personal_injury", "property_damage", "fatal", "commercial_license",
    "hazmat", "commercial_vehicle", "alcohol", "work_zone",
)
GENDER_FEATURES: tuple[str, ...] = (
    "day_part", "vehicle_code", "model_year", "race_code", "violation_code",
    "contributed_to_accident", "accident", "belts", "property_damage", "personal_injury",
    "fatal", "commercial_license", "hazmat", "commercial_vehicle", "alcohol", "work_zone",
)

# Free-text columns that get a frequency dictionary, in the order the index columns are stacked.
DICTIONARY_COLUMNS: tuple[str, ...] = (
    "color", "location", "make", "model", "driver_city", "driver_state", "dl_state",
)
# The same columns in record order, for the index and decode outputs.
INDEXED_COLUMNS: tuple[str, ...] = (
    "color", "make", "model", "location", "driver_city", "driver_state", "dl_state",
)

# Raw attributes shown next to a row's cluster.
REPORT_COLUMNS: tuple[str, ...] = ("race", "gender", "vehicle_type", "make", "model")

# Clustering and forest settings.
KMEANS_K = 2
KMEANS_MAX_ITER = 20
KMEANS_SEED = 12345
FOREST_TREES = 3
FOREST_MAX_DEPTH = 10
FOREST_MAX_BINS = 32
FOREST_SEED = 12345
TRAIN_FRACTION = 0.7
