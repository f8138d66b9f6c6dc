"""Column-level functions: rule encoders and line-text helpers."""

from incident_analytics.functions.codes import (
    day_part, gender_code, gender_label, gender_name, injury_label, map_codes, model_year,
    out_of_state, race_code, vehicle_code, violation_code, well_formed_state, yes_no,
)
from incident_analytics.functions.text import drop_field, field_at, split_fields, trim_suffix

__all__ = [
    "day_part", "drop_field", "field_at", "gender_code", "gender_label", "gender_name",
    "injury_label", "map_codes", "model_year", "out_of_state", "race_code", "split_fields",
    "trim_suffix", "vehicle_code", "violation_code", "well_formed_state", "yes_no",
]
