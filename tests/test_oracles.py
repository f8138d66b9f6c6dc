"""Every job whose result SQL can state exactly, compared with that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from incident_analytics.plans import line_jobs, stop_jobs
from tests.compare import assert_same_bag
from tests.conftest import table_folder

CASES = [
    ("base_features", stop_jobs.base_features, stop_jobs.BASE_FEATURES_SQL),
    ("alt_features", stop_jobs.alt_features, stop_jobs.ALT_FEATURES_SQL),
    ("stack_indices", stop_jobs.stack_indices, stop_jobs.STACK_INDICES_SQL),
    ("union_vectors", stop_jobs.union_vectors, stop_jobs.UNION_VECTORS_SQL),
    ("index_dictionaries", stop_jobs.index_dictionaries, stop_jobs.INDEX_DICTIONARIES_SQL),
    ("indexed_stops", stop_jobs.indexed_stops, stop_jobs.INDEXED_STOPS_SQL),
    ("decode_index", stop_jobs.decode_index, stop_jobs.DECODE_INDEX_SQL),
    ("one_hot_dl_state", stop_jobs.one_hot_dl_state, stop_jobs.ONE_HOT_DL_STATE_SQL),
    ("sorted_codes", stop_jobs.sorted_codes, stop_jobs.SORTED_CODES_SQL),
    ("sorted_lookup", stop_jobs.sorted_lookup, stop_jobs.SORTED_LOOKUP_SQL),
    ("distinct_strings", stop_jobs.distinct_strings, stop_jobs.DISTINCT_STRINGS_SQL),
    ("distinct_ints", stop_jobs.distinct_ints, stop_jobs.DISTINCT_INTS_SQL),
    ("column_profile", stop_jobs.column_profile, stop_jobs.COLUMN_PROFILE_SQL),
    ("approx_top_locations", stop_jobs.approx_top_locations,
     stop_jobs.APPROX_TOP_LOCATIONS_SQL),
    ("encode_stops", stop_jobs.encode_stops, stop_jobs.ENCODED_STOPS_SQL),
    ("day_part", stop_jobs.day_part, stop_jobs.DAY_PART_SQL),
    ("vehicle_code", stop_jobs.vehicle_code, stop_jobs.VEHICLE_CODE_SQL),
    ("model_year", stop_jobs.model_year, stop_jobs.MODEL_YEAR_SQL),
    ("race_code", stop_jobs.race_code, stop_jobs.RACE_CODE_SQL),
    ("gender_code", stop_jobs.gender_code, stop_jobs.GENDER_CODE_SQL),
    ("violation_code", stop_jobs.violation_code, stop_jobs.VIOLATION_CODE_SQL),
    ("yes_no_flags", stop_jobs.yes_no_flags, stop_jobs.YES_NO_FLAGS_SQL),
    ("out_of_state", stop_jobs.out_of_state, stop_jobs.OUT_OF_STATE_SQL),
    ("code_distribution", stop_jobs.code_distribution, stop_jobs.CODE_DISTRIBUTION_SQL),
    ("ingest_stop_lines", line_jobs.ingest_stop_lines, line_jobs.PARSED_RECORDS_SQL),
    ("line_quality_report", line_jobs.line_quality_report, line_jobs.LINE_QUALITY_SQL),
    ("rejected_lines", line_jobs.rejected_lines, line_jobs.REJECTED_LINES_SQL),
    ("drop_header", line_jobs.drop_header, line_jobs.DROP_HEADER_SQL),
    ("split_fields", line_jobs.split_fields, line_jobs.SPLIT_FIELDS_SQL),
    ("line_dictionaries", line_jobs.line_dictionaries, line_jobs.LINE_DICTIONARIES_SQL),
    ("injury_examples", stop_jobs.injury_examples, stop_jobs.INJURY_EXAMPLES_SQL),
    ("gender_examples", stop_jobs.gender_examples, stop_jobs.GENDER_EXAMPLES_SQL),
    ("success_rate", stop_jobs.success_rate, stop_jobs.SUCCESS_RATE_SQL),
    ("preview_rows", stop_jobs.preview_rows, stop_jobs.PREVIEW_ROWS_SQL),
    ("late_records", stop_jobs.late_records, stop_jobs.LATE_RECORDS_SQL),
    ("stop_conflicts", stop_jobs.stop_conflicts, stop_jobs.STOP_CONFLICTS_SQL),
    ("trimmed_lines", line_jobs.trimmed_lines, line_jobs.TRIMMED_LINES_SQL),
    ("arity_lines", line_jobs.arity_lines, line_jobs.ARITY_LINES_SQL),
    ("record_fields", line_jobs.record_fields, line_jobs.RECORD_FIELDS_SQL),
    ("parsed_records", line_jobs.parsed_records, line_jobs.PARSED_RECORDS_SQL),
    ("valid_states", stop_jobs.valid_states, stop_jobs.VALID_STATES_SQL),
    ("index_color", stop_jobs.index_color, stop_jobs.INDEX_COLOR_SQL),
    ("index_make", stop_jobs.index_make, stop_jobs.INDEX_MAKE_SQL),
    ("index_model", stop_jobs.index_model, stop_jobs.INDEX_MODEL_SQL),
    ("index_location", stop_jobs.index_location, stop_jobs.INDEX_LOCATION_SQL),
    ("index_driver_city", stop_jobs.index_driver_city, stop_jobs.INDEX_DRIVER_CITY_SQL),
    ("index_driver_state", stop_jobs.index_driver_state, stop_jobs.INDEX_DRIVER_STATE_SQL),
    ("index_dl_state", stop_jobs.index_dl_state, stop_jobs.INDEX_DL_STATE_SQL),
    ("index_vectors", stop_jobs.index_vectors, stop_jobs.INDEX_VECTORS_SQL),
    ("repeated_rows", stop_jobs.repeated_rows, stop_jobs.REPEATED_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = table_folder(scale)
    assert_same_bag(job(spark, folder), folder, sql)
