import pytest

from tests.conftest import duck_for, scale_dir
from tests.helpers import assert_same_rows
from wayfarer.plans import regions as R

CASES = [
    (R.widget_profile, R.WIDGET_PROFILE_SQL),
    (R.widget_profile_both_sides, R.WIDGET_PROFILE_BOTH_SIDES_SQL),
    (R.widget_trim, R.WIDGET_TRIM_SQL),
    (R.invalid_points_quarantine, R.INVALID_POINTS_QUARANTINE_SQL),
    (R.state_totals, R.STATE_TOTALS_SQL),
    (R.state_totals_trim_both, R.STATE_TOTALS_TRIM_BOTH_SQL),
    (R.point_region_assignment, R.POINT_REGION_ASSIGNMENT_SQL),
    (R.unassigned_points, R.UNASSIGNED_POINTS_SQL),
    (R.region_point_totals_left, R.REGION_POINT_TOTALS_LEFT_SQL),
    (R.geocode_state_matches, R.GEOCODE_STATE_MATCHES_SQL),
    (R.geocode_response_rejects, R.GEOCODE_RESPONSE_REJECTS_SQL),
    (R.geocode_state_totals, R.GEOCODE_STATE_TOTALS_SQL),
    (R.geocode_first_match_totals, R.GEOCODE_FIRST_MATCH_TOTALS_SQL),
    (R.state_code_lookup, R.STATE_CODE_LOOKUP_SQL),
    (R.choropleth_table, R.CHOROPLETH_TABLE_SQL),
    (R.quantile_class_breaks, R.QUANTILE_CLASS_BREAKS_SQL),
    (R.region_map_features, R.REGION_MAP_FEATURES_SQL),
    (R.region_assignment_crosscheck, R.REGION_ASSIGNMENT_CROSSCHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_region_jobs_match_sql(spark, scale, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d).execute(sql).df())
