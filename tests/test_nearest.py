"""Spatial reports against a brute-force DuckDB search, and plan checks."""

import pytest

from geoenrich.operators import spatial
from geoenrich.plans import nearest
from geoenrich.sources.tables import GAZETTEER_SCHEMA
from tests.oracle import assert_same

CASES = [
    (nearest.nearest_postcode, nearest.NEAREST_POSTCODE_SQL),
    (nearest.k_nearest_postcodes, nearest.K_NEAREST_POSTCODES_SQL),
    (nearest.points_within_radius_counts, nearest.POINTS_WITHIN_RADIUS_COUNTS_SQL),
    (nearest.postcode_coverage_by_district, nearest.POSTCODE_COVERAGE_BY_DISTRICT_SQL),
    (nearest.unmatched_points_by_cell, nearest.UNMATCHED_POINTS_BY_CELL_SQL),
    (nearest.match_distance_by_district, nearest.MATCH_DISTANCE_BY_DISTRICT_SQL),
    (nearest.top_districts, nearest.TOP_DISTRICTS_SQL),
    (nearest.match_rate_by_source_file, nearest.MATCH_RATE_BY_SOURCE_FILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001, rel=1e-7)


def test_plan_has_no_nested_loop_or_python(spark, sf001):
    plan = nearest.nearest_postcode(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cells_of_the_postcode_list_are_compiled(spark):
    """Spreading postcodes over cells uses no lambda functions, which Spark interprets for every cell."""
    postcodes = spark.createDataFrame([("QA1 0AA", "District", "Region", 51.5, -0.1)], GAZETTEER_SCHEMA)
    cells = spatial.build_index(postcodes).cells
    assert "lambdafunction" not in cells._jdf.queryExecution().executedPlan().toString()
    assert cells.count() == 9
