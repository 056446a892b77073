"""Saved-result reports against their DuckDB statements."""

import pytest

from geoenrich.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.quality_report, reports.QUALITY_REPORT_SQL),
    (reports.null_counts, reports.NULL_COUNTS_SQL),
    (reports.distinct_counts, reports.DISTINCT_COUNTS_SQL),
    (reports.duplicate_counts, reports.DUPLICATE_COUNTS_SQL),
    (reports.most_common, reports.MOST_COMMON_SQL),
    (reports.least_common, reports.LEAST_COMMON_SQL),
    (reports.top_postcodes, reports.TOP_POSTCODES_SQL),
    (reports.postcode_frequency_ranking, reports.POSTCODE_FREQUENCY_RANKING_SQL),
    (reports.outcome_description_audit, reports.OUTCOME_DESCRIPTION_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_odd_tables(spark, query, sql):
    from tests.conftest import data_root
    import os
    odd = os.path.join(data_root(), "odd")
    assert_same(query(spark, odd), sql, odd)
