"""Reports over current approaches, compared with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from apsis.plans import approaches
from apsis.plans import approaches_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (approaches.dedup_latest_messages, sql.LATEST_PER_APPROACH_SQL),
    (approaches.daily_approach_summary, sql.DAILY_SUMMARY_SQL),
    (approaches.closest_approaches_top10_monthly, sql.CLOSEST_TEN_PER_MONTH_SQL),
    (approaches.hazardous_close_calls, sql.HAZARDOUS_CLOSE_CALLS_SQL),
    (approaches.size_band_hazard_rate, sql.SIZE_BAND_RATES_SQL),
    (approaches.velocity_histogram, sql.VELOCITY_BUCKETS_SQL),
    (approaches.object_approach_history, sql.APPROACH_HISTORY_PER_NAME_SQL),
    (approaches.rolling_7day_hazard_counts, sql.ROLLING_WEEK_COUNTS_SQL),
    (approaches.new_objects_per_date, sql.FIRST_SEEN_PER_DATE_SQL),
    (approaches.monthly_hazard_cube, sql.HAZARD_CUBE_SQL),
    (approaches.velocity_outliers_zscore, sql.SPEED_OUTLIERS_SQL),
    (approaches.miss_distance_lunar_bands, sql.LUNAR_BANDS_SQL),
    (approaches.monthly_hazard_trend, sql.MONTHLY_TREND_SQL),
    (approaches.catalog_enrichment, sql.ENRICHED_APPROACHES_SQL),
    (approaches.orbit_class_breakdown, sql.ORBIT_CLASS_SHARES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, base, duck, job, query):
    assert_same_rows(job(spark, base), duck, query)
