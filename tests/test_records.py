"""Jobs over the stored table, compared with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from apsis.plans import records
from apsis.plans import records_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (records.stable_record_ids, sql.STABLE_IDS_OF_RECORDS_SQL),
    (records.record_null_profile, sql.NULL_PROFILE_SQL),
    (records.duplicate_key_report, sql.DUPLICATE_KEYS_SQL),
    (records.diameter_sanity_check, sql.DIAMETER_PROBLEMS_SQL),
    (records.orphan_record_names, sql.ORPHAN_NAMES_SQL),
    (records.hazard_flag_conflicts, sql.HAZARD_CONFLICTS_SQL),
    (records.reconcile_topic_vs_table, sql.TOPIC_TABLE_DIFFERENCES_SQL),
    (records.unseen_catalog_objects, sql.UNSEEN_CATALOG_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, base, duck, job, query):
    assert_same_rows(job(spark, base), duck, query)
