"""Each job against its reference SQL, run in DuckDB over the same tables."""

import pytest
from tests.oracle import assert_same_rows, duck_rows, rows_of


def test_last_seen_snapshot_matches_reference_sql(spark, sf01):
    from fleetlens.plans import snapshot

    df = snapshot.last_seen_snapshot(spark, sf01)
    assert df.columns == ["taxi", "timestampUTC", "status", "json"]
    assert_same_rows(rows_of(df), duck_rows(sf01, snapshot.LAST_SEEN_SNAPSHOT_SQL), df.columns)
