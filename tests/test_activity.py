from fleetlens.plans import activity
from tests.oracle import assert_same_rows, duck_rows, rows_of


def test_activity_rollup_matches_reference_sql(spark, sf01):
    df = activity.activity_rollup(spark, sf01)
    assert df.columns == [
        "taxi", "minute", "status", "operator", "ping_count",
        "gap_min_us", "gap_max_us", "gap_sum_us", "gap_first_us",
    ]
    assert_same_rows(rows_of(df), duck_rows(sf01, activity.ACTIVITY_ROLLUP_SQL), df.columns)
