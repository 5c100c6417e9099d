"""Passenger trips and the supply and demand of areas."""

import datetime as dt

import pytest

from fleetlens.plans import trips
from fleetlens.schemas import envelope_table_schema
from tests.oracle import assert_same_rows, duck_rows, rows_of

FIELDS = ("taxi", "timestampUTC", "status", "operator", "lat", "lon")


@pytest.mark.parametrize("job,sql", [
    (trips.occupied_trips, trips.OCCUPIED_TRIPS_SQL),
    (trips.area_supply_demand, trips.AREA_SUPPLY_DEMAND_SQL),
], ids=["occupied_trips", "area_supply_demand"])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    df = job(spark, sf01)
    rows = rows_of(df)
    assert rows
    assert_same_rows(rows, duck_rows(sf01, sql), df.columns)


def test_hand_built_trips(spark, tmp_path):
    # Made-up pings: a blank status does not end a trip, a long silence does, (0, 0) is no fix.
    pings = [
        ("07:00:00", "Occupied ", 45.0, -73.0), ("07:01:00", None, 46.0, -73.0), ("07:02:00", "occupied", 0.0, 0.0),
        ("07:03:00", "occupied", 45.0, -72.0), ("07:08:01", "occupied", None, None), ("07:09:00", "free", 45.0, -72.0),
        ("07:09:30", "occupied", 45.0, -72.0),
    ]
    items = [("A", f"2026-03-02T{at}Z", status, "op", lat, lon) for at, status, lat, lon in pings]
    spark.createDataFrame(
        [(1, "2026-03-02T07:10:00.000Z", "2026-03-02T07:10:00Z", items)], envelope_table_schema(FIELDS)
    ).write.parquet(f"{tmp_path}/position_envelopes.parquet")

    def at(h, m, s):
        return dt.datetime(2026, 3, 2, h, m, s)

    got = sorted(map(tuple, trips.occupied_trips(spark, str(tmp_path)).collect()))
    assert [r[:9] for r in got] == [
        ("A", at(7, 0, 0), at(7, 3, 0), 180.0, 3, 45.0, -73.0, 45.0, -72.0),
        ("A", at(7, 8, 1), at(7, 8, 1), 0.0, 1, None, None, None, None),
        ("A", at(7, 9, 30), at(7, 9, 30), 0.0, 1, 45.0, -72.0, 45.0, -72.0),
    ]
    assert got[0][9] == pytest.approx(78.626, abs=0.01) and got[1][9] is None and got[2][9] == 0
    areas = sorted(map(tuple, trips.area_supply_demand(spark, str(tmp_path)).collect()))
    assert areas == [(at(7, 0, 0), 4500, -7300, 0, 1), (at(7, 0, 0), 4500, -7200, 1, 1)]
