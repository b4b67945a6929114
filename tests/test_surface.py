"""Map cells around stations, against all cells of the neighbourhood."""

import datetime as dt
import math

from airshed.operators.surface import cells_in_reach, pollution_surface


def _km(lat_a, lon_a, lat_b, lon_b):
    a, b, c, d = map(math.radians, (lat_a, lon_a, lat_b, lon_b))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_cells_beside_the_date_line_and_a_pole(spark):
    # Made-up stations.
    places = [("line", 10.0, 179.99), ("edge", -20.0, -180.0), ("north", 89.5, 30.0), ("pole", 89.98, 0.0)]
    found = {}
    for r in cells_in_reach(spark.createDataFrame(places, "station string, lat double, lon double"), 5.0).collect():
        assert (r.station, r.cell_lat, r.cell_lon) not in found
        found[r.station, r.cell_lat, r.cell_lon] = r.km
    expected = {}
    for name, lat, lon in places:
        for i in range(math.floor(lat * 100) - 7, min(math.floor(lat * 100) + 8, 9000)):
            for j in range(-18000, 18000):
                km = _km(lat, lon, (i + 0.5) / 100, (j + 0.5) / 100)
                if km <= 5:
                    expected[name, i, j] = km
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) < 1e-6 for k in found)


def test_five_nearest_with_ties_by_name(spark):
    day = dt.date(2026, 3, 1)
    # Made-up stations: seven at one place, and some that cannot be placed.
    names = [f"s{i}" for i in range(7)]
    sites = [(n, "station", 1.005, 2.005) for n in names] + [("lost", "station", None, 2.0), ("far", "station", 95.0, 2.0),
                                                              ("road", "corridor", 1.005, 2.005)]
    daily = [(n, day, float(i)) for i, n in enumerate(names)] + [(n, day, 999.0) for n in ("lost", "far", "road", "unknown")]
    cells = pollution_surface(spark.createDataFrame(daily, "station string, local_date date, avg_aqi double"),
                              spark.createDataFrame(sites, "site string, kind string, lat double, lon double")).collect()
    assert {(round(r.aqi, 9), r.stations) for r in cells} == {(2.0, 5)}
    assert min(r.nearest_km for r in cells) < 1e-9 and max(r.nearest_km for r in cells) <= 5
