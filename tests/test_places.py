"""Facility groups, stops for a mobile unit and mentioned addresses, on rows made up for the tests."""

import datetime as dt
import math
import random

from geoenrich.operators.facilities import group_listings, merge_listings
from geoenrich.operators.groups import components
from geoenrich.operators.mentions import locate_mentions
from geoenrich.operators.stops import choose_stops


def km(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def smallest_reachable(links, ids):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_equal_brute_force(spark):
    r = random.Random(3)
    links = [(r.randrange(80), r.randrange(80)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)] + [(5, 5)]
    want = smallest_reachable(links, {i for pair in links for i in pair})
    got = {x.node: x.root for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: want[n] for n in got} and {i for a, b in links if a != b for i in (a, b)} == set(got)


def test_facility_groups_equal_brute_force(spark):
    r = random.Random(8)
    names = ["Oak Clinic", "OAK-CLINIC", "Oak Clinics", "Oak Klinik", "Elm Dental", "Elm Dentl", "A", "Bc", "", None, "--"]
    rows = [(i, r.choice(names), -83 + r.randrange(8) * .0006, 42 + r.randrange(8) * .0005) for i in range(90)]
    rows += [(i, "Oak Clinic", 179.9999 if i % 2 else -179.9999, 0.0) for i in (200, 201)] + [(300, "Oak Clinic", None, None), (301, "Oak Clinic", None, None)]
    key = {i: " ".join("".join(c if c.isalnum() else " " for c in (n or "").upper()).split()) for i, n, _, _ in rows}
    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and key[a[0]] and key[b[0]] and None not in (a[2], b[2])
             and km(a[2:], b[2:]) <= .1 and edits(key[a[0]], key[b[0]]) <= 2]
    got = group_listings(spark.createDataFrame(rows, "listing_id long, name string, lon double, lat double")).collect()
    assert {g.listing_id: g.facility_id for g in got} == smallest_reachable(links, key) and len(got) == len(rows)


def test_a_facility_takes_the_latest_name_and_phone(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, 1, "medical", "Old", "1", day[0]), (5, 1, "dental", "New", None, day[2]), (4, 1, "dental", "Tied", "2", day[2]), (9, 9, "b", None, "3", day[1])]
    grouped = spark.createDataFrame(rows, "listing_id long, facility_id long, category string, name string, phone string, updated_at timestamp")
    assert sorted(map(tuple, merge_listings(grouped).collect())) == [
        (1, [1, 4, 5], ["dental", "medical"], "New", None), (9, [9], ["b"], None, "3")]


def test_stops_equal_greedy_choice(spark):
    r = random.Random(5)
    places = [(f"t{i:02}", r.uniform(-83.1, -83), r.uniform(42, 42.1)) for i in range(40)]
    points = [(r.gauss(-83.05, .03), r.gauss(42.05, .03)) for _ in range(300)]
    points += points[:1] * 50 + [(None, 42.0), (10.0, 10.0)]
    left, want = [p for p in points if None not in p], []
    while len(want) < 60:
        gain, name, at = min((-sum(km(p, q[1:]) <= 2 for p in left), q[0], q[1:]) for q in places)
        if not gain:
            break
        left = [p for p in left if km(p, at) > 2]
        want.append((len(want) + 1, name, -gain, -gain + (want[-1][3] if want else 0)))
    table = spark.createDataFrame(points, "lon double, lat double")
    spots = spark.createDataFrame(places, "geoid string, lon double, lat double")
    assert [tuple(x) for x in choose_stops(table, spots, "geoid", stops=60).collect()] == want
    assert [tuple(x) for x in choose_stops(table, spots, "geoid", stops=3).collect()] == want[:3]
    assert choose_stops(table.limit(0), spots, "geoid").collect() == []


SEGMENTS = [  # range, line, street, city, zip, from, to
    (1, 10, "Oak Street", "Flint", "48503", 1, 99), (2, 11, "Oak St", "Grand Blanc", "48439", 99, 1),
    (3, 12, "N Oak St", "Flint", "48503", 1, 99), (4, 13, "Oak St N", "Flint", None, 1, 99), (5, 14, "", "Flint", "48503", 1, 99),
    (6, 15, "Elm Rd", None, "48503", 2, 2), (7, 16, "9 Mile Rd", "", "48000", 1, 199), (8, 17, "Ash Ct", "Flint", "48503", 1, 9), (9, 18, "Ash Ct", "Flint", "48503", 1, 9)]


def mentions(spark, rows):
    kind = "range_id long, line_id long, street string, city string, zip string, from_number long, to_number long"
    segments = spark.createDataFrame(SEGMENTS, kind).selectExpr(
        "*", "'L' side", "'MI' state", "'g' || range_id geoid", "0D from_lon", "0D from_lat", "98D to_lon", "49D to_lat")
    entries = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, street string, rest string")
    found = locate_mentions(entries, segments, "id", ["street"], ["street", "rest"]).orderBy("id").collect()
    assert [f.id for f in found] == list(range(len(rows)))
    return found


def test_mentioned_addresses(spark):
    cases = [
        (("c/o Ann, 11 oak street apt 4, FLINT mi", None), "Match", 10),
        (("11 Oak St", "grand-blanc"), "Match", 11),
        (("11 Oak St", "484391234"), "Match", 11),
        (("11 Oak St", "4843"), "No_Match", None),
        (("11 Oak St", "Grand Flintstone"), "No_Match", None),
        (("11 N Oak St", "Flint"), "Match", 12),
        (("11 Oak St N", "Flint"), "Match", 13),  # the longer street counts
        (("12 Oak St", "Flint"), "No_Match", None),  # the other side of the street
        (("11 Oak St and 11 Oak St", "Flint 48503"), "Match", 10),
        (("11 Oak St or 13 Oak St", "Flint"), "Tie", None),
        (("2 Elm Road 48503", None), "Match", 15),
        (("101 9 Mile Rd", "48000"), "Match", 16),
        (("5 Ash Court", "Flint"), "Tie", None),
        (("99999999999999999999 Oak St", "Flint"), "No_Match", None),
        ((None, "Flint"), "No_Match", None), (("", ""), "No_Match", None),
        (("x " * 20000 + "11 Oak St", "Flint"), "Match", 10),
    ]
    found = mentions(spark, [c[0] for c in cases])
    assert [(f.match_status, f.line_id) for f in found] == [c[1:] for c in cases]
    assert (found[0].lon, found[0].lat, found[0].geoid) == (10.0, 5.0, "g1") and found[10].lon == 49.0
