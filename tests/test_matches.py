import math

import pytest

from draftlake.plans import matches as mt
from tests.compare import assert_same_rows, rows_of

CASES = [
    ("derive_patch", ["match_id"]),
    ("patch_dimension", ["patch"]),
    ("side_win_rate", ["patch", "region"]),
    ("remake_rate", ["patch"]),
    ("collection_lag", ["patch"]),
    ("filter_matches", ["match_id"]),
    ("split_by_time", ["match_id"]),
    ("clean_matches", ["match_id"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_match_queries_match_reference_sql(spark, sf001, duck001, name, key):
    got = getattr(mt, f"{name}_job")(spark, sf001)
    want = duck001.sql(getattr(mt, f"{name.upper()}_SQL")).df()
    assert len(want) > 0
    assert_same_rows(got, want, key)


def test_derive_patch_edge_versions(spark):
    rows = [("a", "15.4.700.1234", 1), ("b", " 15.4.700.1234 ", 1), ("c", "15.4", 1), ("d", "", 1),
            ("e", "bad", 1), ("f", "15", 1), ("g", "v15.x", 1), ("h", None, 1), ("i", "15.09.1", 1),
            ("j", "15.10.2", 1)]
    df = spark.createDataFrame(rows, "match_id string, game_version string, row_seq long")
    got = {r.match_id: (r.patch, r.major, r.minor) for r in mt.derive_patch(df).collect()}
    assert got["a"] == got["b"] == got["c"] == ("15.4", 15, 4)
    for k in "defgh":
        assert got[k] == (None, None, None)
    assert got["i"] == ("15.9", 15, 9)
    assert got["j"] == ("15.10", 15, 10)


def test_patch_order_is_numeric(spark):
    rows = [("a", "15.9.1", 1, 1), ("b", "15.10.1", 2, 2), ("c", "16.1.1", 3, 3)]
    df = spark.createDataFrame(rows, "match_id string, game_version string, game_creation long, row_seq long")
    got = {r.patch: r.patch_order for r in mt.patch_dimension(df).collect()}
    assert got == {"15.9": 1, "15.10": 2, "16.1": 3}


def test_duration_quantiles_within_rank_error(spark, sf001, duck001):
    got = rows_of(mt.approx_duration_quantiles_job(spark, sf001))
    durations = duck001.sql(
        "WITH " + mt.GAMES_SQL.strip() + " SELECT patch, game_duration FROM games "
        "WHERE game_duration IS NOT NULL").df()
    for row in got:
        group = durations[durations.patch.isna()] if row["patch"] is None else \
            durations[durations.patch == row["patch"]]
        values = sorted(group.game_duration.tolist())
        n = len(values)
        assert row["games"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert hi >= lo, "value not in group"
            assert lo - 0.01 * n <= target + 1e-9 and hi + 0.01 * n >= target - 1e-9


def test_patch_dimension_joins_release_metadata(spark):
    rows = [("a", "15.9.1", 1, 1), ("b", "15.10.1", 2, 2)]
    df = spark.createDataFrame(rows, "match_id string, game_version string, game_creation long, row_seq long")
    # Made-up release dates.
    meta = spark.createDataFrame([("15.9", "2025-05-01")], "patch string, release_date string")
    got = {r.patch: r.release_date for r in mt.patch_dimension(df, meta).collect()}
    assert got == {"15.9": "2025-05-01", "15.10": None}
