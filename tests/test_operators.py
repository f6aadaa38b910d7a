from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from draftlake.operators.ids import assign_dense_ids
from draftlake.operators.keyed import first_per_key, first_per_key_nulls_distinct, upsert_latest
from draftlake.operators.runs import run_ids, summarize_runs


def test_dense_ids_follow_order_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(9)
    got = assign_dense_ids(df, "k", start=100, partitions=7).collect()
    ranks = {k: i for i, k in enumerate(sorted(r.k for r in got))}
    assert sorted(r.id for r in got) == list(range(101, 5101))
    assert all(r.id == 101 + ranks[r.k] for r in got)


def test_first_per_key_nulls_and_order(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", 3), (3, None, 9), (4, None, 1), (5, "b", None)],
                               "id long, k string, v long")
    assert sorted(r.id for r in first_per_key(df, ["k"], ["id"]).collect()) == [1, 3, 5]
    assert sorted(r.id for r in first_per_key_nulls_distinct(df, ["k"], ["id"]).collect()) == [1, 3, 4, 5]


def test_upsert_prefers_newer_and_changes_on_ties(spark):
    stored = spark.createDataFrame([("a", 1, "old"), ("b", 5, "keep")], "k string, v long, s string")
    changes = spark.createDataFrame([("a", 1, "new"), ("b", 4, "older")], "k string, v long, s string")
    got = {r.k: r.s for r in upsert_latest(stored, changes, ["k"], ["v"]).collect()}
    assert got == {"a": "new", "b": "keep"}


def _streaks_brute(rows):
    best, run = {}, {}
    for player, t, m, win in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        run[player] = run.get(player, 0) + 1 if win else 0
        best[player] = max(best.get(player, 0), run[player])
    return best


games = st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.integers(0, 20 * 3_600_000),
                           st.booleans()), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=games, chunk=st.sampled_from([1_000, 3_600_000, 86_400_000]))
def test_run_ids_equal_a_sequential_scan(spark, rows, chunk):
    data = [(p, t, f"m{i:03d}", w) for i, (p, t, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "puuid string, game_creation long, match_id string, win boolean")
    runs = run_ids(df, ["puuid"], ["game_creation", "match_id"], "game_creation", starts=~F.col("win"),
                   chunk_size=chunk)
    got = {r.puuid: r.longest for r in runs.where("win").groupBy("puuid", "run_id").count()
           .groupBy("puuid").agg(F.max("count").alias("longest")).collect()}
    want = {p: n for p, n in _streaks_brute(data).items() if n > 0}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["p1", "p2"]), st.integers(0, 10 * 3_600_000),
                               st.integers(60, 3000)), min_size=1, max_size=40),
       chunk=st.sampled_from([1_000, 3_600_000, 86_400_000]))
def test_session_runs_equal_a_sequential_scan(spark, rows, chunk):
    data = [(p, t, f"m{i:03d}", d) for i, (p, t, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "puuid string, game_creation long, match_id string, game_duration long")
    end = F.col("game_creation") + F.lit(1000) * F.col("game_duration")
    runs = run_ids(df, ["puuid"], ["game_creation", "match_id"], "game_creation", starts=None, carry=end,
                   starts_from_previous=lambda prev: prev.isNull() | (F.col("game_creation") > prev + 3_600_000),
                   chunk_size=chunk)
    got = {(r.puuid, r.match_id): r.run_id for r in runs.collect()}
    want, prev_end, sid = {}, {}, {}
    for p, t, m, d in sorted(data, key=lambda r: (r[0], r[1], r[2])):
        if p not in prev_end or t > prev_end[p] + 3_600_000:
            sid[p] = sid.get(p, 0) + 1
        prev_end[p] = t + 1000 * d
        want[(p, m)] = sid[p]
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["p1", "p2", None]), st.integers(-3_600_000, 10 * 3_600_000),
                               st.integers(60, 3000), st.booleans()), min_size=1, max_size=50),
       chunk=st.sampled_from([1_000, 3_600_000, 86_400_000]))
def test_run_summaries_equal_a_sequential_scan(spark, rows, chunk):
    data = [(p, t, f"m{i:03d}", d, w) for i, (p, t, d, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "puuid string, t long, match_id string, seconds long, win boolean")
    summary = lambda **kw: {r.puuid: (r["rows"], r.counted, r.runs, r.longest) for r in summarize_runs(
        df, ["puuid"], ["t", "match_id"], "t", chunk_size=chunk, **kw).collect()}
    sessions, streaks = {}, {}
    ended = {}
    for p, t, _, d, win in sorted(data, key=lambda r: (r[1], r[2])):
        if p not in ended or t > ended[p] + 3_600_000:
            sessions.setdefault(p, []).append(0)
        sessions[p][-1] += 1
        ended[p] = t + 1000 * d
        streaks.setdefault(p, []).append(win)
    assert summary(carry=F.col("t") + 1000 * F.col("seconds"), starts=lambda ended, t: t > ended + 3_600_000) == {
        p: (sum(s), sum(s), len(s), max(s)) for p, s in sessions.items()}
    runs = {p: "".join("L" if not w else "W" for w in s) for p, s in streaks.items()}
    assert summary(carry=F.col("win"), starts=lambda won, t: ~won, counted=F.col("win")) == {
        p: (len(s), s.count("W"), 1 + s[:-1].count("L"), max(map(len, s.split("L")))) for p, s in runs.items()}


def test_run_summaries_shuffle_rows_once(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id").alias("t"))
    out = summarize_runs(df, ["g"], ["t"], "t", carry=F.col("t"), starts=lambda before, t: t > before + 3, chunk_size=10)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_dense_ids_with_nulls_ties_and_sparse_values(spark):
    values = [None, None, -5, 0, 7, 7, 7, 2**40, 2**62, 2**62 + 1]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k long, i long").repartition(3)
    for partitions in (None, 1, 4, 50):
        got = sorted(assign_dense_ids(df, "k", partitions=partitions).collect(), key=lambda r: r.id)
        assert [r.id for r in got] == list(range(1, 11)) and [r.k for r in got] == values
    assert assign_dense_ids(df.where("i < 0"), "k").count() == 0
