"""Properties of merges and keys against plain-Python models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martkit.operators.joins import lookup_first
from martkit.operators.keys import sequence_key
from martkit.operators.merge import insert_ignore, keyed_overwrite, upsert_columns

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.integers(min_value=0, max_value=6)
levels = st.one_of(st.none(), st.sampled_from(["free", "paid"]))
names = st.sampled_from(["Ann", "Bo", "Cy", " Ann"])


@SETTINGS
@given(
    target=st.dictionaries(keys, st.tuples(names, levels), max_size=5),
    batch=st.lists(st.tuples(keys, names, levels), max_size=12),
)
def test_upsert_matches_row_by_row_model(spark, target, batch):
    want = {k: list(v) for k, v in target.items()}
    for k, name, level in batch:  # rows applied in batch order
        if k in want:
            want[k][1] = level
        else:
            want[k] = [name, level]
    t = spark.createDataFrame([(k, n, lv) for k, (n, lv) in target.items()], "k int, name string, level string")
    b = spark.createDataFrame([(k, n, lv, i) for i, (k, n, lv) in enumerate(batch)], "k int, name string, level string, o int")
    got = {r.k: [r.name, r.level] for r in upsert_columns(t, b, ["k"], ["level"], ["o"]).collect()}
    assert got == want
    ignored = {r.k: [r.name, r.level] for r in insert_ignore(t, b, ["k"], ["o"]).collect()}
    for k, v in target.items():
        assert ignored[k] == list(v)
    assert set(ignored) == set(want)


@SETTINGS
@given(rows=st.lists(st.tuples(keys, keys, st.text(max_size=3)), max_size=15))
def test_keyed_overwrite_keeps_last_insert(spark, rows):
    want = {}
    for i, (a, b, v) in enumerate(rows):
        want[(a, b)] = (v, i)
    df = spark.createDataFrame([(a, b, v, i) for i, (a, b, v) in enumerate(rows)], "a int, b int, v string, o int")
    got = {(r.a, r.b): (r.v, r.o) for r in keyed_overwrite(df, ["a", "b"], ["o"]).collect()}
    assert got == want


@SETTINGS
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=40, unique=True),
       parts=st.integers(min_value=1, max_value=5))
def test_sequence_key_is_dense_and_repeatable(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    a = {r.v: r.id for r in sequence_key(df, ["v"], buckets=4).collect()}
    b = {r.v: r.id for r in sequence_key(df.repartition(parts), ["v"], buckets=4).collect()}
    assert sorted(a.values()) == list(range(len(values)))
    assert a == b


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from(["t1", "t2", None]), st.sampled_from([1.0, 2.0])), max_size=10),
       catalog=st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.sampled_from(["t1", "t2"]), st.sampled_from([1.0, 2.0])), max_size=6))
def test_lookup_never_fans_out(spark, events, catalog):
    e = spark.createDataFrame([(i, t, d) for i, (t, d) in enumerate(events)], "i int, song string, length double")
    c = spark.createDataFrame(catalog, "song_id string, title string, duration double")
    out = lookup_first(e, c, [("song", "title"), ("length", "duration")], ["song_id"]).collect()
    assert sorted(r.i for r in out) == list(range(len(events)))
    for r in out:
        matches = sorted(s for s, t, d in catalog if t == r.song and d == r.length)
        assert r.song_id == (matches[0] if matches else None)


@SETTINGS
@given(texts=st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=8), width=st.integers(min_value=0, max_value=30))
def test_byte_width_cut_keeps_the_longest_whole_prefix(spark, texts, width):
    from martkit.functions import utf8_prefix

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.c for r in df.select("i", utf8_prefix("s", width).alias("c")).collect()}
    for i, t in enumerate(texts):
        want = t
        while len(want.encode("utf-8")) > width:
            want = want[:-1]
        assert got[i] == want
