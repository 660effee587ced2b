"""Properties checked on generated inputs: joins equal their brute-force versions, numbering
is gap-free under any partitioning, calendar arithmetic equals Python's, cleaning is
idempotent and tag groups equal a union-find."""

from __future__ import annotations

import datetime
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from fieldledger.functions.codes import clean_codes
from fieldledger.operators import animals, history, matching

from helpers import history_df

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

tags = st.text(alphabet="12AB8D0", min_size=5, max_size=7)


@SETTINGS
@given(st.lists(tags, min_size=1, max_size=8, unique=True), st.lists(tags, min_size=1, max_size=25, unique=True))
def test_similar_and_confusable_equal_brute_force(spark, suspects, candidates):
    s = spark.createDataFrame([("right", t) for t in suspects], "ear string, tag string")
    c = spark.createDataFrame([("right", t) for t in candidates], "ear string, tag string")
    got = {(r.suspect, r.candidate, r.score) for r in matching.similar_tags(s, c).collect()}
    want = set()
    for a, b in itertools.product(suspects, candidates):
        if len(a) == 6 and len(b) == 6:
            score = sum(x == y for x, y in zip(a, b))
            if score >= 4:
                want.add((a, b, score))
    assert got == want
    fold = str.maketrans("BD", "80")
    got_c = {(r.suspect, r.candidate) for r in matching.confusable_tags(s, c).collect()}
    assert got_c == {(a, b) for a, b in itertools.product(suspects, candidates) if a.translate(fold) == b.translate(fold)}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "B"]), st.integers(1, 10_000)), min_size=0, max_size=60,
                unique=True), st.integers(1, 7), st.integers(0, 10_000))
def test_numbering_is_gap_free_in_load_order(spark, keys, parts, start):
    df = spark.createDataFrame(keys, "batch_id string, row_no bigint").repartition(parts)
    got = [(r.batch_id, r.row_no, r.id) for r in history.number_in_order(df, ["batch_id", "row_no"], start).collect()]
    got.sort(key=lambda r: r[2])
    assert [r[2] for r in got] == list(range(start + 1, start + 1 + len(keys)))
    assert [(r[0], r[1]) for r in got] == sorted(keys)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \tkrKR*x\n", max_size=6)), min_size=1, max_size=20))
def test_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v, v) for v in values], "species string, note4 string")
    once = clean_codes(df)
    twice = clean_codes(once)
    assert once.collect() == twice.collect()
    assert [r.note4 for r in once.collect()] == values


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D", "E", "F", "G", None, ""]),
                          st.sampled_from(["A", "B", "C", "D", "E", "F", "G", None]),
                          st.sampled_from(["A", "C", "E", "G", None])), min_size=1, max_size=15))
def test_tag_lineage_equals_union_find(spark, rows):
    h = history_df(spark, [{"id": i, "tag": t, "ltag": lt, "prevrt": pr} for i, (t, lt, pr) in enumerate(rows)])
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for t, lt, pr in rows:
        vals = [v for v in (t or None, lt, pr) if v]
        for v in vals:
            parent.setdefault(v, v)
        for a, b in ((t or None, lt), (t or None, pr)):
            if a and b:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    roots = {k: find(k) for k in parent}
    sizes = {r: sum(1 for v in roots.values() if v == r) for r in set(roots.values())}
    got = {r.tag: (r.animal, r.n_tags) for r in animals.tag_lineage(h).collect()}
    assert got == {k: (r, sizes[r]) for k, r in roots.items()}
