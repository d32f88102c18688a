"""Groups by shared shingles against a comparison of all pairs, on texts made up for the test."""

import random
import re

import pytest

from martkit.llm import overlap


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def groups(texts, size, share):
    """Smallest id reachable for each id, by comparing every pair."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    least = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if least[a] < least[b] and both and 100 * both >= share * len(sets[a] | sets[b]):
                    least[b], changed = least[a], True
    return {i: (len(sets[i]), least[i]) for i in texts}


def made_up_texts():
    rng = random.Random(3)

    def word():
        return "".join(rng.choices("abcdeé", k=4))

    texts = [None, "", " \n", "one", "ONE", "One two", "one  two", "x" * 5000, "a b c d e f g h " * 300]
    for length in (9, 40, 120, 400):
        base = [word() for _ in range(length)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 9, 14):
            other = list(base)
            for _ in range(changes):
                other[rng.randrange(length)] = word()
            texts.append(" ".join(other).title() if changes == 1 else "\t".join(other))
        texts.append(" ".join(base[: -length // 12] + [word()]))
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x", i) for i, t in made_up_texts().items()]
    return spark.createDataFrame(rows + rows[9:11], "doc_id long, text string, u long, key string, part long").repartition(3).cache()


@pytest.mark.parametrize(("size", "share"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("held", [overlap.HELD, 300])
def test_groups_match_all_pairs(docs, monkeypatch, size, share, held):
    monkeypatch.setattr(overlap, "HELD", held)  # the small one divides clusters over tasks
    rows = overlap.overlap_groups(docs, size, share).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(made_up_texts(), size, share)


def test_empty_table_and_null_ids(docs, spark):
    assert overlap.overlap_groups(docs.where("doc_id < 0")).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted(overlap.overlap_groups(rows).collect(), key=str) == [(4, 1, 4), (None, 0, None), (None, 1, 4)]


def test_linked_sets_share_a_part():
    rng = random.Random(8)
    for size in (1, 2, 9, 10, 30, 300):
        for _ in range(30):
            words = [str(rng.random()) for _ in range(size + 2)]
            a = overlap.shingle_set(" ".join(words), 3)
            b = overlap.shingle_set(" ".join(words[rng.randint(0, size // 12) :]), 3)
            both = len(set(a.tolist()) & set(b.tolist()))
            if 100 * both >= 90 * (len(a) + len(b) - both):
                assert set(overlap.part_hashes(a, 90).tolist()) & set(overlap.part_hashes(b, 90).tolist())
