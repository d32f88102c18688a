"""Each corpus operator against a brute-force version, on small rows made up for the test."""

import base64
import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from martkit.llm import attention, bpe, language, packing, pii, quality, queries, rules, scoring, search, sharding, simhash

WORD = r"[^\x20\x09-\x0D]+"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    syllables = {"a": ["tha", "ing", "er", "ou", "st"], "b": ["ñe", "ción", "ll", "os", "que"]}
    texts: list[str | None] = [None, "", " \n\t ", "###", "one", "Two words", "x" * 3000, "a b c d e f g h " * 6]
    for i in range(60):
        words = ["".join(rng.choices(syllables["ab"[i % 2]], k=rng.randint(1, 3))) for _ in range(rng.randint(20, 90))]
        texts.append(" ".join(words).capitalize() + ".\nSame line here.\nSame line here.")
    texts += [texts[10], texts[10], texts[11] + " more", texts[12].replace(" ", "  ", 3)]
    # Made-up identifiers.
    texts.append("Mail ann.b@mail.example.com, or x@y; call +1 (017) 555-7713 from 10.0.0.255 or 1.2.3.999. Card 4111 1111 1111 1111, not 4111111111111112")
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with repeated rows, null columns and names that operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "ab"[i % 2], None if i % 5 == 0 else "s", i, "x") for i, t in enumerate(made_up_texts())]
    rows += [rows[9]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard long, word string").repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def empty(docs):
    return docs.where("doc_id < 0")


def test_languages(docs):
    labelled = language.labelled_text(docs, "text", "lang", 2000, "doc_id")
    found = {r.doc_id: r for r in language.identify(docs, labelled).collect()}
    assert {found[i].lang_pred for i in (0, 1, 2, 3)} == {"und"}
    assert all(found[i].lang_pred == "ab"[i % 2] for i in range(8, 68))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(empty(docs), labelled).count() == 0
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_labelled_passages_lie_anywhere_in_long_texts(spark):
    rows = [(i, "early " * 1000 + "late " * 1000, "en") for i in range(20)]
    sample = language.labelled_text(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", 15_000, "doc_id")
    assert {"early", "late"} <= set(sample["en"].split()) and len(sample["en"]) <= 15_000


def test_phrases_are_longest_matches():
    source, automata = " banana bandana ", language.Automata(["banana bandana"])

    def phrases(word):
        rest, count = f" {word} ", 0
        while rest:
            size = max((k for k in range(len(rest) + 1) if rest[:k] in source), default=0)
            rest, count = rest[max(size, 1) :], count + 1
        return count

    words = ["ban", "nab", "xyz", "bananas", "dan", "andan", "naxan", "nabandxan" * 50, *["anda"] * 70]
    assert automata.phrases(words)[:, 0].tolist() == [phrases(w) for w in words]


def counts(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    again = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_rules(docs, texts):
    rows = rules.judge(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert rules.judge(empty(docs)).count() == 0


def test_quality_cutoffs_follow_the_group(spark):
    clean = [(i, " ".join(f"w{i}x{k}" + "#" * (i % 2) for k in range(40)), "en", "marks" if i % 2 else "plain") for i in range(900)]
    odd = [(1000, " ".join(f"v{k}#" for k in range(40)), "en", "plain")]
    kept = {r.doc_id: r.kept for r in rules.judge(spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(1000) and all(kept.values())


def best_division(points):
    """(explained share, size of the lower part, cutoff) by trying all divisions."""
    found = [(0.0, 0, 0.0)]
    for i in range(1, len(points)):
        if points[i] > points[i - 1]:
            within = sum(len(p) * np.var(p) for p in (points[:i], points[i:]))
            found.append((1 - within / (len(points) * np.var(points)), i, (points[i - 1] + points[i]) / 2))
    return max(found)


def test_quantiles_are_divided_where_parts_lie_apart(spark):
    rng = random.Random(4)
    rows = [[1.0], [0.0] * 9, [0.0] * 30 + [0.4, 0.5, 3.0], [0.0, 1.0], *(sorted(rng.expovariate(1) for _ in range(n)) for n in (3, 20, 60))]
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, points array<double>")
    found = {r.i: r.d for r in table.select("i", rules.let(F.col("points"), rules.best_division).alias("d")).collect()}
    for i, r in enumerate(rows):
        assert (found[i].explained or 0.0, found[i]["size"], found[i].cutoff) == pytest.approx(best_division(r), abs=1e-9)


def test_junk_that_base_rules_pass_is_found_in_every_source(spark):
    def text(i, marks):  # made-up words, some followed by marks
        return " ".join(f"w{i}x{k}" + "#" * (k < marks) for k in range(40))

    # One in twenty documents is junk, but two thirds of source "dirty" are.
    rows = [(i, text(i, 20 if i % 20 == 0 else i % 2), "en", f"s{i % 3}") for i in range(900)]
    rows += [(1000 + i, text(i, 25 if i % 3 else 0), "en", "dirty") for i in range(30)]
    judged = rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == {i for i, t, _, _ in rows if t.count("#") > 1}


def simhash_of(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], limit: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= limit and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_near_duplicates(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: simhash_of(t) for i, t in texts.items()}
    least = groups(prints, 2)
    assert len(rows) == docs.count()
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == least[r.doc_id] for r in rows)
    assert sum(r.first for r in rows) == len(set(least.values()))
    assert simhash.near_duplicates(empty(docs)).count() == 0


@pytest.mark.parametrize("subtrie", [200_000, 3])
def test_near_fingerprints_in_divided_tries(spark, monkeypatch, subtrie):
    monkeypatch.setattr(simhash, "SUBTRIE", subtrie)
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values)[:25]:
        values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(6)}
    signed = {v - (v >> 63 << 64): v for v in values}
    found = simhash.components(simhash.near_pairs(spark.createDataFrame([(s,) for s in signed], "fp long"), 2)).collect()
    group = {s: s for s in signed} | {r.u: r.v for r in found}
    want = groups({s: signed[s] for s in sorted(signed)}, 2)
    assert group == want


def test_personal_data(docs, texts):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def plain(text):
        out = []
        for k, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
                good = {"email": True, "ip": max(map(int, m[0].split("."))) <= 255 if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}
                if good[kind]:
                    out.append((m.start(), k, m.end()))
        return sorted(out)

    found = pii.find(docs, keep=("doc_id", "text"))
    rows = found.collect()
    assert len(rows) == docs.count()
    assert all([tuple(s) for s in r.base] == plain(texts[r.doc_id]) for r in rows)
    odd = ["a@b.com_x@d.org @x.y a@@b.c", "1.2.3.4.5.6.7.8 300.1.1.1", "+1 2 3 4 5 6 7 8 9 +", "0" * 5000]
    assert all(pii.seeds(t) == plain(t) for t in odd)
    last = max(texts)
    assert pii.redact(found).where(F.col("doc_id") == last).first().text.startswith("Mail <email>, or x@y; call <phone> from <ip> or 1.2.3.999. Card <card>,")
    assert pii.find(empty(docs)).count() == 0


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up identifiers.
    rows = [(1, "a@b.org c@d.org e@f.org 10.0.0.1 10.0.0.2 +1 555 010 1000"), (2, "4111 1111 1111 1111"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, found)) == [(1, 3, 2, 0, 1), (2, 0, 0, 1, 0), (3, 0, 0, 0, 0)]


def test_contexts_reveal_identifiers(spark):
    # Made-up phone numbers after the same two words; one of them has no known format.
    rows = [(i, f"some text {i} please call +1 555 010 {1000 + i} today") for i in range(9)] + [(9, "please call 555-0199-22 today"), (10, "room 555-0199-23 today")]
    found = {r.doc_id: r for r in pii.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[9].spans] == [(12, 3, 23)] and not found[9].base and not found[10].spans


def test_found_identifiers_teach_new_patterns(spark):
    # Made-up phone numbers; those after "ring me" have no known format.
    rows = [(i, f"some text {i} please call +1 555 010 {1000 + i} today") for i in range(9)]
    rows += [(10 + i, f"please call 555-0199-2{i} today") for i in range(4)] + [(20 + i, f"or ring me 555-0199-2{i} tonight") for i in range(4)]
    rows += [(30, "or ring me 555-0177-31 tonight"), (31, "or buy item 555-0177-32 tonight")]
    found = {r.doc_id: r for r in pii.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[30].spans] == [(11, 3, 22)] and not found[31].spans


def test_a_span_has_one_kind(spark):
    # Made-up addresses and numbers; the last number stands between patterns of both kinds.
    rows = [(i, f"server at 10.0.0.{i} was down") for i in range(9)] + [(10 + i, f"x{i} +1 555 010 {1000 + i} is my number") for i in range(9)]
    rows += [(20, "server at 555-0199-22 is my number")]
    found = pii.find(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 20").first()
    assert len(found.spans) == 1


@pytest.mark.parametrize("number", ["555 123 4567", "020 7946 0958", "(555) 123-4567", "4821", "0(20) 7946-0958", "AB-" + "1234-" * 30 + "Z"])
def test_identifiers_are_found_whole(spark, number):
    # Made-up phone numbers; the last one has no known format.
    rows = [(i, f"some text {i} please call +1 555 010 {1000 + i} today") for i in range(9)] + [(9, f"please call {number}, or (write) today")]
    found = pii.find(spark.createDataFrame(rows, "doc_id long, text string"), keep=("doc_id", "text"))
    assert pii.redact(found).where("doc_id = 9").first().text == "please call <phone>, or (write) today"


def test_contexts_of_one_word_line_starts_and_words_after(spark):
    # Made-up records; the last ones hold phone numbers without a known format.
    rows = [(i, f"Name: n{'abcdefghi'[i]}\nPhone: +1 555 010 {1000 + i}\nCity: c{i}") for i in range(9)]
    rows += [(10 + i, f"+1 555 020 {1000 + i} is my number") for i in range(9)]
    rows += [(20, "Name: Bob\nPhone: 5550199"), (21, "Phone: 5550198"), (22, "5550197 is my number"), (23, "Room: 5550196")]
    found = pii.find(spark.createDataFrame(rows, "doc_id long, text string"), keep=("doc_id", "text"))
    clean = {r.doc_id: r.text for r in pii.redact(found).where("doc_id >= 20").collect()}
    assert clean == {20: "Name: Bob\nPhone: <phone>", 21: "Phone: <phone>", 22: "<phone> is my number", 23: "Room: 5550196"}


def test_token_ids_word_by_word(monkeypatch):
    """Words of Latin letters skip the tokenizer's normalising, and all get the same ids."""
    from tokenizers import Tokenizer

    source = open(os.path.join(TOKENIZERS, "word_bpe_49k.json")).read()
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    ids_of, normalised = packing.WordIds(source), []
    encode = ids_of._encode
    monkeypatch.setattr(ids_of, "_encode", lambda parts, runs, lowered=False: (normalised.extend([] if lowered else parts), encode(parts, runs, lowered)))
    texts = ["\u00c9COLE \u00c9cole, Stra\u00dfe! one ONE", None, "", " \n a\x0bb ", "e\u0301t\u00e9 \u0130stanbul \u03a3\u03b1\u03c2 don't x1y <|endoftext|>"]
    assert ids_of(texts) == [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert not {"one", "ONE", "\u00c9COLE", "\u00e9cole"}.intersection(normalised)


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    source = open(os.path.join(TOKENIZERS, "word_bpe_49k.json")).read()
    tokenizer = Tokenizer.from_str(source)
    unique = docs.dropDuplicates(["doc_id"])
    rows = packing.pack(packing.pieces(unique, source, 64), 64).collect()
    pieces, bins = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
        bins[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        cut = [ids[a : a + 64] for a in range(0, len(ids), 64)]
        assert pieces[i] == {k: (64 * k, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for k, c in enumerate(cut)}
    for members in bins.values():
        members.sort()
        assert [o for o, _ in members] == [sum(n for _, n in members[:k]) for k in range(len(members))]
        assert sum(n for _, n in members) <= 64
    assert len(bins) <= math.ceil(sum(r.length for r in rows) / 64) + 2
    assert packing.pack(packing.pieces(empty(docs), source)).count() == 0


def test_local_search_empties_bins():
    sizes = [6, 5, 5, 4, 3, 3, 2, 2]
    assert len(packing.improve([[0], [1, 3], [2], [4, 5], [6, 7]], sizes, 10)) == 3


@pytest.mark.parametrize("most", [60, 700, 4095])
def test_local_search_needs_no_more_bins_than_sorted_items(most):
    rng = random.Random(most)
    sizes = [rng.randint(1, most) for _ in range(4000)]
    first = packing.best_fit(sizes, 4096, range(4000))
    bins = packing.fewest_bins(sizes, 4096)
    assert sorted(i for b in bins for i in b) == list(range(4000))
    assert max(sum(sizes[i] for i in b) for b in bins) <= 4096
    assert len(bins) <= len(packing.best_fit(sizes, 4096, sorted(range(4000), key=lambda i: -sizes[i])))
    assert most < 100 or len(packing.improve(first, sizes, 4096)) < len(first)


def test_local_search_sees_every_item_of_a_bin():
    # Only the last of 50 small items closes the gap of the fuller bin.
    sizes = [990, *[3] * 49, 10]
    assert [0, 50] in packing.improve([[0], list(range(1, 51))], sizes, 1000)


def test_encoding(docs, texts):
    import tiktoken

    source = open(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")).read()
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, source.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = ["  a  b   c\n\n d\t\te ", "don't DON'T we'll 'sup x　 　y  ", "ΑΣ 123abc 4 5 \r\n", "\x1c\x1d a\x1f", "😀 👩‍👩‍👧 é", "<|endoftext|> hi", "thequickbrown" * 1500 + " end"]
    more = docs.sparkSession.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    want = texts | {1000 + i: t for i, t in enumerate(odd)}
    for r in bpe.encode_texts(docs.select("doc_id", "text").unionAll(more), source).collect():
        ids = plain.encode_ordinary(want[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(want[r.doc_id].encode()).hexdigest()


def test_rare_and_long_words_are_merged_by_rank():
    import tiktoken

    source = open(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")).read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, source.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    vocabulary, rng = bpe.Vocabulary(source), random.Random(3)
    words = ["".join(rng.choices("etaoinshr ñçдо語", k=rng.randint(1, 40))) for _ in range(3000)]
    for word in [*words, "a" * 1001, "".join(rng.choices("etaoinshrdlu", k=20_000))]:
        ids = vocabulary.encode(word)
        assert ids == plain.encode_ordinary(word)
        assert vocabulary.decode(ids) == word.encode()


def test_shards(docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count()
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[data].add(r.shard)
    assert max(sizes.values()) - min(sizes.values()) <= 0.02 * sum(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert sharding.shard_documents(empty(docs), 4).count() == 0


def test_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 12)]) for i in range(400)]
    rows += [(400, None), (401, [float("nan")] * 12), (402, [None, 1.0]), (403, [1.0, 2.0]), (404, rows[5][1]), (405, rows[5][1]), rows[7]]
    found = search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, 5).collect()
    usable = {i: np.floor(256 * np.array(v + [0.0] * (12 - len(v)))).astype(int) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in usable if i % 5 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_learned_quality(docs, spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["alpha", "beta", "gamma", "delta", "eta"]) + str(i % 3) * (i % 2) for i in range(50)) for _ in range(200)]
    rows = [(i, t if i % 4 else " ".join(w + "###" for w in t.split()), int(i % 4 > 0)) for i, t in enumerate(good)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_from(table.where("doc_id < 120"), "quality")
    scored = quality.score_quality(table.where("doc_id >= 120"), model).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in scored)
    assert quality.score_quality(docs, model).count() == docs.count()
    assert quality.score_quality(docs, quality.learn_from(empty(table), "quality")).where("score between 0 and 1").count() == docs.count()


@pytest.mark.parametrize("frequent", [400_000, 5])
def test_text_scores(docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "FREQUENT", frequent)
    source = open(os.path.join(TOKENIZERS, "word_bpe_49k.json")).read()
    unique = docs.dropDuplicates(["doc_id"])
    rows = scoring.score_texts(unique, F.col("doc_id") % 3 > 0, source).collect()

    def tokens(text):
        return [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text)), " "]

    counts = Counter(w for i, t in texts.items() if i % 3 for w in tokens(t))
    total = sum(counts.values())
    for r in rows:
        words = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + 1 + len(counts))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base, rel=1e-6) and r.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_text_scores_learn_from_whole_texts(spark):
    start = " ".join(f"{k} and then" for k in range(300))
    rows = [(i, f"{start} {'ping pong ' * 100}") for i in range(30)] + [(30, "ping pong " * 20)]
    source = open(os.path.join(TOKENIZERS, "word_bpe_49k.json")).read()
    scored = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 30, source)
    r = scored.where("doc_id = 30").first()
    assert len(start) > 3000 and r.score > r.base_score + 5


def test_every_token_and_all_earlier_text_count_for_a_score():
    # Made-up texts: the first token names one of two halves of the vocabulary; all others come from it.
    rng = np.random.default_rng(5)
    texts = [np.concatenate(([half], rng.integers(2 + 300 * half, 302 + 300 * half, 400))) for half in [0, 1] * 150]
    model = attention.Attention(np.bincount(np.concatenate([t[1:] for t in texts]), minlength=602))
    model.learn(texts[20:], passes=10)
    # Half of the vocabulary is ruled out at every place of a text, for each of the 600 tokens.
    gain = model.log_probabilities(texts[:20]).reshape(20, -1) - np.log(model.frequency)[np.array([t[1:] for t in texts[:20]])]
    assert gain.mean() > 0.6 and (gain[:, 1:] > 0).mean() > 0.99
    # The probabilities of all tokens add up to 1, and texts scored in parts keep their context.
    after = model.log_probabilities([np.append(texts[0][:200], k) for k in range(602)]).reshape(602, -1)[:, -1]
    assert np.exp(after).sum() == pytest.approx(1, abs=1e-3)
    long = np.concatenate([texts[0], *(t[1:] for t in texts[2:60:2])])
    whole = model.log_probabilities([texts[1], long, texts[3]])
    assert whole[400:-400] == pytest.approx(model.log_probabilities([long]), abs=1e-3)


def test_weight_of_the_better_model():
    counts = np.zeros(257)
    counts[128 + 8] = 100
    assert scoring.best_weight(counts) > 0.98
    counts[128 - 8] = 100
    assert scoring.best_weight(counts) == pytest.approx(0.5, abs=0.01)
    assert scoring.best_weight(np.zeros(257)) == 0.01


def test_words_in_use_stay_known_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    words, tokenized = packing.Recent(), []
    for k in range(100):
        for word in words.missing({"the", *(f"rare{i}" for i in range(10 * k, 10 * k + 10))}):
            words.known[word] = len(tokenized)
            tokenized.append(word)
    assert len(tokenized) == len(set(tokenized)) == 1001 and words.known["the"] == tokenized.index("the")
    assert len(words.known) <= 50 and len(words.before) <= 50


def test_ranks_that_merging_cannot_reach_are_refused():
    ranks = {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}
    assert bpe.last_merge(ranks, "abc") == (3, 2)
    assert bpe.last_merge(ranks, "a") == ()
    with pytest.raises(ValueError):
        bpe.last_merge({"a": 0, "b": 1, "c": 2, "abc": 3}, "abc")
