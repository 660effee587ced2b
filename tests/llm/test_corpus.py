"""Operators on whole corpora against brute force or held-out rows. All texts are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldledger.llm import fingerprints, language, language_model, line_dedup, quality, similarity_join, url_rules
from fieldledger.llm.words import shingle_set, split_words

SCHEMA = "doc_id long, text string, source string, lang string, stats string"
WORDS = ["river", "stone", "house", "quick", "green", "walks", "under", "bright", "the", "of", "and", "to", "early"]


def sentence(draw, n=12):
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ly"]) for _ in range(n)).capitalize() + "."


def table(spark, rows):
    """Rows of (doc_id, text, source, lang), with a column whose name clashes with results."""
    return spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)


ODD = [(1, None, None, None), (1, "", "a", "en"), (None, "  \n ", "a", None), (None, None, None, None), (7, "x", "b", "en")]


def sets(text):
    return set(shingle_set(text.encode() if text else None).tolist())


def components(rows):
    """Number of shingles and smallest linked id by comparing all pairs."""
    shingles = [sets(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return {rows[i][0]: (len(shingles[i]), least[group[i]]) for i in range(len(rows))}


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = draw.choice(WORDS) + "x"
    return " ".join(words)


def test_similar_groups_equal_all_pairs(spark):
    draw = random.Random(1)
    texts = []
    for n in range(12):
        base = [draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(draw.choice([3, 6, 20, 60, 300]))]
        texts += [edited(draw, base, draw.randrange(0, max(1, len(base) // 20))) for _ in range(12)]
    texts += ["", " ", "one", "one", "ONE", "one two", "a b c d e", texts[0]]
    rows = list(enumerate(texts, 100))
    draw.shuffle(rows)
    found = similarity_join.similar_groups(table(spark, [(i, t, "s", None) for i, t in rows])).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(rows)


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "_BLOCK_SETS", 5)
    draw = random.Random(2)
    base = [f"{word}{n}" for n in range(6) for word in WORDS]
    rows = [(n, edited(draw, base, draw.randrange(4))) for n in range(60)]
    found = similarity_join.similar_groups(table(spark, [(i, t, "s", None) for i, t in rows])).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(rows)


def test_members_of_a_split_list_that_are_unlike_the_leader_are_linked(spark, monkeypatch):
    """A chain of texts that each share most words with the next, so most links do not involve the leader."""
    monkeypatch.setattr(similarity_join, "_BLOCK_SETS", 4)
    words = [f"{word}{n}" for n in range(12) for word in WORDS]
    rows = [(n, " ".join([*WORDS, *words[3 * n:3 * n + 50]])) for n in range(30)]
    rows += [(100 + n, " ".join([*WORDS, *(f"{word}n{n}" for word in WORDS)])) for n in range(20)]
    docs = table(spark, [(*row, "s", None) for row in rows])
    found = similarity_join.similar_groups(docs).collect()
    expected = components(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    group = {n: n for n, _ in rows}
    for row in fingerprints.near_duplicates(docs).collect():
        a, b = sorted((group[row["doc_id"]], group[row["near_key"]]))
        group = {n: a if g == b else g for n, g in group.items()}
    assert group == {n: least for n, (_, least) in expected.items()}


def test_near_copies_of_one_text_are_compared_with_their_leader_only(spark, monkeypatch):
    copies, tasks = 20_000, []
    comparisons = similarity_join.comparisons

    def counted(*arguments):
        found, left = comparisons(*arguments)
        tasks.append((found.select("a").distinct().count(), left.count()))
        return found, left

    monkeypatch.setattr(similarity_join, "comparisons", counted)
    text = " ".join(f"{word}{n}" for n in range(5) for word in WORDS)
    docs = spark.range(copies).select(F.col("id").alias("doc_id"), F.concat(F.lit(text + " copy"), "id").alias("text"))
    groups = similarity_join.similar_groups(docs)
    assert [tuple(r) for r in groups.groupBy("n_shingles", "component_id").count().collect()] == [(62, 0, copies)]
    assert tasks == [(copies - 1, 0)]


def test_copies_with_different_endings_are_linked_through_the_short_text(spark):
    """Each copy is similar to the short text only, whichever of them leads."""
    short = " ".join(f"word{n}" for n in range(44))
    texts = [short, *[" ".join([short, *[f"end{copy}x{n}" for n in range(10)]]) for copy in range(4)]]
    shingles = [shingle_set(text.encode()) for text in texts]
    for leader in range(len(texts)):
        group = similarity_join.group_similar(shingles, leader)
        assert set(group) == {leader}
    rows = list(enumerate(texts))
    found = similarity_join.similar_groups(table(spark, [(i, t, "s", None) for i, t in rows])).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(rows)


def test_groups_in_a_block_equal_all_pairs():
    draw = random.Random(13)
    for _ in range(60):
        base = [f"word{n}" for n in range(draw.randrange(20, 60))]
        texts = [" ".join([*base[:draw.randrange(len(base) // 2, len(base) + 1)],
                           *[f"end{copy}x{n}" for n in range(draw.randrange(14))]]) for copy in range(8)]
        expected = components(list(enumerate(texts)))
        group = similarity_join.group_similar([shingle_set(t.encode()) for t in texts], draw.randrange(8))
        assert [[a == b for b in group] for a in group] == [
            [expected[i][1] == expected[j][1] for j in range(8)] for i in range(8)]


def test_one_document_of_each_group_stays(spark):
    draw = random.Random(3)
    copy, other = sentence(draw, 40), sentence(draw, 40)
    docs = table(spark, [(3, copy, "a", None), (2, copy, "b", None), (2, copy, "b", None), (5, other, "a", None)])
    kept = similarity_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 5]


def test_different_texts_under_one_key_stay(spark):
    draw = random.Random(14)
    a, b, c, d = (sentence(draw, 40) for _ in range(4))
    near = a + " Really."
    rows = [(None, a), (None, near), (None, b), (7, c), (7, c), (7, d), (8, d), (None, c), (9, None), (9, None), (None, "")]
    kept = similarity_join.keep_one_of_each_group(table(spark, [(*row, "s", None) for row in rows])).collect()
    found = collections.Counter((r["doc_id"], a if r["text"] == near else r["text"]) for r in kept)
    assert found == {(None, a): 1, (None, b): 1, (7, c): 1, (7, d): 1, (9, None): 2, (None, ""): 1}


def test_odd_rows_in_similar_groups(spark):
    found = similarity_join.similar_groups(table(spark, ODD)).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == [
        ("1", 0, "1"), ("1", 0, "1"), ("7", 1, "7"), ("None", 0, "None"), ("None", 0, "None")]
    assert similarity_join.similar_groups(table(spark, [])).count() == 0


def test_lines_on_many_sites_stay_once(spark):
    draw = random.Random(4)
    common, local = "All rights are reserved here.", "Seen on two sites only."
    rows = [(n, "\n".join([sentence(draw), common, *([local] if n < 4 else []), "Short."]), f"site{n % 7}", None)
            for n in range(20)] + [(None, common, "site0", None), (30, common, None, None)]
    rows[3] = (3, rows[3][1], "site1", None)
    rows[2] = (2, rows[2][1], "site0", None)
    docs = table(spark, rows)
    found = line_dedup.remove_boilerplate(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    for row in found.collect():
        before = next(t for i, t, *_ in rows if i == row["doc_id"])
        lines = before.split("\n")
        kept = lines if row["doc_id"] == 0 else [line for line in lines if line != common]
        assert row["text"] == "\n".join(kept)
        assert row["removed_lines"] == len(lines) - len(kept)


def test_lines_without_spaces_are_boilerplate_too(spark):
    common, short = ["版权所有，保留所有权利。", "すべての権利を保有します", "สงวนลิขสิทธิ์ทุกประการ"], ["你好。", "And."]
    rows = [(n, "\n".join([*common, *short]), f"site{n}", None) for n in range(6)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(table(spark, rows)).collect()}
    assert found == {n: rows[0][1] if n == 0 else "\n".join(short) for n in range(6)}


def test_near_limit_spread_is_exact(spark):
    """One line on just as many sites as the limit asks for, and one on a site fewer."""
    rows = [(n, "This one is everywhere." + ("\nThis one is almost everywhere." if n else ""), f"site{n}", None)
            for n in range(300)]
    known = line_dedup.boilerplate(table(spark, rows), least_sites=300).collect()
    assert len(known) == 1 and known[0]["first_key"] == 0


def test_white_space_at_line_ends_makes_no_difference(spark):
    notice = "all rights are reserved"
    rows = [(n, f"text {n}\n{notice}" + ["", "\r\n", " \t\nend"][n % 3], f"site{n}", None) for n in range(9)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(table(spark, rows)).collect()}
    assert [n for n, text in found.items() if notice in text] == [0]
    assert found[3] == "text 3" and found[4] == "text 4\n" and found[5] == "text 5\nend"


def test_odd_rows_keep_their_lines(spark):
    found = line_dedup.remove_boilerplate(table(spark, ODD)).collect()
    assert sorted(str((r["doc_id"], r["text"])) for r in found) == sorted(str(row[:2]) for row in ODD)
    assert line_dedup.remove_boilerplate(table(spark, [])).count() == 0


def counted(text):
    """The statistics of a text by plain loops."""
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    windows = collections.defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i:i + 3])].append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_loops(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("ab") for _ in range(draw.randrange(30))) for _ in range(60)]
    texts += [None, "", "\n\n", "a b c", "x\x0bx\x0bx\x0bx\x0bx", "é🙂 #1 | <b>\n\né🙂 #1 | <b>", "same " * 4000]
    rows = quality.with_statistics(table(spark, [(n, t, None, None) for n, t in enumerate(texts)])).collect()
    for row in rows:
        stats = row["stats"]
        assert (stats["n_words"], stats["word_chars"], stats["n_symbols"], stats["n_dup_lines"],
                stats["n_repeat_words"]) == counted(row["text"])


def test_poor_documents_are_rejected_and_clean_ones_stay(spark):
    draw = random.Random(6)
    good = ["\n".join(sentence(draw, 15) for _ in range(6)) for _ in range(150)]
    poor = (["buy now " * 60 for _ in range(10)]
            + [" ".join(draw.choice(WORDS) + "### |" for _ in range(90)) for _ in range(10)]
            + [" ".join(draw.choice(WORDS).upper() + "!!" for _ in range(90)) for _ in range(10)])
    docs = table(spark, [(n, t, None, None) for n, t in enumerate(good + poor)])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(good)))
    assert [r["doc_id"] for r in quality.keep_good(table(spark, ODD)).collect()] in ([7], [])
    assert quality.keep_good(table(spark, [])).count() == 0


ALPHABETS = {"aa": "kalomiten", "bb": "zuschregf", "cc": "qwyxjvpdh"}


def invented(draw, lang, n=40):
    return " ".join("".join(draw.choice(ALPHABETS[lang]) for _ in range(draw.randrange(2, 9))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(7)
    labelled = [(n, invented(draw, lang), None, lang) for n, lang in enumerate(list(ALPHABETS) * 60)]
    model = language.learn(table(spark, labelled + ODD), per_language=50)
    texts = [(lang, invented(draw, lang)) for lang in list(ALPHABETS) * 30]
    assert np.mean([model.predict(text)[0] == lang for lang, text in texts]) > 0.98
    assert not any(model.predict(text)[2] for _, text in texts)
    assert model.predict("これは別の文字です")[2]
    rows = table(spark, [(1, None, None, None), (2, "12 34 ! \u00b2 \u00bd", None, None), (3, texts[0][1], None, None)])
    found = {r[0]: r[1] for r in rows.select("doc_id", language.identify(F.col("text"), model)).collect()}
    assert found[1][:2] == found[2][:2] == ("und", 0.0)
    assert found[3]["lang_pred"] == texts[0][0] and 0 < found[3]["score"] <= 1
    assert [r["doc_id"] for r in language.keep_identified(rows, model).collect()] == [3]


def test_nothing_to_learn_from(spark):
    model = language.learn(table(spark, []))
    assert model.predict("any text") == ("und", 0.0, True)


def test_texts_with_letters_stay_if_no_language_was_learned(spark):
    docs = table(spark, [(1, "any text", "a", None), (2, "12 _ 34", "a", None), (3, None, "a", None), (4, "これ", "b", None)])
    kept = language.keep_identified(docs, language.learn(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_scores_rest_on_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_FREQUENT_WORDS", 20)
    draw = random.Random(8)
    train = [" ".join(draw.choice(WORDS) + str(min(draw.randrange(40), draw.randrange(40))) for _ in range(60))
             for _ in range(80)] + [None, ""]
    tokens = collections.Counter()
    for text in train:
        tokens.update([*split_words((text or "").encode()), b"\n"])
    total, distinct = sum(tokens.values()), len(tokens)
    model = language_model.learn(table(spark, [(n, t, None, None) for n, t in enumerate(train)]))
    assert (model.n_tokens, model.n_words) == (total, distinct)
    texts = [None, "", "River1 unheard of", train[0], train[1].upper()]
    rows = language_model.score(table(spark, [(n, t, None, None) for n, t in enumerate(texts)]), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = [*split_words((texts[row["row"]["doc_id"]] or "").encode()), b"\n"]
        base = sum(math.log10((tokens[t] + 1) / (total + distinct + 1)) for t in own)
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(t in tokens for t in own))
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] <= 0


def test_filter_gives_counts_back_within_a_step():
    draw = np.random.default_rng(9)
    hashes = draw.integers(0, 1 << 63, 5000).astype(np.uint64)
    counts = np.minimum(draw.geometric(0.3, 5000) ** 3, 10_000)
    bits = language_model.build_filter(hashes & language_model._KEY, counts)
    known = language_model.CountFilter.of([bits.tobytes()])
    found = known.counts(hashes, language_model._WORD)
    assert np.mean((found >= counts / 1.5) & (found <= counts * 1.5)) > 0.97
    missing = known.counts(draw.integers(0, 1 << 63, 5000).astype(np.uint64), language_model._WORD)
    assert np.mean(missing > 0) < 0.03


def test_frequent_items_are_asked_for_behind_their_known_steps(monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_ITEMS", 1000)
    draw = np.random.default_rng(10)
    hashes = draw.integers(0, 1 << 63, 6000).astype(np.uint64)
    keys, counts = hashes & language_model._KEY, draw.geometric(0.3, 6000) ** 3
    own = language_model._part(hashes, 3)
    parts = [(language_model.build_filter(keys[own == i], counts[own == i]),
              *language_model.most_frequent(keys[own == i], counts[own == i])) for i in range(3)]
    bits, frequent, entered = ([x.tobytes() for x in column] for column in zip(*parts))
    asked, places = [], language_model._places
    monkeypatch.setattr(language_model, "_places", lambda keys, *rest: asked.append(len(keys)) or places(keys, *rest))
    questions = np.concatenate([hashes, hashes[:50], draw.integers(0, 1 << 63, 3000).astype(np.uint64)])
    found, n_asked = [], []
    for known in ((), (frequent, entered)):
        asked.clear()
        found.append(language_model.CountFilter.of(bits, *known).counts(questions, language_model._WORD))
        n_asked.append(sum(asked))
    assert (found[0] == found[1]).all() and n_asked[1] < 0.6 * n_asked[0]


def test_pairs_seen_once_count_and_large_filters_stay_in_a_table(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_COUNTED_BYTES", 2000)
    draw = random.Random(16)
    words = [f"{word}{n}" for n in range(20) for word in WORDS]
    once = " ".join(draw.sample(words, len(words)))
    train = table(spark, [(1, once, None, None), (2, " ".join(sorted(words)), None, None)])
    mixed = " ".join(draw.sample(words, len(words)))
    docs = table(spark, [(n, t, None, None) for n, t in enumerate([once, once, mixed, None, "", "unheard of", *words[:40]])])
    found = []
    for most in (1 << 20, 0):
        model = language_model.learn(train, most_broadcast_bytes=most)
        assert (model.filter is None) == (most == 0)
        found.append({r["row"]["doc_id"]: r["score"] for r in language_model.score(docs, model).collect()})
    assert found[0][0] > found[0][2] / 2
    assert len(found[1]) == 46 and found[1] == pytest.approx(found[0])


def test_no_texts_to_score_or_learn_from(spark):
    model = language_model.learn(table(spark, []))
    assert language_model.score(table(spark, [(1, "a b", None, None)]), model).first()["n_known"] == 0
    assert language_model.score(table(spark, []), model).count() == 0


def test_fingerprints_estimate_the_jaccard_similarity(spark):
    draw = random.Random(10)
    base = [f"{word}{n}" for n in range(40) for word in WORDS]
    pairs = [(" ".join(base), edited(draw, base, changes)) for changes in (0, 5, 20, 60, 200)] + [(None, ""), ("a", "b")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("near")).collect()
    for row in rows:
        a, b = sets(row["a"]), sets(row["b"])
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert row["near"] == pytest.approx(true, abs=0.18)


def test_near_duplicates_are_verified(spark):
    draw = random.Random(11)
    base = [f"{word}{n}" for n in range(20) for word in WORDS]
    rows = [(1, " ".join(base)), (2, edited(draw, base, 3)), (3, " ".join(base)), (4, sentence(draw, 50)), (None, "x"), (5, None)]
    found = fingerprints.near_duplicates(table(spark, [(*row, None, None) for row in rows])).collect()
    assert {(r["doc_id"], r["near_key"]) for r in found} >= {(2, 1), (3, 1)}
    assert all({r["doc_id"], r["near_key"]} <= {1, 2, 3} and r["jaccard"] >= 0.75 for r in found)


def test_near_duplicates_in_a_family_with_unlike_lowest_keys(spark):
    """Every part of the last two texts also stands in texts with lower keys that are less similar."""
    draw = random.Random(15)
    parts = [[" ".join(f"{kind}{slot}x{n}" for n in range(20)) for kind in "ab"] for slot in range(20)]
    rows = []
    for n in range(100):
        other = draw.sample(range(20), 4)
        rows.append((n, " ".join(part[slot in other] for slot, part in enumerate(parts))))
    whole = " ".join(part[0] for part in parts)
    rows += [(200, whole), (201, whole + " more")]
    found = fingerprints.near_duplicates(table(spark, [(*row, None, None) for row in rows])).collect()
    group = {n: n for n, _ in rows}
    for row in found:
        assert row["jaccard"] >= 0.75
        a, b = sorted((group[row["doc_id"]], group[row["near_key"]]))
        group = {n: a if g == b else g for n, g in group.items()}
    assert (201, 200) in {(r["doc_id"], r["near_key"]) for r in found}
    assert group == {n: least for n, (_, least) in components(rows).items()}


def test_url_rules_equal_a_search_through_all_rules(spark):
    draw = random.Random(12)
    hosts = ["com", "example.com", "www.example.com", "a.b.example.com", "net", "x.net", "exmple.com", "org"]
    paths = ["", "/", "/en/", "/en/x", "/en", "/es/", "/fr/1", "/e"]
    rules = {(draw.choice(hosts), draw.choice(paths)): draw.choice(["allow", "block"]) for _ in range(14)}
    urls = [f"{draw.choice(['http', 'HTTPS'])}://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?q=/en/', '#t'])}"
            for _ in range(300)] + [None, "", "no scheme", "http://", "http://WWW.Example.COM/en/", urls_line()]

    def judged(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fit = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items()
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[2:] if fit else (None, "allow")))

    pages = spark.createDataFrame([(n, url, "clash") for n, url in enumerate(urls)], "page_id int, url string, rule string")
    table_of_rules = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    rows = url_rules.judge(pages, table_of_rules).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == judged(row["url"]), row["url"]
    assert url_rules.judge(pages.limit(0), table_of_rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge(pages, table_of_rules.limit(0)).collect()} == {"allow"}


def urls_line():
    """A URL with a line break in its path."""
    return "http://example.com/en/\nx"
