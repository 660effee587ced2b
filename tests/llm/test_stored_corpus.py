"""The corpus queries and the pipeline on a small stored corpus, against plain Python. All texts are made up."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

import corpus_pipeline
from fieldledger.llm import (
    byte_bpe, language, language_model, packing, quality, similarity_join, token_counts, url_rules)
from fieldledger.llm.tables import tokenizer_file

WORDS = "river stone house quick green walks under bright the of and to early water over small".split()
ODD = [None, "", " \n\t ", "12 ½ ²", "one", "A\r\nb\r\nA", "naïve café — 東京都の天気は晴れ " * 40, "x" * 5000]


def crc(i, n):
    return zlib.crc32(str(i).encode()) % n


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(11)
    texts = [" ".join(draw.choice(WORDS) + draw.choice(["", "s", "ly", "."]) for _ in range(draw.randrange(60, 400)))
             for _ in range(40)]
    texts += [texts[0], texts[1] + " more", texts[2].upper(), " ".join([texts[3]] * 30), *ODD]
    rows = [(i * 3, t, None if i % 5 == 0 else "en", f"site{i % 7}", len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    urls = ["http://WWW.Example.com/en/a?x#y", "https://a.example.com/en/", "ftp://b.net/es/1", "x.net/fr/", None, "http://c.net/de/",
            "http://example.org"]
    spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(
        f"{folder}/pages.parquet")
    return folder, {r[0]: r[1] for r in rows}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_columns(spark, corpus):
    folder, texts = corpus
    found = by_id(quality.document_quality(spark, folder))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        times = collections.Counter(windows)
        repeated = len({j + k for j, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated), i
        assert row["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_packed_pieces(spark, corpus):
    folder, texts = corpus
    known = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids, at = np.array([*known.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at:at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 1024


def test_scores(spark, corpus):
    folder, texts = corpus
    lower = {i: [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in words_of(t)] + [None]
             for i, t in texts.items()}
    counts = collections.Counter(w for i, ws in lower.items() if crc(i, 7) != 2 for w in ws)
    total = counts.total()
    for i, row in by_id(language_model.document_scores(spark, folder)).items():
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            crc(i, 7) == 2, len(lower[i]), sum(w in counts for w in lower[i]), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in lower[i])
        assert row["base_score"] == pytest.approx(base) and row["score"] <= 0


def test_scores_do_not_depend_on_the_number_of_parts(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").select("doc_id", "text")
    few, many, asked = (
        {r[0]: r[1] for r in language_model.score(docs, language_model.learn(docs, **how)).select("row.doc_id", "score").collect()}
        for how in ({}, {"part_text_bytes": 500}, {"part_text_bytes": 500, "most_broadcast_bytes": 0}))
    assert few == pytest.approx(many, rel=0.02) and many == pytest.approx(asked)


def test_tokens(spark, corpus):
    folder, texts = corpus
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))}
    known = tiktoken.Encoding("made", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(byte_bpe.document_tokens(spark, folder)).items():
        ids, data = known.encode_ordinary(texts[i] or ""), (texts[i] or "").encode()
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(data).hexdigest())
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for i, row in by_id(token_counts.document_token_counts(spark, folder)).items():
        n = len(pieces.encode(texts[i] or ""))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len((texts[i] or "").encode()), n, n > 4096)


def test_groups_and_languages(spark, corpus):
    folder, texts = corpus
    found = by_id(similarity_join.document_groups(spark, folder))
    ids = list(texts)
    assert [found[ids[n]]["component_id"] for n in (40, 41, 42)] == ids[:3]
    assert found[ids[44]]["n_shingles"] == 0 and found[ids[44]]["component_id"] == ids[44]
    for i, row in by_id(language.document_languages(spark, folder)).items():
        letters = any(c.isalpha() for c in texts[i] or "")
        assert (row["held_out"], row["lang_pred"]) == (crc(i, 3) == 1, "en" if letters else "und") and 0 <= row["score"] <= 1


def test_judged_pages(spark, corpus):
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judged_pages(spark, corpus[0]).collect()}
    assert found[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert found[1] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert found[2] == ("b.net", "/es/1", "net/es/", "block")
    assert found[3][:3] == found[4][:3] == ("", "", None) and found[5][2] is None and found[6][:2] == ("example.org", "")


def test_pipeline_packs_what_all_stages_keep(spark, corpus):
    folder, texts = corpus
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    ids = list(texts)
    # Copies leave one document, and texts without letters leave none.
    assert set(ids[:3]) <= kept and not kept & {ids[40], ids[41], ids[42], *ids[44:48]}
    assert os.path.exists(f"{folder}/documents.parquet")
