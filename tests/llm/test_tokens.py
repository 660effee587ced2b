"""Token counts, byte-level BPE and packing against the tokenizer libraries. All texts are made up."""

import gc
import os
import random
import string

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldledger.llm import byte_bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length string"

TEXTS = [
    None, "", " ", "   ", "\n", "a", "Hello there, world.", "  two  spaces\n\n and lines \n ", "don't I'll 'll 'LL",
    "x<|endoftext|> </s> <unk> <0x0A>", "日本語 テスト🙂 é é", "\t\tx\x00y", "a　b  c\x85 d", "▁x ▁▁",
    "a \n \n b", "x \x1c\x1d y", "word " * 3000, "z" * 5000, "12345 67,890.12", "Hello there, world.",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, t, "clash") for n, t in enumerate(TEXTS)] + [(None, "no key", None)], SCHEMA)


def test_every_prefix_has_its_exact_count():
    counter = token_counts.PrefixCounter(PIECES)
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for text in filter(None, TEXTS):
        counts = counter.prefix_counts(text)
        assert len(counts) == len(text) + 1
        for n in {*range(min(40, len(text) + 1)), len(text)}:
            assert counts[n] == len(model.encode(text[:n])), text[:n]


def test_budget_gives_the_longest_fitting_prefix(spark, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in token_counts.count_tokens(docs, PIECES, budget=5).collect():
        text = row["text"] or ""
        assert row["n_tokens"] == len(model.encode(text))
        fitting = [n for n in range(min(len(text), 60) + 1) if len(model.encode(text[:n])) <= 5]
        assert row["fitting_chars"] == max(fitting)


def test_ids_equal_the_known_encoder_and_decode_to_the_text(spark, docs):
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(RANKS))}
    known = tiktoken.Encoding("made", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = docs.select("text", byte_bpe.encode(F.col("text"), RANKS).alias("ids"))
    rows = rows.select("text", "ids", byte_bpe.decode(F.col("ids"), RANKS).alias("data")).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row["ids"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["data"]) == (row["text"] or "").encode()


def check_windows(lengths, window):
    """Every token is in one piece, and only power-of-two sequences are shorter than a window."""
    windows = packing.pack_lengths(lengths, window)
    reached = {}
    for doc, start, end in sorted(piece for filled in windows for piece in filled):
        assert reached.get(doc, 0) == start < end
        reached[doc] = end
    assert reached == {doc: n for doc, n in enumerate(lengths) if n}
    for filled in windows:
        total = sum(end - start for _, start, end in filled)
        assert total == window or total < window and total & (total - 1) == 0


def test_windows_are_full():
    draw = random.Random(3)
    for lengths in ([], [1], [1024, 2048, 5], [900] * 300, [513] * 300 + [3], [1] * 3000):
        check_windows(lengths, 1024)
    for _ in range(300):
        check_windows([draw.randrange(1, 80) for _ in range(draw.randrange(40))], draw.choice([4, 8, 32]))


def test_closest_fill_is_the_best_subset():
    draw = random.Random(4)
    for _ in range(200):
        stock = [0] + [draw.choice([0, 0, 1, 2]) for _ in range(11)]
        room = draw.randrange(1, 30)
        sums = {0}
        for length, count in enumerate(stock):
            for _ in range(count):
                sums |= {s + length for s in sums}
        taken = packing.closest_fill(stock, room)
        assert all(count <= stock[length] for length, count in taken)
        assert sum(length * count for length, count in taken) == max(s for s in sums if s <= room)


def test_pieces_hold_each_document_once(spark, docs):
    tokenizer = Tokenizer.from_file(BYTES)
    rows = packing.pack(docs, BYTES, batch_tokens=2000).collect()
    pieces = {}
    for row in sorted(rows, key=lambda r: (str(r["doc_id"]), r["start"])):
        ids = np.frombuffer(row["ids"], dtype="<u4").tolist()
        assert len(ids) == row["length"]
        assert len(pieces.setdefault(row["doc_id"], [])) == row["start"]
        pieces[row["doc_id"]] += ids
    expected = {n: t for n, t in enumerate(TEXTS)} | {None: "no key"}
    assert pieces == {n: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for n, t in expected.items()}
    places = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert places.get(row["sequence_id"], 0) == row["offset"]
        places[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(places.values()) <= 1024


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(none, PIECES).count() == 0
    assert packing.pack(none, BYTES).count() == 0
    assert none.select(byte_bpe.encode(F.col("text"), RANKS)).count() == 0


def test_key_that_clashes_with_the_result_is_refused(docs):
    with pytest.raises(ValueError):
        packing.pack(docs, BYTES, key="length")


def test_new_stretches_of_a_text_are_encoded_together():
    # Made-up words and signs.
    signs = ["  a", "b'll", "1", "\n", "\t", "é", "\u3000", "|", "<|endoftext|>", " ", " x"]
    made = random.Random(5)
    texts = ["".join(made.choices(signs, k=40)) for _ in range(300)]
    library, ids = Tokenizer.from_file(BYTES), packing.TextIds(BYTES)
    calls, encode = [], ids._ids
    ids._ids = lambda text: calls.append(text) or encode(text)
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.encode(text), dtype="<u4").tolist() == want
    assert len(calls) <= len(texts)


def test_encoding_anew_takes_no_more_memory():
    # Made-up words of several tokens each.
    made = random.Random(7)
    texts = [" ".join("".join(made.choices(string.ascii_lowercase, k=12)) for _ in range(1000)) for _ in range(100)]

    def resident_mb() -> float:
        ids = packing.TextIds(BYTES)
        for text in texts:
            ids.encode(text)
        del ids
        gc.collect()
        with open("/proc/self/statm") as pages:
            return int(pages.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    first = resident_mb()
    assert max(resident_mb() for _ in range(4)) < first + 40
