"""Exact token counts of every prefix of a text under a sentencepiece BPE model.

A merge-based encoding has a property that suits dynamic programming: the encoding of a prefix
is the encoding of a shorter prefix plus one last token, and which last token is right can be
told from its neighbour alone (the two must stay apart when encoded together). So the count of
each prefix follows from earlier counts, and one pass over a text answers how many tokens any
cut of it has, and where to cut it for a budget, without encoding the cuts.

No piece of such a vocabulary spans the gap between two words, so counts are stored per word and
added up along the text; a worker remembers the words it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fieldledger.llm.tables import documents, tokenizer_file
from fieldledger.llm.worker_memory import LONGEST_REMEMBERED, remembered

SPACE = "▁"
CONTEXT_TOKENS = 4096
_REMEMBERED_WORDS = 1 << 20
_LAST = itemgetter(-1)


class PrefixCounter(dict):
    """Maps a word (with the spaces before it, as ``SPACE``) to the counts of its prefixes.

    Works for BPE models that keep the text as it is but for one added leading space; others
    raise ValueError.
    """

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" a  b ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}":
            raise ValueError("prefix counts need a model that leaves texts unnormalised")
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i) for i in ids}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces):
            raise ValueError("prefix counts need a model whose pieces end before the next word or line")
        self._model = model
        self._longest = max(map(len, pieces))
        self._barrier = len(model.encode("\n"))
        self._apart: dict[tuple[str, str], bool] = {}
        # A piece that its own text does not encode to can never be a token.
        self._pieces = {piece for piece in pieces if self._encodes_to(piece, [piece])}
        self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall

    def _encodes_to(self, text: str, tokens: list[str]) -> bool:
        """Whether ``text`` in mid-word encodes to ``tokens``; a line break keeps the added space away."""
        return self._model.encode("\n" + text, out_type=str)[self._barrier:] == tokens

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the two pieces remain two tokens when their text is encoded together."""
        apart = self._encodes_to(left + right, [left, right])
        if len(self._apart) < 4 * _REMEMBERED_WORDS:
            self._apart[left, right] = apart
        return apart

    def __missing__(self, word: str) -> tuple[int, ...]:
        counts, last = [0], [""]
        pieces, apart, longest = self._pieces, self._apart, self._longest
        for end in range(1, len(word) + 1):
            for start in range(end - longest if end > longest else 0, end):
                piece = word[start:end]
                if piece in pieces:
                    left = last[start]
                    fits = not left or apart.get((left, piece))
                    if fits or fits is None and self._stay_apart(left, piece):
                        counts.append(counts[start] + 1)
                        last.append(piece)
                        break
            else:  # a character outside the vocabulary becomes one token per byte and joins nothing
                counts.append(counts[-1] + len(word[end - 1].encode()))
                last.append("")
        found = tuple(counts[1:])
        if len(word) <= LONGEST_REMEMBERED and len(self) < _REMEMBERED_WORDS:
            self[word] = found
        return found

    def counts_by_word(self, text: str) -> list[tuple[int, ...]]:
        """For each word of the text in turn, the token counts of the word's prefixes. The text's
        added leading space is part of the first word."""
        return [self[word] for word in self.words((SPACE + text).replace(" ", SPACE))] if text else []

    def prefix_counts(self, text: str) -> list[int]:
        """Number of tokens of ``text[:n]`` for every n from 0 to the length of the text."""
        counts, before = [], 0
        for word in self.counts_by_word(text):
            counts += [before + n for n in word]
            before += word[-1]
        return [0, *counts[1:]]

    def count(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the text, and the length of its longest prefix of at most ``budget`` tokens."""
        words = self.counts_by_word(text)
        total = sum(map(_LAST, words))
        if total <= budget:
            return total, len(text)
        before = length = 0
        for word in words:
            if before + word[-1] > budget:
                length += max((i for i, n in enumerate(word, 1) if before + n <= budget), default=0)
                break
            before += word[-1]
            length += len(word)
        return total, max(0, length - 1)


def count_tokens(docs: DataFrame, model_file: str, budget: int = CONTEXT_TOKENS, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text, and ``fitting_chars``, the length in characters
    of its longest prefix that has at most ``budget`` tokens.

    ``model_file`` is a sentencepiece BPE model that every worker can read. Missing and empty texts
    have 0 tokens. Every row stays, repeated ones too; columns already named so are replaced.
    """
    @arrow_udf("struct<n_tokens: bigint, fitting_chars: bigint>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = remembered(PrefixCounter, model_file)
        for texts in batches:
            found = [counter.count(t, budget) if t else (0, 0) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([row[i] for row in found], pa.int64()) for i in (0, 1)], ["n_tokens", "fitting_chars"])

    found = counted(F.col(text))
    return docs.withColumns({"n_tokens": found["n_tokens"], "fitting_chars": found["fitting_chars"]})


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds a context of 4,096 tokens, and how many
    of its characters fit into one."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "fitting_chars",
    )
