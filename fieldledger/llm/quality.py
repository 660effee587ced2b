"""Document quality by weak supervision.

Several rules look at a document; each votes for or against its quality or abstains. No rule has
to be right: expectation-maximisation over the votes of the whole corpus estimates how often each
rule votes for and against good and poor documents, and a document's votes together give the
posterior probability that it is good. Rules that mostly agree with the others weigh more.

Statistics, votes and verdicts are DataFrame expressions. The estimation needs no more of the corpus
than how often each vote pattern occurs; ten rules have at most 59,049 patterns at any size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import exp, log
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.tables import documents
from fieldledger.operators.common import materialize

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_QUALITY = 0.5

_CONVERGED = 1e-3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, although ``use`` refers to it often."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = F.slice(
        F.transform(words, lambda word, i: F.struct(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def places(ordered: Column) -> Column:
        """Places of the windows that have an equal neighbour in hash order, in text order."""
        repeated = F.filter(ordered, lambda window, i: F.coalesce(
            F.get(ordered, i + 1)["hash"] == window["hash"], F.lit(False)) | F.coalesce(
            F.get(ordered, i - 1)["hash"] == window["hash"], F.lit(False)))
        return F.sort_array(F.transform(repeated, lambda window: window["at"]))

    def covered(at: Column) -> Column:
        """Windows overlap, so each adds only the words up to the next one."""
        added = F.transform(at, lambda place, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - place, F.lit(3))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(F.sort_array(windows), lambda ordered: _let(places(ordered), covered))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``stats``: what the rules look at, counted over each whole text.

    Words are runs without white space. A missing text has no words and 0 everywhere.
    """
    def counted(source: Column, words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(source, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(source, F.lit(r"\p{Lu}")),
            "n_calls": F.regexp_count(source, F.lit("[!?]{2,}")),
            "n_without_letters": F.regexp_count(
                source, F.lit(r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])")),
            "n_marked": F.regexp_count(source, F.lit(r"[\p{L}.,][#*$%&|<>_=~^]")),
            "n_ended_lines": F.regexp_count(source, F.lit(r"[.!?:;\"'”»)][\x20\x09\x0B-\x0D]*(\n|\z)")),
        }
        return F.struct(*[count.cast("long").alias(name) for name, count in stats.items()])

    source = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(source, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(source, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = F.struct(source.alias("source"), words.alias("words"), lines.alias("lines"))
    return docs.withColumn("stats", _let(parts, lambda p: counted(p["source"], p["words"], p["lines"])))


def _votes(stats: Column) -> Column:
    """The rules' votes on a document: 1 for, 0 against, NULL where a rule abstains. A share
    of few words says little, so most rules don't vote against short texts."""
    def share(part: str, whole: str = "n_words") -> Column:
        return stats[part] / F.greatest(stats[whole], F.lit(1))

    def vote(good: Column, poor: Column) -> Column:
        return F.when(poor, 0).when(good, 1)

    told = stats["n_words"] >= LEAST_WORDS
    length, distinct, ended = share("word_chars"), share("n_distinct_words"), share("n_ended_lines", "n_lines")
    return F.array(
        vote(length.between(3.5, 7), ~length.between(2, 12) | told & ~length.between(3, 10)),
        vote(share("n_symbols") <= 0.01, share("n_symbols") > 0.1),
        vote(share("n_marked") <= 0.01, share("n_marked") > 0.1),
        vote(share("n_without_letters") <= 0.05, told & (share("n_without_letters") > 0.2)),
        vote(share("n_repeat_words") <= 0.1, told & (share("n_repeat_words") > 0.3)),
        # Long texts repeat their words more, so the limit falls with the square root of the length.
        vote(distinct >= 0.5, told & (distinct < 4 / F.sqrt(stats["n_words"]))),
        vote(share("n_dup_lines", "n_lines") <= 0.1,
             (stats["n_dup_lines"] > 2) & (share("n_dup_lines", "n_lines") > 0.3)),
        vote(share("n_capitals", "word_chars") <= 0.1, told & (share("n_capitals", "word_chars") > 0.3)),
        vote(share("n_calls") <= 0.01, told & (share("n_calls") > 0.1)),
        vote(ended >= 0.9, told & (ended < 0.5)),
    )


def votes(stats: Column) -> Column:
    """The rules' votes on a document, as an array."""
    return _let(stats, _votes)


N_RULES = 10


class QualityModel:
    """Share of good documents, and how often each rule votes for and against good and poor ones."""

    def __init__(self, good: float, on_good: list[tuple[float, float]], on_poor: list[tuple[float, float]]):
        self.good = good
        self.on_good = on_good
        self.on_poor = on_poor

    def evidence(self, rule: int) -> dict[int | None, float]:
        """By vote, the logarithm of how much likelier the rule casts it on a good document."""
        good, poor = self.on_good[rule], self.on_poor[rule]
        return {1: log(good[0] / poor[0]), 0: log(good[1] / poor[1]), None: log((1 - sum(good)) / (1 - sum(poor)))}

    @property
    def prior(self) -> float:
        return log(self.good / (1 - self.good))

    def posterior(self, cast: Column) -> Column:
        """Probability that a document with these votes is good."""
        def weighed(vote: Column, by_vote: dict[int | None, float]) -> Column:
            return F.when(vote == 1, by_vote[1]).when(vote == 0, by_vote[0]).otherwise(by_vote[None])

        odds = _let(cast, lambda v: reduce(
            add, [weighed(v[i], self.evidence(i)) for i in range(N_RULES)], F.lit(self.prior)))
        return 1 / (1 + F.exp(-odds))

    def probability(self, cast: list[int | None]) -> float:
        """The same for one vote pattern."""
        odds = self.prior + sum(self.evidence(i)[vote] for i, vote in enumerate(cast))
        return 1 / (1 + exp(-max(-500.0, min(500.0, odds))))

    def change(self, other: QualityModel) -> float:
        """Largest difference between the two models' values."""
        def values(m: QualityModel) -> list[float]:
            return [m.good, *(x for rule in (*m.on_good, *m.on_poor) for x in rule)]
        return max(abs(a - b) for a, b in zip(values(self), values(other)))


def fit(cast: DataFrame) -> QualityModel:
    """Estimate the model from all votes, given in the column ``votes``. Documents without a vote teach
    nothing; without any documents the starting values stay. Rounds go on until the values settle.

    The corpus is counted by vote pattern in Spark; the rounds then run over those few counts.
    """
    counted = cast.groupBy("votes").agg(F.count("*").alias("n")).collect()
    patterns = sorted((row for row in counted if set(row["votes"]) != {None}), key=str)
    model = QualityModel(0.8, [(0.8, 0.02)] * N_RULES, [(0.5, 0.3)] * N_RULES)
    settled = not patterns
    while not settled:
        good = [model.probability(row["votes"]) * row["n"] for row in patterns]
        poor = [row["n"] - share for row, share in zip(patterns, good)]

        def rates(weights: list[float]) -> list[tuple[float, float]]:
            """Share of votes for and against. One is added to each count, so that none is impossible."""
            counts = [[1.0, 1.0] for _ in range(N_RULES)]
            for row, weight in zip(patterns, weights):
                for rule, vote in enumerate(row["votes"]):
                    if vote is not None:
                        counts[rule][1 - vote] += weight
            return [(yes / (sum(weights) + 3), no / (sum(weights) + 3)) for yes, no in counts]

        before, model = model, QualityModel(
            (sum(good) + 1) / (sum(good) + sum(poor) + 2), rates(good), rates(poor))
        settled = model.change(before) < _CONVERGED
    return model


def keep_good(docs: DataFrame, text: str = "text", least_quality: float = LEAST_QUALITY) -> DataFrame:
    """The rows that are good with at least the given probability, with their own columns.

    Texts that are missing or have no words are rejected. Repeated rows share one verdict.
    """
    texts = docs.select(F.col(text).alias("text"))
    model = fit(with_statistics(texts).select(votes(F.col("stats")).alias("votes")))
    judged = with_statistics(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")))
    # One reference to the statistics, or the filter would compute them once for each.
    good = _let(F.col("stats"), lambda s: (s["n_words"] > 0) & (model.posterior(votes(s)) >= least_quality))
    return judged.filter(good).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document, whether it fails the fixed limits on length and repetition,
    its probability of being good, and whether it is kept."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    counted = materialize(with_statistics(docs).select("doc_id", "stats", votes(F.col("stats")).alias("votes")))
    model = fit(counted)
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = counted.select("doc_id", "stats.*", model.posterior(F.col("votes")).alias("quality"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= LEAST_QUALITY)).alias("kept"), "quality")
