"""Groups of documents whose word shingles largely agree, found by an exact set similarity join.

Texts with equal shingle sets form one class. Each class is indexed under the shingles with the
lowest hashes, at most 64. Two sets of Jaccard similarity 0.75 share 24 of those except with a
probability of 5e-11, and for sets of up to 48 shingles the required overlap is exact. So, with each
set's shingles ordered from rare to frequent, only the first positions need an index list: the block of
later positions leaves too little room for the overlap and is skipped.

Sets in one list are not compared pair by pair. Each list has a leader, the set whose shingles are the
most shared, and lists with the same leader are answered together. Sets similar to the leader inherit
its group; the others are compared with the rest, and with the leader's followers only if they are
close enough to it for a link by the triangle inequality of the Jaccard distance. A list too large for one
task is first compared with its leader alone, in one pass over its sets. Only what is left after that is
split into blocks, and each pair of blocks is a task of bounded size. What comes out are links that span
the groups, not all pairs.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fieldledger.llm.tables import documents
from fieldledger.llm.text_columns import as_bytes
from fieldledger.llm.words import shingle_set
from fieldledger.operators.common import bounded_broadcast, materialize
from fieldledger.operators.components import connected_components

SHINGLE_WORDS = 5
# Two sets are linked if their Jaccard similarity is at least this many hundredths.
SIMILARITY_PERCENT = 75

_INDEXED = 64
_SHARED_IF_LINKED = 24
_EXACT_UP_TO = 48
# Bounds of one block of a split list.
_BLOCK_SETS = 1024
_BLOCK_SHINGLES = 1 << 20
_COLUMNS = 4096
# What a set of a large list is to its leader: similar, close enough for a link to a similar one, or neither.
_FOLLOWS, _CLOSE, _FAR = 0, 1, 2


def _described(words: int):
    @arrow_udf("struct<n_shingles: bigint, set_id: bigint, lowest: array<bigint>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Size of each text's shingle set, a hash of the set, and its lowest shingles."""
        for texts in batches:
            sets = [shingle_set(text, words) for text in as_bytes(texts)]
            yield pa.StructArray.from_arrays([
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                pa.array([s[:_INDEXED].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["n_shingles", "set_id", "lowest"])
    return describe


def whole_sets(words: int):
    @arrow_udf("binary")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Each text's whole shingle set."""
        for texts in batches:
            yield pa.array([shingle_set(text, words).tobytes() for text in as_bytes(texts)], pa.binary())
    return shingles


def _linked(shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of sets with these overlaps and sizes are similar enough."""
    return 100 * shared >= SIMILARITY_PERCENT * (left + right - shared)


def overlap_counter(sets: list[np.ndarray]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that counts what the sets at some places share with those at others. Shingles that only
    one set has are left out, so a set's overlap with itself may be less than its size."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = times[element] > 1
    column = (np.cumsum(times > 1) - 1)[element[useful]]
    owner = owner[useful]

    def overlaps(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        total = np.zeros((len(rows), len(others)), dtype=np.int64)
        for start in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
            here = (column >= start) & (column < start + _COLUMNS)
            has = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
            has[owner[here], column[here] - start] = 1
            total += (has[rows] @ has[others].T).astype(np.int64)
        return total
    return overlaps


def group_similar(sets: list[np.ndarray], leader: int) -> np.ndarray:
    """For each set, the number of a set of its group; equal numbers mean joined by links."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    overlaps = overlap_counter(sets)
    everyone = np.arange(len(sets))
    group = everyone.copy()
    with_leader = overlaps(np.array([leader]), everyone)[0]
    follows = _linked(with_leader, sizes, sizes[leader])
    # Shingles that no other set has are not counted, so a set may seem too unlike itself.
    follows[leader] = True
    group[follows] = leader
    rest = everyone[~follows]
    if not len(rest):
        return group
    # A set linked to a follower is at most twice as far from the leader as a follower may be.
    distance = 2 * (100 - SIMILARITY_PERCENT)
    close = 100 * with_leader[rest] >= (100 - distance) * (sizes[rest] + sizes[leader] - with_leader[rest])
    followers = everyone[follows]
    joins = np.zeros(len(rest), dtype=bool)
    if close.any():
        near = rest[close]
        joins[close] = _linked(overlaps(near, followers), sizes[near][:, None], sizes[followers]).any(axis=1)
    links = _linked(overlaps(rest, rest), sizes[rest][:, None], sizes[rest])
    np.fill_diagonal(links, True)
    waiting = np.ones(len(rest), dtype=bool)
    for first in range(len(rest)):
        if waiting[first]:
            reached = front = links[first]
            while front.any():
                front = links[front].any(axis=0) & ~reached
                reached = reached | front
            waiting &= ~reached
            group[rest[reached]] = leader if joins[reached].any() else rest[first]
    return group


def _group_links(_: tuple, rows: pa.Table) -> pa.Table:
    """Links that span the groups among the sets of one block pair."""
    ids = rows["set_id"].to_numpy()
    # Where the list's leader is not among them, the first set leads.
    leader = int(np.argmax(ids == rows["leader"][0].as_py()))
    group = group_similar([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"].to_pylist()], leader)
    joined = group != np.arange(len(ids))
    return pa.table({"a": ids[joined], "b": ids[group[joined]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _members(classes: DataFrame) -> DataFrame:
    """Which sets are to be answered together: ``leader``, ``set_id`` and ``n_shingles``."""
    entries = classes.select("set_id", "n_shingles", F.explode("lowest").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    # Shingles that no other set has come first in a set's order and take up its first positions.
    room = F.size("order") + 1 - F.when(
        F.col("n_shingles") <= _EXACT_UP_TO, F.ceil(F.col("n_shingles") * SIMILARITY_PERCENT / 100)
    ).otherwise(_SHARED_IF_LINKED)
    ordered = (entries.join(shared, "shingle").groupBy("set_id", "n_shingles")
               .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("order"),
                    F.sum(F.log("n")).alias("sharing")))
    lists = materialize(ordered.filter(room > 0).select(
        "set_id", "n_shingles", "sharing",
        F.explode(F.slice("order", F.lit(1), room.cast("int"))["shingle"]).alias("shingle")))
    leaders = lists.groupBy("shingle").agg(
        F.max(F.struct("sharing", "set_id"))["set_id"].alias("leader"), F.count("*").alias("n")).filter("n > 1")
    return lists.join(leaders, "shingle").select("leader", "set_id", "n_shingles").distinct()


def _blocks(wanted: Column) -> Column:
    """How many blocks those sets of a list take for which ``wanted`` holds."""
    return F.greatest(F.ceil(F.count_if(wanted) / _BLOCK_SETS),
                      F.ceil(F.sum(F.when(wanted, F.col("n_shingles")).otherwise(0)) / _BLOCK_SHINGLES)).cast("int")


def _own_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(blocks)).cast("int")


def _relation_to_leader(percent: float):
    def relate(group: tuple, rows: pa.Table) -> pa.Table:
        """What each set of one block is to the leader, which is in all blocks and returned from the first."""
        leader, block = (value.as_py() for value in group)
        ids, sizes = rows["set_id"].to_numpy(), rows["n_shingles"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"].to_pylist()]
        lengths = np.array([len(s) for s in sets])
        leading = sets[int(np.argmax(ids == leader))]
        shared = np.add.reduceat(np.isin(np.concatenate(sets), leading), np.cumsum(lengths) - lengths, dtype=np.int64)
        either = lengths + len(leading) - shared
        # A set linked to a follower is at most twice as far from the leader as a follower may be.
        relation = np.where(100 * shared >= percent * either, _FOLLOWS,
                            np.where(100 * shared >= (2 * percent - 100) * either, _CLOSE, _FAR))
        stays = (ids != leader) | (block == 0)
        return pa.table({"leader": np.full(stays.sum(), leader), "set_id": ids[stays], "n_shingles": sizes[stays],
                         "relation": relation[stays].astype(np.int32)})
    return relate


def comparisons(members: DataFrame, shingles: Callable[[DataFrame], DataFrame],
                percent: float = SIMILARITY_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` of similar sets found in a first pass, and the tasks ``leader``, ``left``, ``right``
    in which each ``set_id`` is still to be compared.

    A small list is one task. The sets of a large one are compared with their leader first. Those similar to
    it need no comparison with each other; every other two that may be linked meet in one task at least.
    """
    large = bounded_broadcast(materialize(
        members.groupBy("leader").agg(_blocks(F.lit(True)).alias("blocks")).filter("blocks > 1")))
    small = members.join(large, "leader", "left_anti").select(
        "leader", F.lit(0).alias("left"), F.lit(0).alias("right"), "set_id")
    split = members.join(large, "leader").select("leader", "set_id", "n_shingles", F.explode(
        F.when(F.col("set_id") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1))
        .otherwise(F.array(_own_block("blocks")))).alias("block"))
    related = materialize(split.join(shingles(split), "set_id").groupBy("leader", "block").applyInArrow(
        _relation_to_leader(percent), "leader bigint, set_id bigint, n_shingles bigint, relation int"))
    relation = F.col("relation")
    sizes = bounded_broadcast(materialize(related.groupBy("leader").agg(
        _blocks(relation == _FOLLOWS).alias("following"), _blocks(relation == _CLOSE).alias("close"),
        _blocks(relation != _FOLLOWS).alias("others"))))
    # Blocks of followers have negative numbers, and the leader is in all of them.
    following = F.when(F.col("set_id") == F.col("leader"), F.sequence(F.lit(1), F.col("following"))).otherwise(
        F.array(_own_block("following") + 1))
    with_close = F.when(F.col("close") > 0, F.flatten(F.transform(following, lambda i: F.transform(
        F.sequence(F.lit(0), F.col("close") - 1), lambda j: F.struct((-i).alias("left"), j.alias("right"))))))
    own = _own_block("others")
    with_others = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda i: F.struct(
        F.least(i, own).alias("left"), F.greatest(i, own).alias("right")))
    with_followers = F.transform(F.sequence(F.lit(1), F.col("following")), lambda i: F.struct(
        (-i).alias("left"), _own_block("close").alias("right")))
    left = related.join(sizes, "leader").select("leader", "set_id", F.explode(
        F.when(relation == _FOLLOWS, with_close).when(relation == _CLOSE, F.concat(with_others, with_followers))
        .otherwise(with_others)).alias("pair")).select("leader", "pair.*", "set_id")
    found = related.filter((relation == _FOLLOWS) & (F.col("set_id") != F.col("leader"))).select(
        F.col("set_id").alias("a"), F.col("leader").alias("b"))
    return found, small.union(left)


def shingles_from(docs: DataFrame, text: str, classes: DataFrame, words: int) -> Callable[[DataFrame], DataFrame]:
    """A function that returns the whole ``shingles`` of every ``set_id`` in a table, made from the texts
    again. ``classes`` has the ``text_id`` of one text for each set."""
    def shingles(sets: DataFrame) -> DataFrame:
        wanted = sets.select("set_id").distinct().join(classes, "set_id").select("set_id", "text_id")
        return (docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))
                .join(bounded_broadcast(wanted), "text_id")
                .groupBy("set_id").agg(F.min("text").alias("text"))
                .select("set_id", whole_sets(words)(F.col("text")).alias("shingles")))
    return shingles


def _release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that are over. It does so when the driver collects its
    garbage, which on its own may take until the disks are full."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _grouped(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``text_id``, ``n_shingles``, its group's ``label``, which is
    missing for a text without words, and the group's smallest key, ``component_id``."""
    described = materialize(
        docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), _described(words)(F.col(text)).alias("s"))
        .select("key", "text_id", "s.*"))
    filled = described.filter("n_shingles > 0")
    classes = materialize(filled.groupBy("set_id", "n_shingles").agg(
        F.min("key").alias("least"), F.min("text_id").alias("text_id"), F.first("lowest").alias("lowest")))
    members = materialize(_members(classes))
    _release_shuffles(docs.sparkSession)
    shingles = shingles_from(docs, text, classes, words)
    found, tasks = comparisons(members, shingles)
    links = found.union(tasks.join(shingles(tasks), "set_id").groupBy("leader", "left", "right")
                        .applyInArrow(_group_links, "a bigint, b bigint"))
    labels = connected_components(links)
    labelled = classes.join(labels, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "least", F.coalesce("label", "set_id").alias("label"))
    lowest = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    named = labelled.join(lowest, "label").select("set_id", "label", "component_id")
    return (described.select("key", "text_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(named, "set_id", "left")
            .select("key", "text_id", "n_shingles", "label",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles``, the size of its shingle set, and
    ``component_id``, the smallest key among all documents reachable from it by links.

    Two documents are linked if the Jaccard similarity of their sets is at least 0.75. A text of fewer than
    ``words`` words has one shingle; a missing text or one without words has none and is linked with
    nothing. Rows without a key count as documents, but never name a group that has a key.
    """
    return _grouped(docs, key, text, words).select(F.col("key").alias(key), "n_shingles", "component_id")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that lead their group: those with its smallest key, once each.

    Of rows with the same key and the same group one stays, whatever their other columns hold. Rows of
    different groups all stay, also if their keys are equal or missing, and so does every row without words.
    """
    def place(key: Column, text_id: Column, alone: Column) -> Column:
        return F.struct(key.alias("key"), text_id.alias("text_id"), alone.alias("alone")).alias("place")

    # Where several texts of a group have its smallest key, one of them leads.
    leading = (_grouped(docs, key, text, SHINGLE_WORDS)
               .filter((F.col("n_shingles") > 0) & F.col("key").eqNullSafe(F.col("component_id")))
               .groupBy("key", "label").agg(F.coalesce(F.min("text_id"), F.lit(0)).alias("text_id"))
               .select(place(F.col("key"), F.col("text_id"), F.lit(None).cast("long")))
               .withColumn("leads", F.lit(True)))
    wordless = ~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # Repeated rows are merged before the join, which then finds the rows where they are: texts move once.
    # That needs places of one type on both sides, so neither side's text_id may be missing.
    rows = docs.select(F.struct("*").alias("row"), place(
        F.col(key), F.xxhash64(text), F.when(wordless, F.monotonically_increasing_id()))).dropDuplicates(["place"])
    return (rows.join(leading, "place", "left")
            .filter(F.col("leads") | F.col("place.alone").isNotNull()).select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by the lowest id in it."""
    return similar_groups(documents(spark, data_dir).select("doc_id", "text"))
