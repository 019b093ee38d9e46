"""Near duplicates: documents linked when their word shingles overlap enough.

The join is exact. Every set of shingles is put in one order, rare shingles first. If two sets
are alike enough, their first parts must share something, and that is looked up:

* Small sets list every pair of shingles of their first part (subsets of fixed size two). Few
  unrelated sets share a pair.
* Large sets would have too many pairs. They list single shingles, and so do the small sets
  that are large enough to match them.

Where small ends is set by cost, from how many sets share a shingle on average.

A list may hold a great many copies of one text. Its members are first compared with the one
that has the fewest rare shingles, which is most often the original. That joins nearly all of
them, and only members that are still apart are then compared with each other.

Before two sets are compared, short sketches of them are. These tell a least number of shingles
that only one of the two has, which rules out most pairs without moving any set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.tokenizers import forget_latest
from fleetlens.llm.words import mix, run_hashes, run_hashes_at, slices, split_words
from fleetlens.session import checkpoint_root, scratch_path
from fleetlens.sources.tables import read_table

WORDS = 5
_COUNTER_BITS = 18, 24  # least and most; one counter for 128 bytes of text between these
_CHUNK = 1 << 16  # counters that are sent and added up together
_MOST_FILTER_BITS = 26
_BROADCAST_LINKS = 500_000
_SPREAD = 32  # parts of a list whose shingle many sets have


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle of every text, repeats included, and the index of its text.

    A text with fewer than `words` words has one shingle of all of them; without a word, none.
    """
    found = split_words(texts, lower=True)
    value, first = run_hashes(found, words)
    doc = found.doc[first]
    count = np.bincount(found.doc, minlength=len(texts))
    for n in range(1, words):
        short = np.flatnonzero(count == n)
        if len(short):
            own = run_hashes_at(found, n, np.searchsorted(found.doc, short))
            value, doc = np.r_[value, own], np.r_[doc, short]
    return value, doc


class ShingleOrder:
    """An order of shingles, about from rare to frequent, the same in every task.

    `levels` has a level for each value of the highest bits of a hash. A shingle is renamed to
    its level followed by 56 bits of its hash, so the order is that of plain numbers.
    """

    def __init__(self, levels: np.ndarray):
        self.levels = levels
        self.shift = np.uint64(65 - len(levels).bit_length())

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The set of each text as rising numbers."""
        value, doc = shingle_sets(texts)
        level = self.levels[value >> self.shift].astype(np.uint64)
        value = (level << np.uint64(56)) | (mix(value) >> np.uint64(8))
        value = value[np.argsort(doc, kind="stable")]
        for part in np.split(value, np.cumsum(np.bincount(doc, minlength=len(texts)))[:-1]):
            yield np.unique(part)


def set_key(members: np.ndarray) -> int:
    """A number for a set, by which equal sets are known."""
    return int(mix(np.sum(mix(members), keepdims=True) + np.uint64(len(members)))[0] >> np.uint64(1)) if len(members) else -1


def sketch(members: np.ndarray) -> bytes:
    """For each of some cells whether an odd number of members fall in it; a power of two, about two for each member."""
    cells = 1 << max(6, (2 * len(members)).bit_length())
    odd = np.bincount((mix(members) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """At least so many members are in only one of the sets of two sketches."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(y) > len(x):  # cells of the larger sketch that are one in the smaller
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def prefix_keys(members: np.ndarray, small: int) -> np.ndarray:
    """What a set looks up: single shingles as positive numbers, pairs as negative ones.

    Two sets of at most `small` shingles with a Jaccard similarity of 0.75 share a pair; if
    either is larger, they share a single shingle.
    """
    n = len(members)
    first = members[:n // 4 + 2].astype(np.int64)
    keys = [first[:n // 4 + 1]] if 4 * n >= 3 * (small + 1) else []
    if n <= small:
        i, j = np.triu_indices(len(first), 1)
        pair = mix(first[i].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + first[j].astype(np.uint64))
        keys.append((pair | np.uint64(1 << 63)).astype(np.int64))
    return np.concatenate(keys) if keys else first[:0]


def _shingle_order(docs: DataFrame) -> ShingleOrder:
    """Shingles by how many there are, over all texts, with the same highest bits of their hash.

    There are the more counters the more text there is, up to a bound. Each task counts for
    itself; chunks of counters are then added up in parallel and come back as levels of a byte.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // 128).bit_length(), _COUNTER_BITS[0]), _COUNTER_BITS[1])
    shift = np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_latest()
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                value, times = np.unique(shingle_sets(texts)[0] >> shift, return_counts=True)
                counts[value] += times.astype(np.uint32)
        for i in np.flatnonzero(counts.reshape(-1, _CHUNK).any(1)).tolist():
            part = np.minimum(counts[i * _CHUNK:(i + 1) * _CHUNK], 65535).astype("<u2").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, "<u2").astype(np.int64)
        levels = [np.minimum(127, 4 * np.log2(1 + n)).astype(np.uint8).tobytes() for n in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["chunk", "levels"])

    found = (docs.select("text").mapInArrow(count, "chunk int, counts binary").repartition("chunk")
             .mapInArrow(add, "chunk int, levels binary").collect())
    levels = np.zeros((1 << bits) // _CHUNK * _CHUNK, np.uint8)
    for row in found:
        levels[row["chunk"] * _CHUNK:(row["chunk"] + 1) * _CHUNK] = np.frombuffer(row["levels"], np.uint8)
    return ShingleOrder(levels)


def small_limit(order: ShingleOrder) -> int:
    """The largest set for which looking up pairs costs less than scanning lists of shingles.

    A pair costs one lookup. A shingle costs one, and one for each other set in its list; their
    mean number is estimated from the rarer half of all shingles, where the first parts lie.
    """
    rare = 2.0 ** (np.sort(order.levels)[:len(order.levels) // 2] / 4) - 1
    shared = max(0.0, (rare * rare).sum() / max(rare.sum(), 1) - rare.mean() - 1) / max(rare.mean(), 1)
    n = 4
    while (n // 4 + 2) * (n // 4 + 1) / 2 <= (n // 4 + 1) * (2 + shared) and n < 256:
        n += 1
    return n - 1


def _lookups(docs: DataFrame, order: ShingleOrder, small: int) -> DataFrame:
    """For each document its set's key and size, and for the first copy of a set in a task its lookups and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                keys, sizes, found, sketches = [], [], [], []
                for members in order.sets(texts):
                    key = set_key(members)
                    keys.append(key)
                    sizes.append(len(members))
                    found.append(None if key in seen else prefix_keys(members, small))
                    sketches.append(None if key in seen else sketch(members))
                    seen.add(key)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, len(texts)), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(found, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    ["doc_id", "set", "size", "lookups", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, set long, size long, lookups array<long>, sketch binary")


def _promising(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys without those whose sketches show that their sets differ too much."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sets of n and m shingles that are alike enough have at most (n + m) / 7 that the other lacks.
            keep = [7 * least_difference(x, y) <= total for x, y, total in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "total")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sketches = found.where("sketch IS NOT NULL").select("set", "size", "sketch").dropDuplicates(["set"])
    x = sketches.select(F.col("set").alias("a"), F.col("size").alias("n"), F.col("sketch").alias("x"))
    y = sketches.select(F.col("set").alias("b"), F.col("size").alias("m"), F.col("sketch").alias("y"))
    return (pairs.distinct().join(x, "a").join(y, "b").select("a", "b", "x", "y", (F.col("n") + F.col("m")).alias("total"))
            .mapInArrow(compare, "a long, b long"))


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each remainder of the keys by the number of bits, which grows with the keys up to a bound."""
    bits = 1 << min(_MOST_FILTER_BITS, max(15, (16 * keys.count()).bit_length()))
    place = F.col("set") % bits + 1
    parts = (keys.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part in parts:
        table[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return table.reshape(-1)


def _similar(docs: DataFrame, order: ShingleOrder, found: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of set keys whose sets are alike enough.

    The sets are made again from the texts. A filter of bounded size tells the tasks which sets
    are in no pair, so nearly all that is shuffled is needed.
    """
    pairs = _promising(pairs, found).checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    bits = _key_filter(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                rows = []
                for members in order.sets(texts):
                    key = set_key(members)
                    if key >= 0 and bits[key // 8 % len(bits)] >> key % 8 & 1 and key not in seen:
                        seen.add(key)
                        rows.append((key, members.tobytes()))
                if rows:
                    keys, members = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(members, pa.binary())], ["set", "members"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = docs.select("text").mapInArrow(run, "set long, members binary").join(wanted, "set", "left_semi").dropDuplicates(["set"])
    path = scratch_path(docs.sparkSession, "shingle-sets")
    sets.write.parquet(path)
    sets = docs.sparkSession.read.parquet(path)
    both = (pairs.join(sets.select(F.col("set").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("set").alias("b"), F.col("members").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").checkpoint()


def _sizes_fit(x: str, y: str) -> F.Column:
    return 4 * F.least(x, y) >= 3 * F.greatest(x, y)


def _enough_left(n: F.Column, place: F.Column, m: F.Column, other: F.Column) -> F.Column:
    """Whether two sets of n and m shingles can still overlap enough from these places on."""
    return 7 * F.least(n - place, m - other) >= 3 * (n + m)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents that links of a Jaccard similarity of 0.75 or more hold together.

    Words are compared without regard to the case of A to Z, in shingles of five; a shorter text
    is one shingle. Returns doc_id, n_shingles and component_id (the smallest doc_id that links
    lead to, itself included), a row for each row of `docs`. Documents without a word are linked
    with nothing. Shingles are compared by 56 bits of a hash.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    order = _shingle_order(docs)
    small = small_limit(order)
    path = scratch_path(spark, "shingle-lookups")
    _lookups(docs, order, small).write.parquet(path)
    found = spark.read.parquet(path)
    links = _links(docs, order, found, small)
    members = found.select("doc_id", "set", "size").join(
        connected_components(links).withColumnRenamed("node", "set"), "set", "left")
    # A document without a word is a group of its own.
    grouped = members.withColumn("component", F.coalesce("component", "set"))
    smallest = grouped.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return (grouped.join(smallest, "component", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")))


def _links(docs: DataFrame, order: ShingleOrder, found: DataFrame, small: int) -> DataFrame:
    """Links (a, b) between set keys that hold every group together."""
    # Lists of frequent shingles are split, since a third of all sets may be in one.
    frequent = int(np.quantile(order.levels, 0.999)) + 4
    entries = (found.where(F.size("lookups") > 0).select("set", "size", F.posexplode("lookups").alias("place", "key"))
               .withColumn("place", F.when(F.col("key") < 0, 0).otherwise(F.col("place")))
               .withColumn("part", F.when(F.shiftright("key", 56) >= frequent, F.col("set") % _SPREAD).otherwise(0)))
    part = Window.partitionBy("key", "part")
    central = part.orderBy("place", "set")
    lists = (entries.withColumn("center", F.first(F.struct("set", "size", "place")).over(central))
             .withColumn("alone", F.min("set").over(part) == F.max("set").over(part))
             .where(~F.col("alone") | (F.shiftright("key", 56) >= frequent)).drop("alone", "part"))
    path = scratch_path(docs.sparkSession, "shingle-lists")
    lists.write.parquet(path)
    lists = docs.sparkSession.read.parquet(path)

    centers = lists.where(F.shiftright("key", 56) >= frequent).select("key", "center").distinct()
    main = centers.groupBy("key").agg(F.min(F.struct("center.place", "center.set", "center.size")).alias("main"))
    stars = (lists.select(F.col("set").alias("x"), "size", "place", "center")
             .unionByName(centers.join(main, "key").select(F.col("center.set").alias("x"), F.col("center.size").alias("size"),
                                                           F.col("center.place").alias("place"),
                                                           F.struct("main.set", "main.size", "main.place").alias("center"))))
    near = stars.where((F.col("x") != F.col("center.set")) & _sizes_fit("size", "center.size")
                       & _enough_left(F.col("size"), F.col("place"), F.col("center.size"), F.col("center.place")))
    first = _similar(docs, order, found, near.select(F.least("x", "center.set").alias("a"), F.greatest("x", "center.set").alias("b")))

    known = connected_components(first).withColumnRenamed("node", "set")
    if first.count() <= _BROADCAST_LINKS:
        known = F.broadcast(known)
    placed = (lists.drop("center").join(known, "set", "left").withColumn("component", F.coalesce("component", "set")))
    apart = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("key"))
    placed = placed.join(apart, "key", "left_semi").distinct().checkpoint()
    # The smaller of two sets that are alike has their first common shingle in its first seventh.
    x = placed.where((F.col("key") < 0) | (7 * F.col("place") <= F.col("size"))).alias("x")
    y = placed.alias("y")
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                  & (F.struct("x.size", "x.set") < F.struct("y.size", "y.set")) & _sizes_fit("x.size", "y.size")
                  & _enough_left(F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place")))
    second = _similar(docs, order, found, rest.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")))
    return first.unionByName(second)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, so that one of each group can be kept."""
    return near_duplicates(read_table(spark, folder, "documents"))
