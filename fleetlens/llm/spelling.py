"""Spelling variants: rare words that are one letter away from a much more frequent one.

Two words that differ by one inserted, deleted or replaced letter share most of their bigrams.
All bigrams have one order, rare ones first. For each word, the first three form its prefix,
and two of those that don't overlap are its pivots. One letter can spoil only one of two pivots.
So of two words that are near, the one whose prefix ends earlier in the order has a pivot in the
other's prefix, at nearly the same place. Only such pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root, scratch_path
from fleetlens.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]  # change of length and of a bigram's place by one edit elsewhere


def frequent_words(docs: DataFrame, least_length: int = 6, least_count: int = 5, misspelt_one_in: int = 0) -> DataFrame:
    """Words of Latin letters and how often each is used (n).

    A word is a maximal run of A to Z and U+00C0 to U+00FF, of which A to Z are lower-cased. With
    `misspelt_one_in` = k, about every k-th use loses a letter, which the doc_id and the word fix;
    so it can be seen what the search for variants finds. Null texts have no words. Repeated rows count.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))
    if misspelt_one_in:
        draw = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
        at = (F.col("draw") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = (words.withColumn("draw", draw)
                 .withColumn("word", F.when(F.col("draw") % misspelt_one_in == 0, shorter).otherwise(F.col("word"))))
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where((F.length("word") >= least_length) & (F.col("n") >= least_count)))


def pivots(prefix: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of (cost, place) of bigrams, the two that don't overlap with the least cost together.

    Goes over the places once: the best pair that ends at a bigram joins it to the cheapest one
    that ends before it begins.
    """
    by_place = sorted(prefix, key=lambda gram: gram[1])
    cheapest, best, waiting = None, None, 0
    for gram in by_place:
        while by_place[waiting][1] + 2 <= gram[1]:
            cheapest = min(filter(None, (cheapest, by_place[waiting])))
            waiting += 1
        if cheapest and (best is None or cheapest[0] + gram[0] < best[0]):
            best = (cheapest[0] + gram[0], [cheapest, gram])
    return best[1]


def _grams(words: DataFrame) -> DataFrame:
    """Prefix bigrams of every word: word, length, gram, place, last (order of the prefix's end) and pivot.

    Bigrams of the letters that words are made of are some thousands, however many words there are.
    """
    letters = F.sequence(F.lit(1), F.length("word") - 1)
    counts = (words.select(F.explode(F.transform(letters, lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("gram"))
              .groupBy("gram").count().orderBy("count", "gram").collect())
    order = {r["gram"]: i for i, r in enumerate(counts)}
    cost = [r["count"] for r in counts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column(0).to_pylist():
                grams = sorted((order[word[i:i + 2]], i) for i in range(len(word) - 1))
                last = grams[2][0]
                prefix = [g for g in grams if g[0] <= last]  # with all places of the last bigram
                chosen = {place for _, place in pivots([(cost[g], place) for g, place in prefix])}
                rows += [(word, len(word), g, place, last, place in chosen) for g, place in prefix]
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                             ["word", "length", "gram", "place", "last", "pivot"])

    return words.select("word").mapInArrow(run, "word string, length int, gram int, place int, last int, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of different words, in both directions, that one edited letter makes equal.

    `words` holds each word once; a word has at least four letters.
    """
    path = scratch_path(words.sparkSession, "grams")
    _grams(words).write.parquet(path)
    grams = words.sparkSession.read.parquet(path)
    shifts = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(at).alias("at")) for n, at in _SHIFTS])
    searching = (grams.where("pivot").select(F.col("word").alias("a"), "gram", "length", "place", F.col("last").alias("end"),
                                             F.explode(shifts).alias("shift"))
                 .select("a", "gram", "end", (F.col("length") + F.col("shift.n")).alias("length"),
                         (F.col("place") + F.col("shift.at")).alias("place")))
    found = (searching.join(grams.withColumnRenamed("word", "b"), ["gram", "length", "place"])
             .where((F.col("end") <= F.col("last")) & (F.col("a") != F.col("b")))
             .where(F.levenshtein("a", "b", 1) == 1)
             .select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")))
    return found.select("pair.a", "pair.b").distinct()


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """For every word (with its count n) the near word it is probably a variant of.

    The form of a word is its near word of the largest n (of equal ones the first in code-point
    order), if that is at least `times` the word's own. Returns word, form (null if there is
    none), root (where following forms ends), n, n_near (near words) and form_n.
    """
    spark = words.sparkSession
    checkpoint_root(spark)
    words = words.select("word", "n").checkpoint()
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("m")), "b")
    best = near.groupBy("a").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "b")).alias("best"))
    forms = (words.join(best.withColumnRenamed("a", "word"), "word", "left")
             .withColumn("known", F.coalesce(-F.col("best.m") >= times * F.col("n"), F.lit(False)))
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(F.col("known"), F.col("best.b")).alias("form"), F.when(F.col("known"), -F.col("best.m")).alias("form_n"))
             .checkpoint())
    # Counts rise with every step, so no walk returns. Each round goes twice as far as the one before.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = (roots.join(ahead, "root", "left")
                 .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint())
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (forms.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def run_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of the documents are variants of others, after every 199th word or so has lost a letter."""
    return spelling_variants(frequent_words(read_table(spark, folder, "documents"), misspelt_one_in=199))
