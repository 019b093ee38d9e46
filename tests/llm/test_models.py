"""Toxicity, language and quality: held-out accuracy, and counts against a plain version."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.llm import language_id, quality, samples, toxicity
from fleetlens.llm.samples import is_held_out


def test_toxicity_of_documents_kept_from_training(spark, sf_dir):
    large = sf_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{large}/labels.parquet")
    docs = spark.read.parquet(f"{large}/documents.parquet").select("doc_id", "lang")
    rows = toxicity.run_toxicity(spark, large).where("held_out").join(labels, "doc_id").join(docs, "doc_id").collect()
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)
    # Insults in the other languages of this sample differ from plain words by their beginning alone.
    english = [r.predicted for r in rows if r.toxic and r.lang == "en"]
    assert sum(english) >= 0.9 * len(english)


def test_self_similarity_is_the_squared_length_of_the_subsequences():
    for word in ("abc", "banana", "aaaa", "mississippi"[:11]):
        weights = {}
        for i, j, k in toxicity.combinations(range(len(word)), 3):
            triple = word[i] + word[j] + word[k]
            weights[triple] = weights.get(triple, 0) + toxicity.DECAY ** (k - i + 1)
        assert np.isclose(toxicity.self_similarity(np.array([[ord(c) for c in word]]))[0], sum(v * v for v in weights.values()))


def most_memory(texts, toxic):
    tracemalloc.start()
    try:
        scorer = toxicity.fit(texts, toxic, rounds=1)
        return scorer, tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_learning_insults_takes_little_memory():
    # Words made up for the test; "vrukgash" stands for an insult.
    pick = random.Random(5)
    for alphabet, length in (("abcdefghijklmnopqrstuvwxyz", 9), ("".join(map(chr, range(0x4E00, 0x5200))), 4)):
        texts = [" ".join("".join(pick.choices(alphabet, k=length)) for _ in range(60)) for _ in range(100)]
        toxic = [i % 2 == 0 for i in range(100)]
        scorer, most = most_memory([f"{t} vrukgash" if x else t for t, x in zip(texts, toxic)], toxic)
        assert most < 40
        assert (scorer.values(["vrukgash", *texts[1].split()]) > 0).tolist() == [True] + [False] * 60


def test_words_before_are_counted_once():
    texts = ["one banana", "one banana two bananas", "banana", "two, ananas!"]
    pairs = {(run, before) for t in texts for words in [[language_id.letters(w) for w in t.split()]]
             for before, w in zip(["", *words], words) for run in toxicity.letter_runs(w)}
    assert toxicity.words_before(texts) == Counter(run for run, _ in pairs)
    assert toxicity.words_before([]) == {} == toxicity.words_before([" "])


def test_texts_without_words_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !?", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert scores[1] == scores[2] == 0 and scores[3] < 0.5
    model = language_id.pickle.dumps(([], {}))
    assert {r.lang_pred for r in language_id.identify(docs, model).collect()} == {"und"}
    assert not any(r.kept for r in quality.judge_quality(docs, labels).collect())


def test_language_of_documents_kept_from_training(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = language_id.run_language_id(spark, sf_dir).where("held_out").join(docs, "doc_id").where(F.length("text") > 40).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_forward_sums_all_segmentations():
    model = language_id.SegmentModel(["x"], {"a": np.array([0.5]), "b": np.array([0.25]), "ab": np.array([0.125])})
    assert np.isclose(np.exp(model.log_likelihood("ab"))[0], 0.5 * 0.25 + 0.125)


def segmentations(word, pieces):
    if not word:
        yield 1.0
    for end in range(1, len(word) + 1):
        if (p := pieces.get(word[:end], 1e-7 if end == 1 else None)) is not None:
            yield from (p * rest for rest in segmentations(word[end:], pieces))


def test_words_score_the_sum_of_all_their_segmentations():
    pick = np.random.default_rng(1)
    names = ["a", "b", "é", "日", "ab", "ba", "aab", "éb", "abab", "日a"]
    pieces = dict(zip(names, pick.random((len(names), 2))))
    words = ["".join(pick.choice(list("abé日x"), n)) for n in range(1, 9) for _ in range(20)]
    found = language_id.SegmentModel(["p", "q"], pieces).read(words)
    for word, values in zip(words, found):
        expected = [np.log(sum(segmentations(word, {k: v[i] for k, v in pieces.items()}))) for i in (0, 1)]
        assert np.allclose(values, [*expected, len(word), word.count("x")])


def test_long_words_are_not_remembered():
    memo = language_id.Memo(len)
    assert memo["a" * 5000] == 5000 and memo["a"] == 1 and list(memo) == ["a"]
    assert memo.missing(["b", "c" * 5000]) == ["b"]


def test_samples_are_bounded_for_each_label(spark):
    rows = [(i, f"text {i}", "de" if i % 9 == 0 else "en" if i % 9 else None) for i in range(300)] + [(9, "text 9", "de"), (None, "x", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [r.label for r in samples.labelled_sample(docs, docs, "lang", 20).select("doc_id", "label").distinct().collect()]
    assert found.count("en") == 20 and 19 <= found.count("de") <= 20


def test_all_of_a_long_word_is_learned():
    # Two languages made up for the test, written without spaces and with the same beginning.
    model = language_id.fit([("x", "e" * 32 + "ab" * 40), ("y", "e" * 32 + "cd" * 40)], frozenset({"ab", "cd"}))
    assert model.posterior("abab")[0] > 0.99 and model.posterior("cdcd")[1] > 0.99


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_statistics_equal_a_plain_version(spark, odd_dir):
    texts = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    texts += [None, "", "é ü # |", "a b c d e f g h " * 3, "x\n\nx\nx \n", "one two three four five six seven eight"]
    assert quality.text_statistics(pa.array(texts, pa.string())).tolist() == [plain_statistics(t) for t in texts]


def test_quality_of_documents_kept_from_training(spark, sf_dir):
    large = sf_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{large}/labels.parquet").where(is_held_out())
    rows = quality.run_quality(spark, large).where("not base_failed").join(labels, "doc_id").collect()
    bad = [r.kept for r in rows if r.quality == 0]
    good = [r.kept for r in rows if r.quality == 1]
    assert len(bad) > 50 and bad.count(False) >= 0.9 * len(bad)
    assert good.count(False) <= 0.01 * len(good)


def test_every_labelled_document_sets_the_limits(spark):
    # Made up for the test: good texts have no symbols and bad ones many, but for one that has few.
    ids = spark.range(32000).where(~is_held_out("id")).withColumnRenamed("id", "doc_id")
    one = ids.orderBy(F.xxhash64("doc_id").desc()).where("doc_id % 6 = 0").first().doc_id
    signs = F.when(F.col("doc_id") % 6 > 0, 0).when(F.col("doc_id") == one, 3).otherwise(60 + F.col("doc_id") % 20)
    words = F.array_join(F.transform(F.sequence(F.lit(10), F.lit(39)), lambda i: F.concat(F.lit("word"), i)), " ")
    docs = ids.select("doc_id", F.concat(words, F.repeat(F.lit("#"), signs), F.repeat(F.lit("x"), 80 - signs)).alias("text"))
    labels = ids.select("doc_id", (F.col("doc_id") % 6 > 0).cast("int").alias("quality"))
    rows = quality.judge_quality(docs, labels).collect()
    assert {r.doc_id for r in rows if r.kept} == {r.doc_id for r in rows if r.doc_id % 6 > 0}


def test_a_few_symbols_do_not_refuse_a_document():
    # Shares made up for the test: good documents have no symbols, bad ones many.
    share = np.r_[np.zeros(300), np.linspace(0.1, 0.4, 30)]
    judge = quality.OddValues(share, share == 0, 0.002)
    assert (judge.anomaly(np.array([0, 0.001, 0.01, 0.2, 0.5])) > judge.limit).tolist() == [False] * 3 + [True] * 2


def test_held_out_ids_are_a_fifth(spark):
    share = spark.range(10000).select(F.avg(is_held_out("id").cast("int"))).first()[0]
    assert abs(share - 0.2) < 0.02
