"""Tokenizing, counting and packing, compared with the tokenizer libraries. All texts are made up."""

import random
import weakref
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetlens.llm import byte_bpe, packing, packing_plan, token_counts
from fleetlens.llm.tokenizers import forget_latest, keep_latest, tokenizer_file

PARTS = [" ", "  ", "\n", "\t", " ", "　", "a", "B", "é", "é", "'s", "12", "!", "word word", "日本", "\r\n", "\x1c", "\x01", "▁",
         "<s>", "<|endoftext|>", "banana" * 30]


def texts(n: int) -> list:
    pick = random.Random(4)
    return [None, "", " "] + ["".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts(400))] + [(1, "again", "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3).cache()


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(path).ranks, special_tokens={})
    rows = docs.select("doc_id", "text").collect()
    found = byte_bpe.encode_and_decode(docs, path).collect()
    assert len(found) == len(rows)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in found) == Counter(
        (r.doc_id, tuple(library.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in rows)


def test_one_very_long_part_is_encoded(docs):
    bpe = byte_bpe.load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    text = "ab" * 20000 + "banana" * 10000
    ids = np.frombuffer(bpe.encode(text), np.int32)
    assert bpe.decode(ids).decode() == text


def test_token_counts_equal_the_library_and_fill_the_cache(docs, spark, scratch):
    path = tokenizer_file("piece_bpe_32k.model")
    model = token_counts.load_counter(path).model
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect())
    for _ in range(2):
        found = token_counts.count_tokens(docs, path, f"{scratch}/cache").collect()
        assert Counter(map(tuple, found)) == expected
    assert spark.read.parquet(f"{scratch}/cache").count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_a_word_is_remembered_once_whatever_punctuation_follows():
    encoder = packing.load_encoder(tokenizer_file("word_bpe_49k.json"))
    parts = ["a", "B", "é", "e\u0301", "Σ", "1", ",", ".", "'s", "'", "!", "###", "<|endoftext|>", "|", "<", "_", " ", "\n", "\u0338", "日", "\x01"]
    pick = random.Random(1)
    for text in ["word, word. word! word"] + ["".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(3000)]:
        found = packing.split_parts(text)
        encoder.learn([found])
        assert np.frombuffer(encoder.encode(found), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(set(packing.split_parts("word, word. word! word"))) == 4


def test_packing_places_every_piece_once_without_gaps(docs):
    path = tokenizer_file("word_bpe_49k.json")
    encoder = packing.load_encoder(path)
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    lengths = Counter()
    for r in docs.collect():
        n = len(encoder.ids(r.text or "")) + 1
        lengths.update([(r.doc_id, i, i * 64, min(64, n - i * 64)) for i in range(-(-n // 64))])
    assert Counter((r.doc_id, r.piece, r.start, r.length) for r in rows) == lengths
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 64 + 1


def test_plan_is_near_the_least_number_of_sequences():
    pick = random.Random(1)
    lengths = [min(4096, int(pick.lognormvariate(6.8, 1)) + 1) for _ in range(50000)]
    runs = packing_plan.plan(Counter(lengths), 4096)
    assert sum(r.count for r in runs) == len(lengths)
    used = max(r.sequence + (r.count - 1) // r.per for r in runs) + 1
    assert used <= 1.01 * sum(lengths) / 4096 + 1


def test_nothing_to_do(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_and_decode(none, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model"), f"{scratch}/c").count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_a_process_holds_the_latest_model_only():
    loads = []

    @keep_latest
    def first(name):
        loads.append(name)
        return [name]

    @keep_latest
    def second(name):
        return [name]

    assert first("a") is first("a") and loads == ["a"]
    assert second("a") == ["a"] and first("a") == ["a"] and loads == ["a", "a"]


def test_a_process_can_forget_its_model():
    loads = []

    @keep_latest
    def load(name):
        loads.append(name)
        return name

    load("a"), load("a")
    forget_latest()
    assert load("a") == "a" and loads == ["a", "a"]


def test_a_forgotten_model_leaves_memory():
    model = weakref.ref(packing.load_encoder(tokenizer_file("word_bpe_49k.json")))
    assert model() is not None
    keep_latest(lambda: "another model")()
    assert model() is None
