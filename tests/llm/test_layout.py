"""Fill-in-the-middle examples and full packing, compared with plain versions. All texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import cutting_stock, fill_middle, full_packing
from fleetlens.llm.tokenizers import tokenizer_file

PARTS = [" ", "  ", "\n", "\t", "\x0b", " ", "　", "a", "B", "é", "'s", "12", "!", "word word", "日本", "\r\n", "\x1c", "😀",
         "<|endoftext|>", "banana" * 30]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(6)
    texts = [None, "", " ", "a", "<P>", "x <S> y", " <M", "word " * 40000, "a" * 20000, " " * 3000 + "end"]
    texts += ["".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(400)]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(20, texts[20], "x"), (21, "other text", "x"), (None, "no id", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3).cache()


def example(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if d % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_texts_can_be_restored(docs, rows):
    found = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restore()).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter(example(i, t) for i, t, _ in rows)
    assert Counter((r.doc_id, r.restored) for r in found) == Counter((i, t or "") for i, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("kind", ["few", "many", "runs", "one"])
def test_positions_are_selected_by_rank(kind):
    pick = np.random.default_rng(3)
    positions = {"few": lambda: pick.choice(400_000, 900, replace=False), "many": lambda: pick.choice(200_000, 90_000, replace=False),
                 "runs": lambda: np.r_[0:70_000, 100_000:100_500], "one": lambda: np.array([70_000])}[kind]()
    positions = np.sort(positions).astype(np.int64)
    found = fill_middle.PositionSet(positions)
    ranks = {0, len(positions) - 1, *pick.integers(0, len(positions), 500).tolist()}
    assert all(found.select(r) == positions[r] for r in ranks)


def check_sequences(sequences, capacity):
    partial = Counter()
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        if end != capacity:
            partial[end] += 1
    assert all(n & (n - 1) == 0 and k == 1 for n, k in partial.items())


def test_documents_fill_their_sequences(docs, rows):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = full_packing.pack_full(docs, tokenizer_file("byte_bpe_50k.tiktoken"), capacity=64).collect()
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in found:
        pieces[r.doc_id].add((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        if doc_id in (20, 21):
            continue  # repeated ids, whose pieces can't be told apart here
        end = 0
        for start, length, crc, doc_tokens in sorted(pieces[doc_id]):
            assert (start, doc_tokens, crc) == (end, len(ids), crc32(ids[start:start + length].tobytes()))
            end += length
        assert end == len(ids)
    assert sum(r.length for r in found) == total
    check_sequences(sequences, 64)


@pytest.mark.parametrize("lengths", [[1500] * 300, [1] * 5, [2048, 2048, 3], [1025] * 50 + [3], None])
def test_plans_leave_no_padding_and_cut_few_texts(lengths):
    pick = random.Random(2)
    many = lengths is None
    counts = Counter([pick.randint(1, 2047) for _ in range(100_000)] if many else lengths)
    plan, sequences, parts = cutting_stock.Plan(counts, 2048), defaultdict(list), 0
    for length, count in counts.items():
        for number in range(count):
            end = 0
            for start, part, sequence, offset in plan.places(length, number):
                assert start == end
                end += part
                parts += 1
                sequences[sequence].append((offset, part))
            assert end == length
    check_sequences(sequences, 2048)
    assert not many or parts < 1.1 * counts.total()


def test_patterns_reach_the_bound_of_the_linear_program():
    # Three texts of 4 and six of 3 fill three sequences of 10.
    assert abs(sum(r for r, _ in cutting_stock.fit_patterns({4: 3, 3: 6}, 10)) - 3) < 1e-6
    assert cutting_stock.fit_patterns({}, 10) == []


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.fill_in_middle(none).count() == 0
    assert full_packing.pack_full(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
