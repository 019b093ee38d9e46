"""Spelling variants compared with a search through all pairs. All texts are made up."""

import random
import re
from collections import Counter
from zlib import crc32

from fleetlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def brute_force(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 5 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_variants_equal_a_search_of_all_pairs(spark):
    pick = random.Random(9)
    words = {"zzzzzz": 3, "zzzzzzz": 40, "zzzzzzzz": 900, "ababab": 7, "bababa": 50, "éèàâîû": 5, "éèàâîö": 77, "Àbcdef": 8, "àbcdef": 40}
    for _ in range(150):
        word = "".join(pick.choices("abcdé", k=pick.randint(6, 9)))
        for _ in range(4):
            words[word] = int(5 ** pick.uniform(1, 6))
            at = pick.randrange(1, len(word))
            word = pick.choice([word[:at] + word[at + 1:], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1:]])
            if len(word) < 6:
                break
    found = spelling.spelling_variants(spark.createDataFrame([(w, n, 0) for w, n in words.items()], "word string, n long, form int"))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == brute_force(words)
    assert any(v[1] != v[0] for v in brute_force(words).values() if v[0])


def test_words_are_counted_and_some_lose_a_letter(spark):
    pick = random.Random(5)
    parts = ["Straße", "NAÏVETÉ", "naïveté", "letters", "Letter-ing", "short", "x1234567", "ÀÉÎÕÜß", "日本 language", "a" * 7]
    rows = [(i, " ".join(pick.choices(parts, k=30)), "x") for i in range(300)]
    rows += [rows[0], (7, "letters", "x"), (None, "letters", "x"), (1000, None, "x"), (1001, "", "x"), (1002, "longest" * 9000, "x")]
    counts = Counter()
    for doc_id, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            draw = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if draw % 19 == 0:
                word = word[:draw % len(word)] + word[draw % len(word) + 1:]
            counts[word] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = spelling.frequent_words(docs, misspelt_one_in=19).collect()
    assert dict(map(tuple, found)) == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def test_no_words(spark):
    none = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.frequent_words(none)).count() == 0
