"""Exact and near duplicates and shared lines, compared with brute force and SQL. All texts are made up."""

import random
import re

import duckdb

from fleetlens.llm import components, exact_dedup, line_dedup, ngram_join


def brute_force(rows):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def made_up_texts():
    pick = random.Random(8)
    words = "abcdefghijkl"
    base = [pick.choices(words, k=pick.choice([3, 4, 6, 8, 12, 20, 60])) for _ in range(25)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO")]
    for i in range(500):
        text = list(pick.choice(base))
        for _ in range(pick.choice([0, 0, 1, 1, 2])):
            text[pick.randrange(len(text))] = pick.choice([*words, f"z{i}"])
        rows.append((1000 + i, " ".join(text)))
    return rows


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int").repartition(4)
    assert {r[0]: (r[1], r[2]) for r in ngram_join.near_duplicates(docs).collect()} == brute_force(rows)


def test_no_documents_have_no_duplicates(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicates(none).count() == 0
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_exact_duplicates(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "a", 0), (3, None, 0), (4, "", 0), (5, "a ", 0), (None, "a", 0)],
                                 "doc_id long, text string, group_size int")
    small = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert small == {1: (1, 3, True), 2: (1, 3, False), None: (1, 3, False), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True)}
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(docs, "largest").collect()) == [2, 4, 5]


def _compare(found, sql, path):
    view = duckdb.connect()
    view.sql(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    assert sorted(map(str, view.sql(sql).select(*found.columns).fetchall())) == sorted(str(tuple(r)) for r in found.collect())


def test_results_equal_sql(spark, sf_dir, odd_dir):
    for path in (sf_dir, odd_dir):
        _compare(exact_dedup.run_exact_dedup(spark, path), exact_dedup.EXACT_DEDUP_SQL, path)
        _compare(line_dedup.run_line_dedup(spark, path), line_dedup.LINE_DEDUP_SQL, path)


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"own {i}\n\nAll  rights reserved", f"site{i}") for i in range(5)] + [(9, None, "x"), (10, "All rights reserved", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.remove_boilerplate(docs).collect()}
    assert found == {**{i: (f"own {i}\n", 3, 1) for i in range(5)}, 9: (None, 0, 0), 10: ("", 1, 1)}
