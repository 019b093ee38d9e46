"""All stages of the corpus pipeline in a row. All texts and labels are made up."""

import random

import corpus_pipeline

SYLLABLES = {"aa": ["sol", "ter", "man", "ing", "est", "par"], "bb": ["kow", "dzi", "ski", "czy", "nie", "prz"]}


def made_up_documents():
    pick = random.Random(4)

    def text(lang, n=40):
        return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(n))

    rows = [(i, text(lang), lang, "web", 1) for i, lang in enumerate(["aa", "bb"] * 100)]
    toxic = {i for i in range(200, 260)}
    rows += [(i, f"{text('aa', 20)} vrukgash {text('aa', 20)}", "aa", "web", 1) for i in toxic]
    long = text("aa", 60)
    odd = [(300, long, "aa", None, 1), (301, long, "aa", None, 2), (301, long, "aa", None, 2),  # copies and a repeated row
           (302, long + " one", "aa", None, 3),  # a near copy
           (303, text("bb"), "bb", None, 4), (303, text("bb"), "bb", None, 5),  # one id, two texts
           (304, "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0", None, None, 6), (305, None, None, None, 7), (306, "", None, None, 8), (307, "12 34", None, None, 9),
           (None, text("aa"), None, None, 10)]
    labels = [(i, 1, int(i in toxic)) for i in range(260)]
    return rows + odd, labels


def test_every_stage_keeps_what_it_should(spark, scratch):
    rows, labels = made_up_documents()
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        ids[name] = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str)
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    odd = [300, 301, 301, 302, 303, 303, 304, 305, 306, 307]
    assert ids["toxicity"] == sorted([*range(200), *odd, None], key=str)
    assert ids["language"] == sorted([*range(200), *odd[:6], None], key=str)
    assert ids["exact copies"] == sorted([*range(200), 301, 302, 303, 303, None], key=str)
    assert ids["near copies"] == sorted([*range(200), 301, 303, 303, None], key=str)
    assert set(ids["packing"]) == set(ids["near copies"])


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
