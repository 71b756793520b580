"""Stages of the corpus pipeline on small and odd documents."""

from __future__ import annotations

import corpus_pipeline


def test_documents_without_any_language_label_stay(spark, docs):
    rows = docs([(1, "some words"), (2, None), (3, "12 - 34"), (4, "\u6f22\u5b57"), (5, "")], lang=None)
    found = corpus_pipeline.keep_known_languages(spark, rows, "").collect()
    assert {x.doc_id: x.lang for x in found} == {1: None, 4: None}
    labelled = rows.union(docs([(6, "more words"), (7, "...")]))
    found = corpus_pipeline.keep_known_languages(spark, labelled, "").collect()
    assert {x.doc_id: x.lang for x in found} == {1: "en", 4: "en", 6: "en"}


def test_documents_of_two_languages_go(spark, docs):
    english, german = "the house and the old tree with the bird " * 5, "der Hund und die Katze auf dem Dach nicht " * 5
    rows = docs([(1, english)], "en").union(docs([(2, german)], "de")).union(docs([(3, english + german), (4, german)], None))
    found = corpus_pipeline.keep_known_languages(spark, rows, "").collect()
    assert {x.doc_id: x.lang for x in found} == {1: "en", 2: "de", 4: "de"}


def test_pieces_keep_the_language(spark, docs, monkeypatch):
    asked = []
    monkeypatch.setattr(corpus_pipeline.jobs, "encode_documents", lambda found, keep: asked.append(keep) or found.select(keep))
    assert corpus_pipeline.encode_texts(spark, docs([(1, "words")]), "").first().lang == "en"
    assert asked == [["doc_id", "lang"]]


def test_short_benchmark_items_stay_in_texts(spark, docs, tmp_out):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, "yes"), (2, "New York"), (3, passage)], "item_id long, text string")
    items.write.parquet(f"{tmp_out}/benchmark.parquet")
    texts = ["Oh yes, I like New York.", "yes", "yes, New York, yes!", f"{passage} {'word ' * 12}yes"]
    found = corpus_pipeline.remove_benchmark(spark, docs(enumerate(texts)), tmp_out).collect()
    assert {x.doc_id: x.text.strip() for x in found} == {0: texts[0], 3: f"{'word ' * 12}yes"}


def test_different_texts_with_one_id_stay(spark, docs):
    rows = [(1, "the first text of two"), (1, "quite another one"), (1, "quite another one"), (2, "a third")]
    found = corpus_pipeline.keep_one_of_each_group(spark, docs(rows), "").collect()
    assert sorted((x.doc_id, x.text) for x in found) == sorted(set(rows))
