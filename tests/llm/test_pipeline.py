"""The stages of the corpus pipeline on a small corpus with odd rows."""

import random
from pathlib import Path

import corpus_pipeline
from corpus import ENGLISH, GERMAN, frame, odd_texts, words
from pyspark.sql import functions as F

from carewatch import session


def test_stages(spark):
    draw = random.Random(12)
    clean = [(500 + k, words(draw, 80)) for k in range(40)]
    # The address is made up for the test.
    docs = frame(spark, [*odd_texts(), *clean, (600, "Write to ann@mail.example.com " + words(draw, 50))])
    columns, steps = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = session.materialize(stage(spark, docs, ""), "stage")
        steps[name] = docs
        if name != "best-fit packing":
            assert docs.columns == columns
    ids = lambda name: [r.doc_id for r in steps[name].select("doc_id").collect()]
    assert {i for i, _ in clean} <= set(ids("PII"))
    assert not {2, 3, 4, 12} & set(ids("quality rules"))
    # Of the two rows without an id, only the sound text stays.
    assert ids("SimHash near-dedup").count(None) == 1
    kept = [i for i in ids("SimHash near-dedup") if i is not None]
    assert 5 in kept and not {6, 7} & set(kept) and len(kept) == len(set(kept))
    assert "[email]" in steps["PII"].where("doc_id = 600").first().text
    assert set(ids("best-fit packing")) == set(ids("PII"))


def test_rows_with_a_shared_id_or_none_are_judged_each(spark):
    draw = random.Random(13)
    sound = [words(draw, 150) for _ in range(4)]
    near = sound[0].replace(" ", "  ", 1).replace("the", "The", 1)
    rows = [(i, t) for i in (None, 7) for t in ("too short", "12 34 " * 3 + " ".join(map(str, range(100, 160))))]
    rows += [(None, near), (None, sound[0]), (None, sound[1]), (7, sound[2]), (7, sound[3]), (9, sound[3]), (3, sound[3] + " ")]
    docs = frame(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = session.materialize(stage(spark, docs, ""), "stage")
    left = [(r.doc_id, r.text.strip()) for r in docs.collect()]
    assert len(left) == 4 and {(None, sound[1]), (7, sound[2]), (3, sound[3])} < set(left)
    assert len({(None, near), (None, sound[0])} & set(left)) == 1


def test_texts_in_several_languages_or_a_corpus_without_labels(spark):
    draw = random.Random(14)
    french = "les des une dans pour que qui avec sur pas sont mais nous vous elle cette leur aussi tout comme".split()
    own = {"en": ENGLISH, "de": GERMAN, "fr": french}
    rows = [(k, words(draw, 60, own[lang]), lang) for k, lang in enumerate([*own] * 20)]
    rows += [(100, ". ".join(words(draw, 40, o) for o in own.values()), None), (101, "12 ... 34", None), (102, None, None)]
    # A column whose name the stages might use themselves.
    docs = spark.createDataFrame([(*r, r[0]) for r in rows], "doc_id long, text string, lang string, row int")
    for asked in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        left = corpus_pipeline.drop_unknown_languages(spark, asked, "")
        assert left.columns == docs.columns
        assert sorted(r.doc_id for r in left.collect()) == [*range(60), 100]


def test_missing_languages_are_filled_in(spark):
    draw = random.Random(15)
    rows = [(k, words(draw, 60, own), lang) for k, (own, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    rows += [(100, words(draw, 60, GERMAN), None), (101, words(draw, 60, ENGLISH), None), (102, words(draw, 60, GERMAN), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.drop_unknown_languages(spark, docs, "").collect()}
    assert found == {k: lang for k, _, lang in rows} | {100: "de", 101: "en"}


def test_run_leaves_only_its_result(spark, data_root):
    made = Path(session.checkpoint_root(spark))
    before = {p for p in made.glob("*/*") if p.is_dir()}
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.count() > 0
    assert len({p for p in made.glob("*/*") if p.is_dir()} - before) == 1


def test_empty_corpus(spark):
    docs = frame(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = session.materialize(stage(spark, docs, ""), "stage")
        assert docs.count() == 0
