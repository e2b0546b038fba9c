"""Stages from raw documents to training sequences."""

import random
import re

import pyarrow as pa
from document_fixtures import documents

import corpus_pipeline


def test_language_stage_drops_texts_in_no_learned_language(spark):
    # All texts are made up for the test.
    vocabulary = {"en": "the of and thing with house water other", "es": "los que año con para casa agua otro"}
    rng = random.Random(4)
    labelled = [(i, " ".join(rng.choices(vocabulary[lang].split(), k=rng.randrange(1, 90))), lang) for i, lang in enumerate(["en", "es"] * 150)]
    strange = ["Все люди рождаются свободными и равными в своем достоинстве и правах.", "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
               " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)), None, "12 !"]
    known = ["the house with water and 2353820953013749 4550997810720808 %%% 17", "para los que"]
    rows = labelled + [(1000 + i, text, None) for i, text in enumerate(strange)] + [(2000 + i, text, None) for i, text in enumerate(known)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {row.doc_id for row in kept.collect()} == {row[0] for row in labelled} | {2000, 2001}


def test_language_stage_hands_each_text_to_python_once(spark, capsys):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the house of water", "en"), ("la casa del agua", "es")] * 10)]
    corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").explain()
    assert re.search(r"\[classify\((text#\d+)\)#\d+, measure\(\1\)", capsys.readouterr().out)


def test_stages_hand_few_texts_to_python_at_once(spark):
    session = spark.newSession()
    rows = session.createDataFrame([(i, "the house of water", "en") for i in range(5000)], "doc_id long, text string, lang string").coalesce(1)
    corpus_pipeline.remove_repeated_lines(session, rows, "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    assert sorted(row.n for row in rows.mapInArrow(sizes, "n long").collect()) == [1000, 2000, 2000]


def test_rows_that_repeat_exactly_are_kept_once(spark, documents):
    table = documents([(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"), (3, "quite another text than the first")])
    assert sorted(row.doc_id for row in corpus_pipeline.keep_one_of_near_duplicates(spark, table, "").collect()) == [1, 3]


def test_all_stages(spark, workdir):
    # Made-up documents and addresses, in a table whose other columns are named as the stages name theirs.
    rng = random.Random(6)
    own = [" ".join(rng.choices("the of and thing with house water other river stone".split(), k=40)) + f" number{i}" for i in range(60)]
    texts = own + [own[0], own[1] + "\n" + own[2], None, "", "мир труд май " * 30, own[3].replace("number3", "mail someone@mail.example.com")]
    rows = [(i, text, "en" if i < 60 else None, "host", len(text or ""), 1, 2, 3, 4) for i, text in enumerate(texts)]
    names = ("found", "row", "spans", "gone")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} int" for name in names)).write.parquet(f"{workdir}/documents.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, workdir)
        assert kept.columns == docs.columns
        for row in kept.collect():
            assert [row[c] for c in names] == [1, 2, 3, 4]
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert {row.doc_id for row in packed} >= set(range(3, 60)) and not {row.doc_id for row in packed} & {60, 62, 63, 64}
    assert len({row.sequence_id for row in packed}) <= 3
