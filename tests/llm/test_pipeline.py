"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

import numpy as np
import pytest

import corpus_pipeline as pipeline
from tests.llm.test_operators import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits int, picked_id int, spans string"
STAGES = dict(pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with a benchmark of one item, and documents: repeated rows, shared and missing ids, nulls."""
    rng = np.random.default_rng(11)
    item, *own = (sentence(rng, 60) for _ in range(9))
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # The address is made up for this test.
    texts = [(1, own[0]), (1, own[0]), (1, own[1]), (2, own[0]), (3, own[2]), (None, own[3]), (None, own[4]), (4, None),
             (5, ""), (6, "12 34"), (7, f"{own[5]} {item}"), (7, own[6]), (8, f"{own[7]} a.b@mail.example.com")]
    rows = [(i, t, None if i == 3 else "aa", None, None, 1, 2, "x") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder, item, own


def kept(frame):
    assert frame.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted((r["doc_id"] or 0, r["text"] or "") for r in frame.collect())


def test_each_stage_judges_rows_by_their_own_text(spark, corpus):
    folder, item, own = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = kept(docs)
    no_letters = [(4, ""), (5, ""), (6, "12 34")]
    assert kept(STAGES["language_id"](spark, docs, folder)) == [x for x in everything if x not in no_letters]
    unlabelled = docs.where("lang is null")
    assert kept(STAGES["language_id"](spark, unlabelled, folder)) == kept(unlabelled)
    distinct = kept(STAGES["near_duplicates"](spark, docs, folder))
    assert distinct == sorted({*everything} - {(2, own[0]), (5, "")})
    clean = kept(STAGES["decontamination"](spark, docs, folder))
    assert clean == [x for x in everything if item not in x[1]] and (7, own[6]) in clean
    redacted = kept(STAGES["personal_data"](spark, docs, folder))
    assert redacted == sorted((i, t.replace("a.b@mail.example.com", "<email>")) for i, t in everything)
    assert STAGES["packing"](spark, docs, folder).count() == len(everything)


def test_the_whole_run_and_empty_tables(spark, corpus):
    folder, _, own = corpus
    packed = pipeline.run(spark, folder).collect()
    assert sorted(r["doc_id"] or 0 for r in packed) == [0, 0, 1, 1, 3, 7, 8]
    assert all(len(r["ids"]) == r["length"] > 1 for r in packed)
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, nothing, folder).count() == 0 for stage in STAGES.values())


def test_texts_in_a_language_without_labels_go(spark, corpus):
    folder, _, own = corpus
    labelled = [(i, t, "aa") for i, t in enumerate(own)]
    foreign = [(20, "Η γρήγορη αλεπού πηδάει πάνω από το τεμπέλικο σκυλί", None), (21, "Съешь ещё этих мягких французских булок", None)]
    docs = spark.createDataFrame(labelled + foreign, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in STAGES["language_id"](spark, docs, folder).collect()) == list(range(len(own)))
