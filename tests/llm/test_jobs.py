"""The ready-to-run jobs and the corpus pipeline, over small stored tables."""

import zlib

import pytest

import corpus_pipeline
from adlens.llm import queries
from tests.llm.rows import odd_documents, prose
from tests.llm.test_scores_and_search import LABELS, labelled


def stored(folder, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(("job", "folds", "held"), [(queries.toxicity_scores, 5, 0), (queries.quality_scores, 3, 1)])
def test_scores_tell_held_out_documents_apart(spark, scratch_dir, job, folds, held):
    docs, labels = labelled(spark)
    rows = job(spark, stored(scratch_dir, documents=docs, labels=labels)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(900))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1


def test_held_out_labels_are_not_learnt(spark, scratch_dir):
    docs, labels = labelled(spark)
    held = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    turned = labels.where(~labels.doc_id.isin(held)).unionByName(spark.createDataFrame([(i, 1, 1) for i in held], LABELS))
    found = [
        {r.doc_id: r.score for r in queries.toxicity_scores(spark, stored(f"{scratch_dir}/{name}", documents=docs, labels=own)).collect()}
        for name, own in (("as-given", labels), ("turned", turned))
    ]
    assert found[0] == pytest.approx(found[1])


def test_each_stage_works_on_what_the_last_one_left(spark, scratch_dir):
    docs, labels = labelled(spark)
    copied = prose(5000, 200)
    passage = prose(6000, 70)
    more = [copied, copied, copied + " end", prose(5001, 90) + " " + passage, passage + " " + prose(5002, 90)]
    docs = docs.unionByName(spark.createDataFrame([(1000 + i, t, "en", "a", len(t)) for i, t in enumerate(more)], docs.schema))
    folder = stored(scratch_dir, documents=docs, labels=labels)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        left[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == before.columns
    ids = {name: {r.doc_id for r in rows} for name, rows in left.items()}
    toxic = {i for i in range(0, 900, 5)}
    assert len(ids["toxicity"] & toxic) <= 9 and len(ids["toxicity"] - toxic) >= 0.98 * 725
    assert len(ids["near copies"] & {1000, 1001, 1002}) == 1
    assert sum(passage in (r.text or "") for r in left["repeated passages"]) == 1
    assert ids["tokens"] <= ids["source mix"] <= ids["repeated passages"] <= ids["near copies"] <= ids["toxicity"]
    assert len(left["tokens"]) == len(left["source mix"]) and all(r.n_tokens == len(r.token_ids) for r in left["tokens"])


def test_pipeline_of_odd_rows(spark, scratch_dir):
    docs = odd_documents(spark)
    folder = stored(scratch_dir, documents=docs, labels=spark.createDataFrame([(0, 1, 0), (1, None, None), (None, 1, 1)], LABELS))
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and {r.doc_id for r in found} <= {r.doc_id for r in docs.collect()}
