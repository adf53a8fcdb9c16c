"""The stages of the corpus pipeline on small made-up documents: nulls, empty texts, repeated rows, no rows, clashing names."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, n_lines string, n_dropped string, group_id string"
STAGES = dict(corpus_pipeline.STAGES)
ITEM = "what is the tallest of the seven made up mountains that no map of this test has ever shown to anyone"


def sentence(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi rho".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels for half of the documents and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    rows = [(i, "\n".join("$$$ !! 0 0 0" if i % 4 == 0 else sentence(rng, 12) for _ in range(5))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, rows[5][1]), (203, rows[5][1] + " end"), (204, sentence(rng, 20) + " " + ITEM + " " + sentence(rng, 20)), rows[7], rows[7]]
    return [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else "s", None if t is None else len(t), "own", "own", "own", "own") for i, t in rows]


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES])
def test_stage_takes_no_documents(spark, tables, name):
    none = spark.createDataFrame([], SCHEMA)
    assert STAGES[name](spark, none, tables).collect() == []


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES][:-1])
def test_stage_keeps_columns_and_odd_rows(spark, tables, documents, name):
    docs = spark.createDataFrame(documents, SCHEMA).repartition(3)
    out = STAGES[name](spark, docs, tables)
    assert out.columns == docs.columns
    kept = out.collect()
    ids = {r["doc_id"] for r in kept}
    assert {(r["score"], r["n_lines"], r["n_dropped"], r["group_id"]) for r in kept} == {("own",) * 4}
    if name == "quality":
        assert len([i for i in ids if i < 120 and i % 4]) >= 85 and len([i for i in ids if i < 120 and i % 4 == 0]) <= 3
    if name == "line_dedup":
        assert 202 not in ids and {5, 200, 201, 204} <= ids
    if name == "near_dedup":
        assert 5 in ids and not {202, 203} & ids and {1, 2, 3, 204} <= ids
    if name == "decontamination":
        assert 204 not in ids and {1, 2, 3, 5, 200, 201, 202, 203} <= ids


def test_packing_holds_every_document(spark, tables, documents):
    docs = spark.createDataFrame(documents, SCHEMA)
    packed = STAGES["packing"](spark, docs, tables)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in documents}
