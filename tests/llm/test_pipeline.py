"""End-to-end tests for the corpus pipeline stages. The insult and the PII are synthetic."""

import random

import pytest

import corpus_pipeline
from quayhouse.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, words
from tests.support import tuples

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"
CONFLICTING_COLUMNS = ["score", "kept", "spans", "size", "copies", "row", "text_hash"]
TOXIC = range(0, 300, 5)
COPIES = range(1000, 1010)
PRIVATE = 2000
ODD = 3000


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    vocabulary = words(rng, 300)
    texts = {doc_id: " ".join(rng.choices(vocabulary, k=80)) for doc_id in range(300)}
    texts |= {doc_id: f"{texts[doc_id]} grubnik" for doc_id in TOXIC}
    texts |= {doc_id: f"{texts[1]} {vocabulary[doc_id % 5]}" for doc_id in COPIES}
    return texts | {
        PRIVATE: "write to ann@example.com",
        **dict(enumerate(EDGE_CASE_TEXTS, ODD)),
    }


@pytest.fixture(scope="module")
def outputs(spark, texts, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    sources = ["a", "b", None]
    extra_columns = [f"'own' AS {name}" for name in CONFLICTING_COLUMNS]
    rows = [
        (i, text, None, sources[i % 3], len(text or "")) for i, text in texts.items()
    ]
    docs = make_df(spark, rows + rows[1:3], DOCS_SCHEMA).selectExpr("*", *extra_columns)
    labels = make_df(spark, [(i, int(i in TOXIC)) for i in range(200)], LABELS_SCHEMA)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, str(data_dir)), name)
    return outputs


def test_columns_pass_through_all_but_the_last_stage(outputs):
    for docs in list(outputs.values())[:-1]:
        assert docs.dtypes == outputs["input"].dtypes
        assert set(tuples(docs, *CONFLICTING_COLUMNS)) == {
            ("own",) * len(CONFLICTING_COLUMNS)
        }


def test_drops_only_toxic_and_near_duplicate_documents(outputs, texts):
    clean_ids = texts.keys() - TOXIC
    assert {i for (i,) in tuples(outputs["toxicity"], "doc_id")} == clean_ids
    assert [i for (i,) in tuples(outputs["near_dedup"], "doc_id")] == sorted(
        clean_ids - {*COPIES}
    )


def test_redaction_changes_only_pii(outputs):
    changed_df = outputs["pii"].exceptAll(outputs["near_dedup"])
    assert tuples(changed_df, "doc_id", "text", "n_chars") == [
        (PRIVATE, "write to [EMAIL]", 16)
    ]
    assert outputs["pii"].count() == outputs["near_dedup"].count()


def test_mixing_upsamples_documents_and_every_row_is_tokenized(outputs, expected_ids):
    mixed_rows = tuples(outputs["mixing"], "doc_id", "text")
    assert len(set(mixed_rows)) < len(mixed_rows)
    assert set(mixed_rows) <= set(tuples(outputs["pii"], "doc_id", "text"))
    expected = [(doc_id, expected_ids(text)) for doc_id, text in mixed_rows]
    assert tuples(outputs["bpe"], "doc_id", "token_ids") == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, [], DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
