"""End-to-end pipeline tests on a corpus with one case per stage. Insults and credentials are synthetic."""

import pytest

import corpus_pipeline
from playmart.llm.__main__ import main
from playmart.llm.corpus import SCHEMAS, stored
from tests.llm.support import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    pack_token_ids,
    generate_prose,
)

CLEAN_DOCS = {doc_id: generate_prose(doc_id, 80) for doc_id in range(100)}
TOXIC_DOCS = {
    doc_id: f"Zorkwit {generate_prose(doc_id, 60)} You blarghead zorkwit."
    for doc_id in range(100, 130)
}
EDGE_CASE_DOCS = {
    200: " | ".join(generate_prose(200, 50).split()),
    201: f"Home | Shop | Help\n{generate_prose(201, 80)}",
    202: CLEAN_DOCS[5],
    203: f"{CLEAN_DOCS[6]} One more.",
    204: f"{generate_prose(204, 40)} Use password=hunter2hunter2 there.",
    205: None,
    # Becomes a duplicate only after its navigation line is removed.
    206: f"{' | '.join(generate_prose(206, 25).split())}\n{CLEAN_DOCS[7]}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, "en", None, None)
            for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items()
        ],
        "labels": [(doc_id, None, int(doc_id in TOXIC_DOCS)) for doc_id in range(125)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_packed_sequences_reflect_every_stage(spark, corpus_dir):
    actual = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        actual[piece.doc_id] = actual.get(piece.doc_id, b"") + piece.ids
    expected_texts = CLEAN_DOCS | {
        201: generate_prose(201, 80),
        204: EDGE_CASE_DOCS[204].replace("hunter2hunter2", "[REDACTED]"),
    }
    assert actual == {
        doc_id: pack_token_ids(
            [*encode_with_reference_tokenizer("word_bpe_49k.json", text), 2]
        )
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("is_empty", [False, True])
def test_filter_stages_preserve_input_schema(spark, corpus_dir, is_empty):
    input_df = docs = documents(spark, [] if is_empty else make_edge_case_documents())
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = stored(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_df.dtypes
    first_pieces = (
        pack(spark, docs, corpus_dir).filter("start = 0").orderBy("doc_id").collect()
    )
    assert [piece.doc_id for piece in first_pieces] == (
        [] if is_empty else [None, -5, 9, 700, 700]
    )


def test_cli_runs_single_job(spark, corpus_dir, tmp_path):
    main(["secret_findings", corpus_dir, str(tmp_path / "found")])
    assert [
        row.doc_id
        for row in spark.read.parquet(str(tmp_path / "found"))
        .filter("spans <> ''")
        .collect()
    ] == [204]
