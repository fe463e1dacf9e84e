"""Tests for the end-to-end pipeline and for each query on empty input."""

import pytest

import corpus_pipeline
from ledgercast.llm import queries
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, random_phrase, random_prose
from tests.llm.test_packing import (
    piece_bytes,
    verify_and_get_sequence_lengths,
    token_ids,
)

BANNER = "Subscribe to the newsletter of the site."
# Synthetic benchmark question.
QUESTION = random_phrase(12, "question")


def write_tables(spark, data_dir, texts: dict) -> str:
    tables = {
        "documents": corpora.make_dirty_documents_df(spark, texts),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = EDGE_CASE_TEXTS | {
        1: f"{BANNER}\n{'### '.join(random_words(200, 1))}",
        2: f"{BANNER}\n{random_prose(200, 2)}",
        3: f"{BANNER}\n{random_prose(200, 3)}",
        4: random_prose(200, 3).replace("\n", " ") + " More.",
        5: f"{random_prose(200, 5)} {QUESTION}.",
        **{doc_id: random_prose(80, doc_id) for doc_id in range(10, 40)},
    }
    unchanged_ids = (2, *range(10, 40), -(2**63), 9007, 9008)
    expected_texts = {doc_id: texts[doc_id] for doc_id in unchanged_ids} | {
        3: random_prose(200, 3),
        9009: "",
    }
    pieces = (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts))
        .toArrow()
        .to_pylist()
    )
    expected = token_ids(expected_texts)
    assert max(verify_and_get_sequence_lengths(pieces, expected).values()) == 4096
    assert all(piece["token_ids"] == piece_bytes(piece, expected) for piece in pieces)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.near_duplicate_classes,
        queries.line_dedup_digests,
        queries.language_model_scores,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.repeated_passage_spans,
        queries.packed_piece_digests,
        queries.contamination_digests,
        queries.license_matches,
    ],
)
def test_empty_input_returns_no_rows(spark, no_documents, query):
    result_df = query(spark, no_documents)
    assert result_df.collect() == [] and result_df.dtypes[0] == ("doc_id", "bigint")
