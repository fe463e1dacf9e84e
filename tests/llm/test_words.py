"""Test Spark-native tokenization and lowercasing against Python across Unicode ranges."""

import re

import pytest
from pyspark.sql.functions import col

from ledgercast.llm.corpus import ALPHANUMERIC, NON_SPACE, ascii_lower, extract_words
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, make_documents_df

CODE_POINTS = [
    *range(0x3100),
    0xD7FF,
    0xE000,
    0xFEFF,
    0xFFFF,
    0x10000,
    0x10400,
    0x10FFFF,
]
TEXTS = {
    1: "x".join(map(chr, CODE_POINTS)),
    2: "x".join(map(chr, range(128))),
    # One long word whose characters alternate between one and two UTF-16 code units.
    3: "a😀" * 100_000,
    4: "",
}


@pytest.mark.parametrize(
    "characters, separators",
    [
        (NON_SPACE, r"\x20\x09-\x0D"),
        (ALPHANUMERIC, r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"),
    ],
)
def test_only_ascii_characters_separate_words(spark, characters, separators):
    rows_by_id = collect_by_id(
        make_documents_df(spark, TEXTS).withColumn(
            "words", extract_words(col("text"), characters)
        )
    )
    for doc_id, text in TEXTS.items():
        assert rows_by_id[doc_id]["words"] == re.findall(f"[^{separators}]+", text)


def test_only_ascii_letters_are_lowercased(spark):
    rows_by_id = collect_by_id(
        make_documents_df(spark, TEXTS).withColumn("lowered", ascii_lower(col("text")))
    )
    for doc_id, text in TEXTS.items():
        assert rows_by_id[doc_id]["lowered"] == corpora.ascii_lower(text)
