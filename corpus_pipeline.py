"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return documents with their original columns; the last returns the segments of the
packed sequences, with their token ids. See :mod:`ledgercast.llm` for how null, empty and long
texts, duplicate rows, empty tables and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.llm.decontamination import drop_contaminated
from ledgercast.llm.near_duplicates import drop_near_duplicates
from ledgercast.llm.packing import pack_documents
from ledgercast.llm.quality import drop_low_quality
from ledgercast.llm.queries import standard_packing
from ledgercast.llm.repeated_lines import drop_repeated_lines
from ledgercast.runtime import new_temp_path
from ledgercast.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with empty or null text."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document; documents left empty are retained."""
    return drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster; texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table; empty and null texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack lexically similar documents into sequences; an empty text becomes one EOS token."""
    return pack_documents(docs, standard_packing())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to shared storage."""
    staging_dir = new_temp_path(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{staging_dir}/{name}")
        df = spark.read.parquet(f"{staging_dir}/{name}")
    return df
