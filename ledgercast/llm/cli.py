"""Corpus CLI with one subcommand per operator. Reads Parquet and writes a new Parquet directory."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgercast.llm.chat import format_conversations, turn_segments
from ledgercast.llm.decontamination import (
    contamination,
    cut_contaminated_spans,
    drop_contaminated,
)
from ledgercast.llm.language_model import score_documents
from ledgercast.llm.license_templates import TEMPLATES, read_templates
from ledgercast.llm.licenses import scan_licenses
from ledgercast.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from ledgercast.llm.packing import PackingConfig, pack_documents
from ledgercast.llm.quality import drop_low_quality, quality_scores
from ledgercast.llm.repeated_lines import drop_repeated_lines, keep_bitmaps
from ledgercast.llm.repeated_passages import cut_repeated_passages, repeated_passages
from ledgercast.llm.toxicity import score_toxicity, train_toxicity
from ledgercast.runtime import resolve_hadoop_path, open_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one operator, failing fast if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = spark or open_session()
    fs, output_path = resolve_hadoop_path(spark, args.output)
    if fs.exists(output_path):
        raise SystemExit(f"{args.output} exists already; name a new folder")
    args.job(spark.read.parquet(args.input), args).write.parquet(args.output)


def _quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return (quality_scores if args.report else drop_low_quality)(docs)


def _lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that contains it."""
    return (keep_bitmaps if args.report else drop_repeated_lines)(docs)


def _duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return (duplicate_classes if args.report else drop_near_duplicates)(docs)


def _passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate passages, keeping each only in the first document that contains it."""
    return (repeated_passages if args.report else cut_repeated_passages)(docs)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that overlap a benchmark, or remove only the matching spans."""
    remove = cut_contaminated_spans if args.spans else drop_contaminated
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return (contamination if args.report else remove)(docs, benchmark)


def _toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and score all documents."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return score_toxicity(docs, train_toxicity(docs, labels))


def _score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a language model on the documents, and score each of them."""
    return score_documents(docs)


def _licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """Detect the licenses in each document."""
    custom_templates = read_templates(args.templates) if args.templates else ()
    return scan_licenses(docs, (*TEMPLATES, *custom_templates))


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack related documents into training sequences."""
    return pack_documents(docs, PackingConfig(args.tokenizer, args.end_id, args.window))


def _chat(turns: DataFrame, args: Namespace) -> DataFrame:
    """Format conversations as segments with loss flags."""
    return (turn_segments if args.per_turn else format_conversations)(turns)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m ledgercast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, has_report: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("input", help="a Parquet file or folder")
        command.add_argument("output", help="a folder that does not exist yet")
        if has_report:
            command.add_argument(
                "--report", action="store_true", help="write findings, not texts"
            )
        return command

    add_command("quality", _quality, has_report=True)
    add_command("lines", _lines, has_report=True)
    add_command("duplicates", _duplicates, has_report=True)
    add_command("passages", _passages, has_report=True)
    decontaminate = add_command("decontaminate", _decontaminate, has_report=True)
    decontaminate.add_argument(
        "--benchmark", required=True, help="Parquet with item_id and text"
    )
    decontaminate.add_argument(
        "--spans", action="store_true", help="cut words, keep documents"
    )
    toxicity = add_command("toxicity", _toxicity)
    toxicity.add_argument(
        "--labels", required=True, help="Parquet with doc_id and toxic"
    )
    add_command("score", _score)
    licenses = add_command("licenses", _licenses)
    licenses.add_argument("--templates", help="a local folder of further licence texts")
    pack = add_command("pack", _pack)
    pack.add_argument("--tokenizer", required=True, help="a local tokenizer JSON file")
    pack.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    pack.add_argument(
        "--window", type=int, default=PackingConfig.window, help="tokens per sequence"
    )
    chat = add_command("chat", _chat)
    chat.add_argument(
        "--per-turn", action="store_true", help="one row per turn, for any length"
    )
    return parser
