"""Score documents by their compressibility under a context-mixing model trained on the corpus.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token
(the empty string). The model encodes the bytes of each token followed by a space, so an empty or
null text has one token and one byte. With no training documents, every bit has a code length of 1.
See :mod:`ledgercast.llm` for other edge cases.

Each token is encoded as two fragments: its *opening* (the first two bytes), conditioned on the end
of the previous token, and its *body*, conditioned on the opening. Identical fragments have the same
code length, so Spark counts fragments across the corpus and the bit-level computation runs once per
distinct fragment, weighted by its count. The fragment table grows with the corpus and stays
distributed, in sorted blocks that hold exact counts for the longest context. Only the hashed
short-context counters and the most frequent fragments, both of fixed size, are broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from ledgercast.llm.batches import Batches, Ragged, map_batches, map_partitions
from ledgercast.llm.context_mixing import (
    CONTEXT_PREFIX_BYTES,
    TargetBits,
    Mixer,
    PrefixCounts,
    update_counters,
    empty_counters,
)
from ledgercast.llm.corpus import LookupTable, document_texts
from ledgercast.operators.skew import get_task_count
from ledgercast.runtime import materialize, materialize_with_metrics

_OPENING_BYTES = 2
# Only openings have a context prefix that ends in a space and is followed by more bytes.
_IS_BODY = f"length(fragment) <= {CONTEXT_PREFIX_BYTES} OR substr(fragment, {CONTEXT_PREFIX_BYTES}, 1) != X'20'"

_BLOCKS_PER_TABLE = 10
_BLOCKS_PER_RANGE = 4
_FRAGMENTS_PER_STEP = 10_000
_NUMBERS_PER_CHUNK = 1 << 16
_CHUNK_SCHEMA = "chunk long, numbers binary"
_TOTAL_COLUMNS = ("n_tokens", "n_bytes", "n_known", "log_counts", "bits")


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    table_bits: int = 21,
    broadcast_fragments: int = 300_000,
    block_fragments: int = 50_000,
) -> DataFrame:
    """Train a language model and score every document.

    ``held_out`` is a predicate on ``doc_id`` that selects documents to exclude from training.

    ``score`` is the model's log10 probability of the text, and ``bits_per_byte`` its code length.
    ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing.
    ``n_known`` is how many of the text's ``n_tokens`` occur in the training set, which has
    ``train_tokens`` tokens in total.

    The largest hash table has ``2 ** table_bits`` slots; all tables total about 30 MB by default.
    Each task holds exact counts for ``block_fragments`` training fragments at a time.
    ``broadcast_fragments`` trades memory against shuffle volume and does not affect scores.
    """
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = document_texts(docs)
    counts, metrics = materialize_with_metrics(
        _count_fragments(texts.withColumn("trains", ~held_out)),
        fragments="count(*)",
        tokens=f"coalesce(sum(IF({_IS_BODY}, occurrences, 0)), 0)",
        vocabulary=f"count_if(occurrences > 0 AND ({_IS_BODY}))",
    )
    blocks = _assign_blocks(counts, metrics["fragments"], block_fragments)
    n_tasks = get_task_count(docs.sparkSession, metrics["fragments"])
    costs = LookupTable(
        _with_code_lengths(blocks, n_tasks, table_bits), "length(fragment)"
    )
    log_total = math.log10(metrics["tokens"] + metrics["vocabulary"] + 1)
    return _document_totals(texts, costs, broadcast_fragments).select(
        "doc_id",
        held_out.alias("held_out"),
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(metrics["tokens"]).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        col("n_bytes").cast("long"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


class _Fragments:
    """Distinct fragments in a batch of texts, with each token's opening and body indices."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        # Append a trailing space so that splitting yields the empty end token.
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(trimmed, "", " ")
        )
        tokens = pc.ascii_split_whitespace(terminated)
        words = tokens.flatten().cast(pa.binary()).dictionary_encode()
        word_ids = words.indices.to_numpy()

        padded = pc.binary_join_element_wise(
            b" " * CONTEXT_PREFIX_BYTES, words.dictionary, b" ", b""
        )
        heads = pc.binary_slice(
            padded, CONTEXT_PREFIX_BYTES, CONTEXT_PREFIX_BYTES + _OPENING_BYTES
        )
        tails = pc.binary_replace_slice(padded, 0, -CONTEXT_PREFIX_BYTES, b"")
        heads = heads.dictionary_encode()
        tails = tails.dictionary_encode()
        n_heads = len(heads.dictionary)
        tail_ids = tails.indices.to_numpy().astype(np.int64)[np.roll(word_ids, 1)]
        pairs = pa.array(
            tail_ids * n_heads + heads.indices.to_numpy()[word_ids]
        ).dictionary_encode()
        tail_ids, head_ids = np.divmod(pairs.dictionary.to_numpy(), n_heads)
        openings = pc.binary_join_element_wise(
            tails.dictionary.take(tail_ids), heads.dictionary.take(head_ids), b""
        )
        bodies = pc.binary_replace_slice(padded, 0, _OPENING_BYTES, b"")

        self.distinct = pa.concat_arrays([bodies, openings])
        self.bodies = Ragged(word_ids, tokens.offsets.to_numpy())
        self.openings = pairs.indices.to_numpy() + len(bodies)
        self.token_bytes = (pc.binary_length(words.dictionary).to_numpy() + 1)[word_ids]


def _count_fragments(texts: DataFrame) -> DataFrame:
    """Return every ``fragment`` in the corpus with its ``occurrences`` in the training set."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        fragments = _Fragments(batch["text"])
        is_train = np.repeat(
            batch["trains"].to_numpy(zero_copy_only=False), fragments.bodies.lengths
        )
        train_ids = np.concatenate(
            [fragments.bodies.values[is_train], fragments.openings[is_train]]
        )
        return {
            "fragment": fragments.distinct,
            "seen": np.bincount(train_ids, None, len(fragments.distinct)),
        }

    partial_counts = map_batches(texts, count_batch, "fragment binary, seen long")
    return partial_counts.groupBy("fragment").agg(F.sum("seen").alias("occurrences"))


def _assign_blocks(
    counts: DataFrame, n_fragments: int, block_fragments: int
) -> DataFrame:
    """Sort fragments and start a new ``block`` every ``block_fragments`` training fragments.

    ``part`` is the fragment's range partition ID. Partitions are bounded in size and their
    boundaries come from sampling, whereas blocks depend only on the training documents.
    """
    n_partitions = max(
        math.ceil(n_fragments / (_BLOCKS_PER_RANGE * block_fragments)), 1
    )
    sorted_counts = counts.repartitionByRange(
        n_partitions, "fragment"
    ).sortWithinPartitions("fragment")
    sorted_counts = materialize(sorted_counts.withColumn("part", spark_partition_id()))
    partition_stats = (
        sorted_counts.groupBy("part").agg(F.expr("count_if(occurrences > 0)")).toArrow()
    )
    partition_ids, sizes = (
        column.to_numpy() for column in partition_stats.sort_by("part").columns
    )
    partition_offsets = dict(
        zip(partition_ids.tolist(), (np.cumsum(sizes) - sizes).tolist())
    )

    def add_block_ids(batches: Batches) -> Batches:
        running_count = 0
        for batch in batches:
            local_rank = running_count + np.cumsum(batch["occurrences"].to_numpy() > 0)
            running_count = local_rank[-1]
            rank = partition_offsets[batch["part"][0].as_py()] + local_rank
            yield batch.append_column("block", pa.array(rank // block_fragments))

    schema = "fragment binary, occurrences long, part int, block long"
    return map_partitions(sorted_counts, add_block_ids, schema, sized_by="fragment")


def _with_code_lengths(blocks: DataFrame, n_tasks: int, table_bits: int) -> DataFrame:
    """Build the counters, train the mixer and add each fragment's code length as ``bits``."""
    train_fragments = blocks.where("occurrences > 0").drop("part")
    counters = _build_broadcast_counters(train_fragments, n_tasks, table_bits)

    # Train one mixer online per block, then average the mixers.
    def train_mixer(block: pa.Table) -> pa.Table:
        block = block.sort_by("fragment")
        mixer = Mixer(counters.value)
        for bits, batch in _steps(block, block, table_bits):
            mixer.learn(bits, batch["occurrences"].to_numpy())
        return _split_into_chunks(mixer.learned())

    mixers = _repartition_and_group(train_fragments, n_tasks, "block").applyInArrow(
        train_mixer, _CHUNK_SCHEMA
    )
    mixer_state = _sum_chunks(mixers, np.zeros_like(Mixer(counters.value).learned()))

    def compute_code_lengths(rows: pa.Table) -> pa.Table:
        block = rows.filter(pc.field("occurrences") > 0).sort_by("fragment")
        targets = rows.filter(pc.field("part") == pc.field("lane")).select(
            ["fragment", "occurrences"]
        )
        mixer = Mixer(counters.value, mixer_state)
        costs = [
            mixer.code_lengths(bits, len(batch))
            for bits, batch in _steps(targets, block, table_bits)
        ]
        return targets.append_column("bits", pa.chunked_array(costs, pa.float64()))

    # A block can contain an unbounded number of unseen fragments. Score them per range partition,
    # replicating the block's training fragments to every partition it spans.
    bounds = LookupTable(blocks.groupBy("block").agg(F.min("part"), F.max("part")))
    target_partitions = F.expr(
        "explode(IF(occurrences > 0, sequence(first_part, last_part), array(part)))"
    )
    joined = blocks.join(bounds.side("block", "first_part", "last_part"), "block")
    groups = _repartition_and_group(
        joined.select(*blocks.columns, target_partitions.alias("lane")),
        n_tasks,
        "block",
        "lane",
    )
    return groups.applyInArrow(
        compute_code_lengths, "fragment binary, occurrences long, bits double"
    )


def _build_broadcast_counters(
    train_fragments: DataFrame, n_tasks: int, table_bits: int
) -> Broadcast:
    def build_partial_counters(blocks: pa.Table) -> pa.Table:
        counters = empty_counters(table_bits)
        for block_id in blocks["block"].unique():
            block = blocks.filter(pc.field("block") == block_id).sort_by("fragment")
            for bits, batch in _steps(block, block, table_bits):
                update_counters(counters, bits, batch["occurrences"].to_numpy())
        return _split_into_chunks(counters)

    # Each group emits full-size counter tables, so combine several blocks to reduce the output.
    batched = train_fragments.withColumn(
        "table", F.expr(f"block DIV {_BLOCKS_PER_TABLE}")
    )
    tables = _repartition_and_group(batched, n_tasks, "table").applyInArrow(
        build_partial_counters, _CHUNK_SCHEMA
    )
    counters = _sum_chunks(
        tables, np.zeros_like(empty_counters(table_bits), np.float32)
    )
    return train_fragments.sparkSession.sparkContext.broadcast(counters)


def _repartition_and_group(df: DataFrame, n_partitions: int, *keys: str) -> GroupedData:
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _steps(
    rows: pa.Table, block: pa.Table, table_bits: int
) -> Iterator[tuple[TargetBits, pa.RecordBatch]]:
    """Yield ``(target bits, batch)`` for ``rows``, predicted from the sorted training ``block``."""
    counts = PrefixCounts(
        block["fragment"].combine_chunks(), block["occurrences"].to_numpy()
    )
    for batch in rows.to_batches(_FRAGMENTS_PER_STEP):
        yield TargetBits(batch["fragment"], counts, table_bits), batch


def _split_into_chunks(values: np.ndarray) -> pa.Table:
    chunks = np.split(
        values, range(_NUMBERS_PER_CHUNK, len(values), _NUMBERS_PER_CHUNK)
    )
    return pa.Table.from_batches(
        _make_chunk_batch(chunk_id, chunk) for chunk_id, chunk in enumerate(chunks)
    )


def _make_chunk_batch(chunk_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"chunk": [chunk_id], "numbers": [values.tobytes()]})


def _sum_chunks(chunks: DataFrame, out: np.ndarray) -> np.ndarray:
    """Sum chunked arrays element-wise on the executors and collect the result into ``out``."""
    dtype = out.dtype

    def sum_partition(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            arrays = Ragged.of_bytes(batch["numbers"], np.float64)
            for chunk_id, values in zip(batch["chunk"].to_pylist(), arrays):
                sums[chunk_id] = sums.get(chunk_id, 0) + values
        yield from (
            _make_chunk_batch(chunk_id, values.astype(dtype))
            for chunk_id, values in sums.items()
        )

    summed = map_partitions(
        chunks.repartition("chunk"), sum_partition, _CHUNK_SCHEMA, sized_by="numbers"
    )
    for chunk_id, values in summed.collect():
        offset = chunk_id * _NUMBERS_PER_CHUNK
        out[offset : offset + _NUMBERS_PER_CHUNK] = np.frombuffer(values, dtype)
    return out


def _document_totals(
    texts: DataFrame, costs: LookupTable, broadcast_fragments: int
) -> DataFrame:
    """Sum fragment code lengths and counts per document.

    Frequent fragments are resolved with a map-side broadcast lookup. Only the rest are joined, so
    the join handles a small fraction of the tokens and no hot keys.
    """
    top_fragments = _broadcast_top_fragments(costs, broadcast_fragments)

    def look_up_fragments(batches: Batches) -> Batches:
        keys, occurrences, bits = (
            c.combine_chunks() for c in top_fragments.value.columns
        )
        # Append a zero sentinel for lookup misses, which the join resolves later.
        occurrences = np.append(occurrences, 0)
        bits = np.append(bits, 0)
        log_counts = np.log10(occurrences + 1)
        for batch in batches:
            fragments = _Fragments(batch["text"])
            lookup_idx = (
                pc.index_in(fragments.distinct, keys).fill_null(len(keys)).to_numpy()
            )
            body_idx = lookup_idx[fragments.bodies.values]
            opening_idx = lookup_idx[fragments.openings]
            token_metrics = (
                np.ones(len(body_idx)),
                fragments.token_bytes,
                occurrences[body_idx] > 0,
                log_counts[body_idx],
                bits[body_idx] + bits[opening_idx],
            )
            sums = [
                np.add.reduceat(v, fragments.bodies.starts, dtype=np.float64)
                for v in token_metrics
            ]
            totals = pa.StructArray.from_arrays(sums, _TOTAL_COLUMNS)
            null_fragments = pa.nulls(len(batch), pa.binary())
            yield pa.record_batch([batch["doc_id"], null_fragments, totals], columns)
            for fragment_ids in (fragments.bodies.values, fragments.openings):
                misses = Ragged(fragment_ids, fragments.bodies.offsets).where(
                    lookup_idx[fragment_ids] == len(keys)
                )
                doc_ids = batch["doc_id"].take(misses.owners)
                unmatched = fragments.distinct.take(misses.values)
                yield pa.record_batch(
                    [doc_ids, unmatched, pa.nulls(len(unmatched), totals.type)], columns
                )

    columns = ["doc_id", "fragment", "totals"]
    fields = ", ".join(f"{name}: double" for name in _TOTAL_COLUMNS)
    partials = map_partitions(
        texts,
        look_up_fragments,
        f"doc_id long, fragment binary, totals struct<{fields}>",
    )
    # Totals rows match no fragment; use doc_id as their join key to avoid null-key skew.
    keyed = partials.withColumn(
        "fragment", F.expr("coalesce(fragment, binary(string(doc_id)))")
    )
    token_count_expr = f"IF({_IS_BODY}, occurrences, 0)"
    fallback_exprs = (
        "0",
        "0",
        f"sign({token_count_expr})",
        f"log10({token_count_expr} + 1)",
        "bits",
    )
    agg_exprs = (
        f"sum(coalesce(totals.{name}, {expr})) AS {name}"
        for name, expr in zip(_TOTAL_COLUMNS, fallback_exprs)
    )
    return (
        keyed.join(costs.side(), "fragment", "left")
        .groupBy("doc_id")
        .agg(*map(F.expr, agg_exprs))
    )


def _broadcast_top_fragments(costs: LookupTable, limit: int) -> Broadcast:
    """Broadcast up to ``limit`` most frequent fragments, using a histogram to avoid a sort."""
    frequency_bin = F.expr("int(8 * log2(occurrences + 1))")
    histogram = sorted(
        costs.rows.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([count for _, count in histogram])
    cutoff = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, cumulative_counts)
            if total > limit
        ),
        -1,
    )
    top_fragments = costs.rows.where(frequency_bin > cutoff).toArrow().combine_chunks()
    return costs.rows.sparkSession.sparkContext.broadcast(top_fragments)
