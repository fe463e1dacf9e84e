"""Detect and remove benchmark text in a training corpus using a broadcast set of n-gram hashes.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
``window`` consecutive words of a benchmark item form an n-gram, and a shorter item forms a single
n-gram of its own length. A document word is contaminated if it falls within a matching n-gram.

Null and empty texts have no words in either input. Duplicate benchmark rows count once, and an item
with a null ``item_id`` still matches but is not listed. Document edge cases follow the rules in
:mod:`ledgercast.llm`. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    size,
    sort_array,
    xxhash64,
)

from ledgercast.llm.corpus import (
    ALPHANUMERIC,
    LookupTable,
    ascii_lower,
    document_texts,
    exclude_documents,
    extract_words,
)
from ledgercast.llm.spans import (
    EMPTY_SPANS_SQL,
    total_span_length,
    merge_spans,
    remove_word_spans,
)

WINDOW_WORDS = 10
# Broadcast the n-gram hashes and prefix hashes up to this many n-grams (a few hundred megabytes
# each in memory). For larger benchmarks, all windows are shuffled instead.
MAX_BROADCAST_NGRAMS = 10_000_000

_PREFIX_WORDS = 3


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``item_ids`` (sorted as strings) and word ``spans`` per matching document.

    Windows are hashed and looked up during the scan. Only hash matches are then verified word by
    word, so a hash collision cannot cause a false positive.
    """
    return _find_hits(document_texts(docs), benchmark, window)


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Report ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` per document."""
    texts = document_texts(docs)
    n_words = size(extract_words(col("text"), ALPHANUMERIC)).cast("long")
    spans = expr(f"coalesce(spans, {EMPTY_SPANS_SQL})")
    return (
        texts.select("doc_id", n_words.alias("n_words"))
        .join(_find_hits(texts, benchmark, window), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            total_span_length(spans).alias("n_hit"),
            expr("coalesce(item_ids, array()) AS item_ids"),
            spans.alias("spans"),
            expr("item_ids IS NOT NULL AS contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram."""
    return exclude_documents(docs, find_benchmark_hits(docs, benchmark, window))


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated word spans from the text, keeping all documents."""
    hits = find_benchmark_hits(docs, benchmark, window)
    return remove_word_spans(docs, hits, ALPHANUMERIC)


def _find_hits(texts: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    ngrams = _benchmark_ngrams(benchmark, window)
    hashes = ngrams.rows.select(xxhash64("ngram").alias("known_hash"))
    hashes = hashes.hint("broadcast" if _can_broadcast(ngrams) else "shuffle_hash")
    verified = (
        _candidate_windows(texts, ngrams)
        .join(hashes, xxhash64("ngram") == col("known_hash"), "left_semi")
        .select("doc_id", "start", "end", array_join("ngram", " ").alias("phrase"))
        .join(
            ngrams.side().selectExpr("array_join(ngram, ' ') AS phrase", "item_ids"),
            "phrase",
        )
    )
    item_ids = expr(
        "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
    )
    return merge_spans(verified, item_ids, spans="true")


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> LookupTable:
    """Map each distinct ``ngram`` (an array of words) to the ids of the items that contain it."""
    items = benchmark.select(col("item_id").cast("string"), _words().alias("words"))
    starts_sql = (
        f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS start"
    )
    ngrams = (
        items.where("size(words) > 0")
        .selectExpr("*", starts_sql)
        .groupBy(F.slice("words", col("start"), window).alias("ngram"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    payload_size_sql = "octet_length(concat_ws(' ', ngram, item_ids))"
    return LookupTable(ngrams, payload_size_sql, lengths="collect_set(size(ngram))")


def _candidate_windows(texts: DataFrame, ngrams: LookupTable) -> DataFrame:
    """Generate the word windows in each text that could match a benchmark n-gram.

    When the n-grams can be broadcast, the first few words at each position are used to look up the
    lengths of the n-grams with that prefix. This prunes most positions and keeps short items from
    multiplying the work by the number of distinct lengths.
    """
    lengths = sorted(ngrams.facts["lengths"]) or [WINDOW_WORDS]
    starts_sql = f"IF(size(words) >= {lengths[0]}, sequence(0, size(words) - {lengths[0]}), NULL)"
    words = texts.select("doc_id", _words().alias("words"))
    positions = words.withColumn("start", expr(f"explode({starts_sql})"))

    def hash_prefix(array_col: str, start: Column) -> Column:
        offsets = range(min(lengths[0], _PREFIX_WORDS))
        return xxhash64(*(col(array_col)[start + i] for i in offsets)).alias("opening")

    if _can_broadcast(ngrams):
        prefixes = ngrams.rows.select(
            hash_prefix("ngram", lit(0)), size("ngram").alias("length")
        )
        positions = positions.select("*", hash_prefix("words", col("start")))
        candidates = positions.join(broadcast(prefixes.distinct()), "opening")
    else:
        candidates = positions.withColumn("length", explode(lit(lengths)))
    return candidates.where("start + length <= size(words)").selectExpr(
        "doc_id",
        "start",
        "start + length AS end",
        "slice(words, start + 1, length) AS ngram",
    )


def _can_broadcast(ngrams: LookupTable) -> bool:
    return ngrams.count <= MAX_BROADCAST_NGRAMS


def _words() -> Column:
    return extract_words(ascii_lower(col("text")), ALPHANUMERIC)
