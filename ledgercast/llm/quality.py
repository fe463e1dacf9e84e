"""Score text quality with weak supervision: heuristic rules vote and a label model combines them.

Each rule votes good, votes bad or abstains. Expectation-maximization estimates each rule's accuracy
on good and bad documents from the votes over the whole corpus, without labels
(Dawid and Skene, 1979). A document is kept if its posterior probability of being good meets a
threshold, so one unreliable rule cannot reject it alone.

Words are split on ASCII whitespace. A null text or one without words has all counts 0 and is
dropped. See :mod:`ledgercast.llm` for other edge cases. Documents are processed only with built-in
Spark functions; the model is fitted on the counts of distinct vote patterns, of which there are at
most ``3 ** n_rules``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    exp,
    expr,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    size,
    split,
)

from ledgercast.llm.corpus import (
    NON_SPACE,
    document_texts,
    documents_as_structs,
    extract_words,
)
from ledgercast.runtime import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard limits: a text with fewer words or a higher share of repeated words is always dropped.
MIN_WORDS = 50
MAX_REPEATED_PCT = 50

_MAX_ITERATIONS = 200
# Weight of the initial parameters as a pseudo-count of documents. This stabilizes the fit on a
# small corpus, prevents label switching and avoids splitting an all-clean corpus into two classes.
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class Rule:
    """SQL conditions on the columns of ``text_statistics``; if neither holds, the rule abstains."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return expr(
            f"CASE WHEN n_words = 0 THEN {ABSTAIN} WHEN {self.bad} THEN {BAD}"
            f" WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        )


RULES = (
    Rule("length", "n_words >= 100", "n_words < 20"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 2.5 * n_words AND 10 * n_words",
    ),
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters <= 0.1 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "stray_marks",
        "n_stray_marks <= 0.03 * n_words",
        "n_stray_marks > 0.15 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words >= 0.12 * n_words",
        "n_short_words < 0.06 * n_words",
    ),
    Rule(
        "line_ends", "n_ended_lines >= 0.9 * n_lines", "n_ended_lines < 0.2 * n_lines"
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    Rule(
        "repeated_words",
        "n_repeat_words <= 0.1 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on each class."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def initial(cls, n_rules: int) -> "LabelModel":
        """Return the prior: most text is good; a rule rarely flags it and misses most bad text."""
        return cls(0.8, (0.98,) * n_rules, (0.3,) * n_rules)

    def vote_weights(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log-odds of being good."""
        return [
            {
                GOOD: math.log(good_acc / (1 - bad_acc)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_acc) / bad_acc),
            }
            for good_acc, bad_acc in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds())
        for rule_idx, weights in enumerate(self.vote_weights()):
            log_odds += lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                votes[rule_idx] - BAD
            ]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model by EM from the document count of each vote pattern."""
    model = prior = LabelModel.initial(n_rules)
    sorted_counts = sorted(pattern_counts.items())
    for _ in range(_MAX_ITERATIONS):
        model, previous = _em_step(model, prior, sorted_counts), model
        if math.dist(_parameters(model), _parameters(previous)) < 1e-9:
            break
    return model


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the quality rules.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier one.
    ``n_repeat_words`` counts the words covered by trigrams that occur at least twice.
    ``n_stray_marks`` counts punctuation runs and standalone punctuation marks.
    """
    return _with_statistics(document_texts(docs), "doc_id")


def quality_scores(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``text_statistics`` plus ``votes``, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` flags a text that is too short or too repetitive regardless of the votes, and
    ``quality`` is the posterior probability that the text is good.
    """
    return _apply_quality_rules(text_statistics(docs), rules, min_probability)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents ``quality_scores`` keeps, scoring them inline to avoid a shuffle."""
    texts = documents_as_structs(docs).withColumn(
        "text", expr("coalesce(document.text, '')")
    )
    scored = _apply_quality_rules(
        _with_statistics(texts, "document"), rules, min_probability
    )
    return scored.where("kept").select("document.*")


def _apply_quality_rules(
    statistics: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    votes = array(*(rule.vote() for rule in rules))
    with_votes = materialize(statistics).withColumn("votes", votes)
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    base_failed = (
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PCT} * n_words"
    )
    scored = with_votes.withColumns(
        {"base_failed": expr(base_failed), "quality": model.probability(col("votes"))}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def _with_statistics(texts: DataFrame, passthrough_col: str) -> DataFrame:
    text = col("text")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    parsed = texts.select(
        passthrough_col,
        extract_words(text, NON_SPACE).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE)).alias("lines"),
        count_matches("[#*$%&|<>]").alias("n_symbols"),
        count_matches(r"[^\p{L}\p{M}\s]").alias("n_non_letters"),
        count_matches(r"\p{Lu}").alias("n_capitals"),
        count_matches(r"\p{Punct}(?:\p{Punct}+|(?<=\s.)(?!\S))").alias("n_stray_marks"),
        count_matches(r" \p{Ll}{1,3}(?= )").alias("n_short_words"),
    )
    with_counts = _with_repeated_windows(parsed).withColumns(
        {
            "n_words": size("words"),
            "word_chars": length(array_join("words", "")),
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "n_ended_lines": size(F.filter("lines", _has_terminal_punctuation)),
            "n_repeat_words": expr(
                "size(array_distinct(flatten(transform(repeats, i -> array(i, i + 1, i + 2)))))"
            ),
        }
    )
    count_cols = with_counts.drop(passthrough_col, "words", "lines", "repeats").columns
    return with_counts.select(
        passthrough_col, *(col(name).cast("long") for name in count_cols)
    )


def _with_repeated_windows(parsed: DataFrame) -> DataFrame:
    """Add ``repeats``, the positions of word trigrams that occur more than once.

    Trigrams are sorted as longs, with the hash in the high bits and the position in the low bits.
    Only those sharing a hash are re-sorted by their words, which rules out hash collisions.
    """
    steps = (
        """sort_array(transform(
            slice(words, 1, greatest(size(words) - 2, 0)),
            (word, i) -> shiftleft(bigint(hash(word, words[i + 1], words[i + 2])), 32) | i))""",
        """sort_array(transform(
            filter(repeats, (key, i) ->
                shiftright(key ^ get(repeats, i - 1), 32) = 0
                OR shiftright(key ^ get(repeats, i + 1), 32) = 0),
            key -> named_struct(
                'phrase', array_join(slice(words, int(key & 2147483647) + 1, 3), ' '),
                'position', int(key & 2147483647))))""",
        """filter(repeats, (found, i) ->
            found.phrase IN (get(repeats, i - 1).phrase, get(repeats, i + 1).phrase)).position""",
    )
    for step in steps:
        parsed = parsed.withColumn("repeats", expr(step))
    return parsed


def _has_terminal_punctuation(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r")), lit(1)).isin(*".!?\"'”’»。！？")


def _em_step(model: LabelModel, prior: LabelModel, pattern_counts: list) -> LabelModel:
    """Run one EM iteration: compute expected class counts, then re-estimate the parameters."""
    weights = model.vote_weights()
    prior_log_odds = model.prior_log_odds()
    good_counts, bad_counts = [], []
    for pattern, count in pattern_counts:
        log_odds = prior_log_odds + sum(
            weight[vote] for weight, vote in zip(weights, pattern)
        )
        posterior = (1 + math.tanh(log_odds / 2)) / 2
        good_counts.append(count * posterior)
        bad_counts.append(count * (1 - posterior))

    def smoothed_ratio(
        numerator: float, denominator: float, prior_mean: float
    ) -> float:
        return (numerator + _PRIOR_DOCUMENTS * prior_mean) / (
            denominator + _PRIOR_DOCUMENTS
        )

    def estimate_accuracy(
        class_counts: list[float], rule_idx: int, label: int, prior_mean: float
    ) -> float:
        vote_counts = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        for (pattern, _), count in zip(pattern_counts, class_counts):
            vote_counts[pattern[rule_idx]] += count
        return smoothed_ratio(
            vote_counts[label], vote_counts[GOOD] + vote_counts[BAD], prior_mean
        )

    good_accs = [
        estimate_accuracy(good_counts, i, GOOD, acc)
        for i, acc in enumerate(prior.accuracy_on_good)
    ]
    bad_accs = [
        estimate_accuracy(bad_counts, i, BAD, acc)
        for i, acc in enumerate(prior.accuracy_on_bad)
    ]
    # Clamp at chance level: a rule may be uninformative, but its votes are never inverted.
    bad_accs = [
        max(bad_acc, 1 - good_acc) for bad_acc, good_acc in zip(bad_accs, good_accs)
    ]
    good_share = smoothed_ratio(
        sum(good_counts), sum(good_counts) + sum(bad_counts), prior.good_share
    )
    return LabelModel(good_share, tuple(good_accs), tuple(bad_accs))


def _parameters(model: LabelModel) -> tuple[float, ...]:
    return (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
