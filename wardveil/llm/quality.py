"""Score document quality with weak supervision, using only built-in Spark functions.

Text metrics are computed once per row. Labeling rules then vote on the metrics or abstain. The
label model needs only the document count for each vote combination, so fitting it on the full
corpus takes one small aggregation. Each document is scored by its probability of being good, so a
single negative vote does not automatically reject it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.llm.corpus import (
    KEY,
    Workspace,
    key_columns,
    let,
    text_or_empty,
    drop_by_keys,
)
from wardveil.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from wardveil.llm.words import NON_SPACE_PATTERN

# Matches a typical prose word: letters with optional hyphens, apostrophes, quotes or punctuation.
_PLAIN_WORD = r"""\A[("'«“„¿¡]?\p{L}[\p{L}\p{M}'’-]*+[)"»”]?[.,;:!?]?[)"'»”]?\z"""
_SENTENCE_END = r"""[.!?…。！？][)"'»”]?\z"""

# These match most of a typical text. Stripping them first reduces the input to costlier patterns.
_PLAIN_WORDS_FAST_PATH = r"(?: \p{L}++[.,]?+(?= ))++"
_LOWERCASE_LETTERS = r"[a-z \p{Ll}\p{Lo}]++"


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes using SQL predicates on the metrics, and abstains if neither holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule(
        "letters",
        bad="n_letters < 0.75 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    LabelingRule(
        "plain_words",
        bad="n_odd_words > 0.35 * n_words",
        good="n_odd_words < 0.15 * n_words",
    ),
    LabelingRule(
        "sentences",
        bad="n_ended_lines < 0.2 * n_lines",
        good="n_ended_lines > 0.7 * n_lines",
    ),
    LabelingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabelingRule("letterless_words", bad="n_letterless_words > 0.2 * n_words"),
    LabelingRule("capitals", bad="n_capitals > 0.3 * n_letters"),
    LabelingRule("exclamations", bad="n_exclamations > 0.1 * n_words"),
    LabelingRule(
        "word_length", bad="word_chars not between 2.5 * n_words and 12 * n_words"
    ),
    LabelingRule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule(
        "vocabulary", bad="n_distinct_words < least(0.3 * n_words, 2 * sqrt(n_words))"
    ),
)


@dataclass(frozen=True)
class QualityConfig:
    """Labeling rules, minimum quality probability, and hard limits on length and repetition."""

    rules: Sequence[LabelingRule] = RULES
    min_quality: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by word trigrams that occur more than once in the text.

    Each trigram is packed into an integer with its hash in the high bits and its position in the
    low bits. Sorting makes identical trigrams adjacent, and neighbours with equal hashes are then
    compared word by word.
    """

    def count_covered_words(bits: Column, keys: Column) -> Column:
        def get_position(index: Column) -> Column:
            mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
            return keys[index].bitwiseAND(mask).cast("int")

        def matches_previous(index: Column) -> Column:
            hash_diff = F.call_function(
                "shiftright", keys[index].bitwiseXOR(keys[index - 1]), bits
            )
            current, previous = (
                F.slice(words, get_position(i) + 1, 3) for i in (index, index - 1)
            )
            return (hash_diff == 0) & (current == previous)

        repeats = F.filter(F.sequence(F.lit(1), F.size(keys) - 1), matches_previous)
        starts = F.transform(
            repeats, lambda i: F.array(get_position(i - 1), get_position(i))
        )
        starts = F.array_distinct(F.flatten(starts))
        spans = F.transform(starts, lambda start: F.sequence(start, start + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    def count_with_position_bits(bits: Column) -> Column:
        def pack_key(position: Column) -> Column:
            trigram_hash = F.xxhash64(
                words[position], words[position + 1], words[position + 2]
            )
            return F.call_function("shiftleft", trigram_hash, bits).bitwiseOR(position)

        keys = F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_key)
        )
        return let(keys, lambda sorted_keys: count_covered_words(bits, sorted_keys))

    bits = F.length(F.bin(F.size(words)))
    return F.when(F.size(words) > 3, let(bits, count_with_position_bits)).otherwise(0)


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _compute_metrics(parts: Column) -> Column:
    words = parts["words"]
    irregular_words = parts["odd_words"]
    lines = parts["lines"]

    def count_chars(pattern: str) -> Column:
        return F.regexp_count(parts["marks"], F.lit(pattern))

    def count_matching(values: Column, pattern: str) -> Column:
        return F.size(F.filter(values, lambda value: value.rlike(pattern)))

    word_chars = F.length(F.concat_ws("", words))
    line_ends = F.transform(
        lines, lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(2))
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_odd_words": F.size(irregular_words),
        "n_letterless_words": F.size(irregular_words)
        - count_matching(irregular_words, r"\p{L}"),
        "n_letters": word_chars - count_chars(r"[^\x20\x09-\x0D\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
        "n_lines": F.size(lines),
        "n_ended_lines": count_matching(line_ends, _SENTENCE_END),
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def measure(text: Column) -> Column:
    """Return a struct of the metrics available to labeling rules. ``text`` must not be null.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    ``n_odd_words`` counts tokens that do not look like typical prose words.
    """
    unmatched_words = _split_words(F.regexp_replace(text, _PLAIN_WORDS_FAST_PATH, ""))
    parts = F.struct(
        _split_words(text).alias("words"),
        F.filter(unmatched_words, lambda word: ~word.rlike(_PLAIN_WORD)).alias(
            "odd_words"
        ),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, _LOWERCASE_LETTERS, "").alias("marks"),
    )
    return let(parts, _compute_metrics)


def fit_rules(
    metrics_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from all rows, collecting at most ``3 ** len(rules)`` counts."""
    counts = metrics_df.groupBy(*(rule.vote() for rule in rules)).count().collect()
    return fit_label_model(
        {tuple(votes): count for *votes, count in counts}, len(rules)
    )


def _score_documents(docs: DataFrame, config: QualityConfig) -> DataFrame:
    metrics = F.inline(F.array(measure(text_or_empty())))
    metrics_df = Workspace(docs.sparkSession).keep(
        docs.select(*key_columns(), "doc_id", metrics)
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * n_words
    return (
        metrics_df.withColumn("votes", F.array(*(rule.vote() for rule in config.rules)))
        .withColumn(
            "quality", fit_rules(metrics_df, config.rules).posterior(F.col("votes"))
        )
        .withColumn("base_failed", (n_words < config.min_words) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= config.min_quality)
        )
    )


def score_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, metrics and quality results.

    ``votes`` holds 1, 0 or -1 for each rule, and ``quality`` is the probability of being good.
    ``base_failed`` flags a hard limit violation, and ``kept`` marks documents that pass the filter.
    Null and empty texts have all-zero metrics and fail the minimum word count. Duplicate rows are
    each counted and returned, and ids may be null. Other columns are ignored, and empty input
    produces empty output.
    """
    return _score_documents(docs, config).drop(*KEY)


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving all columns."""
    return drop_by_keys(docs, _score_documents(docs, config).filter("not kept"))
