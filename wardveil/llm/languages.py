"""Identify the languages of potentially multilingual documents.

Each language is modelled as a distribution over the byte n-grams of words, and each document as a
mixture of languages with proportions estimated by expectation-maximisation (EM). Adding a language
never worsens the fit, so the language set is selected by penalised likelihood. See Lui, Lau and
Baldwin, "Automatic detection and language identification of multilingual documents" (TACL 2014).

Training aggregates the n-gram counts of all labelled texts into a fixed-size table using feature
hashing. Inference needs only that table and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    chunk_slices,
    from_binary_array,
    segment_ids,
    ranges,
    split_text_batches,
    to_list_array,
    to_struct_array,
    window_hashes,
)
from wardveil.llm.corpus import KeyedCorpus
from wardveil.llm.words import LETTERS, Words

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)

# Upper bounds on buckets per language and on total cells, capping the table at 32 MiB.
_MAX_BUCKETS = 1 << 17
_MAX_CELLS = 1 << 23

# Smoothing weights for interpolating each language with the pooled and uniform distributions.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001

# Lower bound on a word's likelihood relative to its most likely language. Prevents a few names or
# codes from adding a spurious language.
_WORD_FLOOR = 1e-4

_ITERATIONS = 8

_MIXTURE_SCHEMA = "score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the per-language log-probability of each n-gram bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _ngrams(words: pa.Array, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and word indices for each n-gram order of the lowercased, padded words."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    data, offsets = from_binary_array(padded, np.uint8)
    word_ids = segment_ids(offsets)
    codes = data.astype(np.uint64)
    for order in _NGRAM_ORDERS:
        hashes = window_hashes(codes, order)
        within_word = word_ids[: len(hashes)] == word_ids[order - 1 :]
        buckets = (hashes[within_word] >> 32) * np.uint64(n_buckets) >> 32
        yield buckets.view(np.int64), word_ids[: len(hashes)][within_word]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), n_buckets))
    for batch in split_text_batches(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, word_counts = (
                Words(texts, LETTERS).strings().value_counts().flatten()
            )
            lang_counts = counts[languages.index(language.as_py())]
            for buckets, word_ids in _ngrams(words, n_buckets):
                lang_counts += np.bincount(
                    buckets, word_counts.to_numpy()[word_ids], n_buckets
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells, "times": counts.ravel()[cells].astype(np.int64)}
    )


def train_language_model(docs: DataFrame, label_col: str = "lang") -> LanguageModel:
    """Train a language identification model on the full text of every labelled row.

    Labels whose texts contain no words are excluded. If there are no labelled words, the model is
    empty and classifies every text as undetermined.
    """
    labelled = docs.select(
        F.col(label_col).cast("string").alias("lang"), "text"
    ).dropna(subset="lang")
    languages = tuple(
        sorted(row.lang for row in labelled.select("lang").distinct().collect())
    )
    n_buckets = max(min(_MAX_BUCKETS, _MAX_CELLS // max(len(languages), 1)), 1)
    count_fn = partial(_count_ngrams, languages=languages, n_buckets=n_buckets)
    totals = (
        labelled.mapInArrow(count_fn, "cell bigint, times bigint")
        .groupBy("cell")
        .sum("times")
    )
    cells, cell_counts = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.zeros((len(languages), n_buckets), np.float32)
    counts.ravel()[cells] = cell_counts

    observed = counts.any(axis=1)
    probs = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    background = (
        _POOLED_SHARE * probs.sum(axis=0) / max(len(probs), 1)
        + _UNIFORM_SHARE / n_buckets
    )
    smoothed = (1 - _POOLED_SHARE - _UNIFORM_SHARE) * probs + background
    return LanguageModel(tuple(np.array(languages, object)[observed]), np.log(smoothed))


@dataclass(frozen=True)
class _Evidence:
    """Per-language likelihoods and counts of the distinct words in each document of a batch."""

    likelihoods: np.ndarray
    times: np.ndarray
    bounds: np.ndarray

    def of(self, doc_indices: np.ndarray) -> "_Evidence":
        sizes = np.diff(self.bounds)[doc_indices]
        indices = ranges(self.bounds[doc_indices], sizes)
        return _Evidence(
            self.likelihoods[:, indices], self.times[indices], lengths_to_offsets(sizes)
        )

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(proportions, np.diff(self.bounds), axis=1)

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        per_word = self.times * np.log(self._joint(proportions).sum(axis=0))
        return np.add.reduceat(per_word, self.bounds[:-1], dtype=float)

    def fit(self, allowed: np.ndarray) -> np.ndarray:
        """Estimate each document's mixture proportions over its allowed languages using EM."""
        proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
        for _ in range(_ITERATIONS):
            joint = self._joint(proportions)
            joint *= self.times / joint.sum(axis=0)
            expected = np.add.reduceat(
                joint, self.bounds[:-1], axis=1
            ) + allowed * np.float32(1e-6)
            proportions = expected / expected.sum(axis=0)
        return proportions


def _compute_evidence(words: Words, log_probs: np.ndarray) -> _Evidence:
    """Compute word likelihoods and counts for each text that contains at least one word."""
    encoded = words.strings().dictionary_encode()
    vocab_size = len(encoded.dictionary)
    scores = np.zeros((len(log_probs), vocab_size))
    for buckets, word_ids in _ngrams(encoded.dictionary, log_probs.shape[1]):
        scores += [np.bincount(word_ids, row[buckets], vocab_size) for row in log_probs]
    # Each n-gram order covers every byte, so average over the orders instead of summing.
    relative = np.exp((scores - scores.max(axis=0)) / len(_NGRAM_ORDERS))
    likelihoods = np.maximum(relative, _WORD_FLOOR).astype(np.float32)
    doc_word_keys = segment_ids(words.bounds) << 32 | encoded.indices.to_numpy()
    doc_word_keys, counts = np.unique(doc_word_keys, return_counts=True)
    sizes = np.bincount(doc_word_keys >> 32)
    return _Evidence(
        likelihoods.take(doc_word_keys & 0xFFFFFFFF, axis=1),
        counts.astype(np.float32),
        lengths_to_offsets(sizes[sizes > 0]),
    )


def _select_languages(
    evidence: _Evidence, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture proportions over all languages and over its selected subset.

    Languages are added in descending order of unrestricted proportion. The search stops when even
    the unrestricted log-likelihood, penalised for one more language, cannot beat the best score.
    """
    n_languages = len(evidence.likelihoods)
    n_docs = len(penalties)
    unrestricted = evidence.fit(np.ones((n_languages, n_docs), bool))
    upper_bound = evidence.log_likelihood(unrestricted)
    ranks = np.argsort(np.argsort(-unrestricted, axis=0, kind="stable"), axis=0)
    selected = (ranks == 0).astype(np.float32)
    best_scores = evidence.log_likelihood(selected)
    for n_extra in range(1, n_languages):
        candidates = np.flatnonzero(upper_bound - n_extra * penalties > best_scores)
        if not len(candidates):
            break
        subset = evidence.of(candidates)
        proportions = subset.fit(ranks[:, candidates] <= n_extra)
        penalised = subset.log_likelihood(proportions) - n_extra * penalties[candidates]
        improved = penalised > best_scores[candidates]
        selected[:, candidates[improved]] = proportions[:, improved]
        best_scores[candidates[improved]] = penalised[improved]
    return unrestricted, selected


def _infer_mixtures(
    texts: pa.Array, model: LanguageModel, penalty: float, word_penalty: float
) -> pa.Array:
    words = Words(texts, LETTERS)
    shares = np.zeros((len(texts), len(model.languages)))
    scores = np.zeros(len(texts))
    nonempty = np.flatnonzero(words.counts)
    if len(nonempty) and model.languages:
        penalties = (
            penalty * np.log1p(words.counts[nonempty])
            + word_penalty * words.counts[nonempty]
        )
        unrestricted, selected = _select_languages(
            _compute_evidence(words, model.log_probabilities), penalties
        )
        shares[nonempty] = selected.T
        scores[nonempty] = unrestricted[
            selected.argmax(axis=0), np.arange(len(nonempty))
        ]
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    names = pa.array(model.languages, pa.string()).take(order[shares > 0])
    detected = to_struct_array(lang=names, share=shares[shares > 0])
    return to_struct_array(
        score=scores,
        languages=to_list_array(detected, lengths_to_offsets((shares > 0).sum(axis=1))),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 3.0,
    word_penalty: float = 0.05,
) -> DataFrame:
    """Identify each document's languages using only its full text.

    For a text of ``n`` words, each additional language must increase the log-likelihood by
    ``penalty * log(1 + n) + word_penalty * n``.

    Returns all input rows and columns, adding or replacing three columns: ``languages`` (each
    selected ``lang`` and its ``share``, sorted by descending share, then name), ``lang_pred`` (the
    top language) and ``score`` (its share in the unrestricted fit, which is lower for ambiguous
    texts). Null texts and texts without letters get an empty array, ``und`` and 0, respectively.
    Rows are processed independently.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    chunk_bytes = min(CHUNK_BYTES, 8 * CHUNK_BYTES // max(len(languages), 1) + 1)

    @F.arrow_udf(_MIXTURE_SCHEMA)
    def infer_mixtures_udf(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(languages, broadcast_log_probs.value)
        chunks = (
            texts[chunk_slice] for chunk_slice in chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays(
            [
                _infer_mixtures(chunk, local_model, penalty, word_penalty)
                for chunk in chunks
            ]
        )

    corpus = KeyedCorpus(docs)
    text_with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return corpus.restore(
        corpus.rows.withColumn("mixture", infer_mixtures_udf(text_with_letters)),
        {
            "languages": F.col("mixture.languages"),
            "lang_pred": F.coalesce(
                F.get("mixture.languages", 0)["lang"], F.lit(UNDETERMINED)
            ),
            "score": F.col("mixture.score"),
        },
    )
