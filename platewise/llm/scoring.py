"""Score documents with an n-gram language model trained on the corpus itself.

The model uses interpolated absolute discounting: Ney, Essen and Kneser, "On structuring probabilistic
dependences in stochastic language modelling" (1994). For a context ``h`` with count ``c(h)``,
``T(h)`` distinct successor tokens, and backoff context ``g`` (``h`` without its first token)::

    P(w | h) = (max(c(h w) - D, 0) + D * T(h) * P(w | g)) / c(h)

Unigrams back off to a uniform distribution over the vocabulary plus one unknown token. N-grams are not
pruned, so the model grows with the corpus and always stays distributed. Each document bundle
fetches the counts for its own n-grams and builds only the part of the automaton it can reach.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import to_numpy, row_sums
from platewise.llm.automaton import ROOT, Arcs, BackoffAutomaton
from platewise.llm.bundles import Bundle, Bundles, get_count_statistics
from platewise.llm.corpus import select_texts
from platewise.llm.words import START_OF_TEXT_HASH, WordHashes, split_words

END_OF_TEXT = np.uint64(2)

# Additive smoothing constant for the baseline unigram model.
BASE_SMOOTHING = 0.1

SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _ModelParams(NamedTuple):
    """Corpus-level parameters needed by every task. ``discounts[n]`` is the discount for order ``n``."""

    tokens: int
    vocabulary: int
    discounts: dict[int, float]


def score_documents(
    docs: DataFrame, held_out: Column | None = None, order: int = 3
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and return every row's log10 probability as ``score``.

    Tokens are whitespace-separated words with A-Z lowercased, followed by an end token. ``n_known`` counts
    tokens seen in training, and ``base_score`` is the score under an additively smoothed unigram model.

    Null or empty text yields only the end token. Duplicate rows are each used for training and scored. Rows
    where ``held_out`` is null are held out. If there is no training data, all scores are 0.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(True))
    )
    bundles = Bundles(select_texts(docs, is_held_out.alias("held_out")))

    # Start with the highest order: counting a context's distinct successors requires the (n+1)-gram counts.
    ngram_counts, discounts = {}, {}
    for n in range(order, 0, -1):
        higher_order_df = (
            ngram_counts[n + 1].select("bundle", "bucket", "firsts")
            if n < order
            else None
        )
        ngram_counts[n] = bundles.tally(
            partial(_count_ngrams, n=n), higher_order_df, key_bytes=8 if n == 1 else 6
        )
        stats = get_count_statistics(ngram_counts[n])
        discounts[n] = (stats.once + 1) / (stats.once + 2 * stats.twice + 2)

    counts_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("n", F.lit(n)) for n, df in ngram_counts.items()),
    )
    return bundles.map(
        partial(
            _score_bundle, model=_ModelParams(stats.total, stats.distinct, discounts)
        ),
        SCORE_SCHEMA,
        counts_df,
    )


class _Ngrams:
    """A bundle's distinct n-grams, indexed in sorted ``keys`` order. Includes a start-of-text entry."""

    def __init__(self, tokens: WordHashes, n: int):
        self.keys, inverse = np.unique(
            np.append(tokens.ngrams(n), START_OF_TEXT_HASH), return_inverse=True
        )
        self.ending_at = inverse[:-1]
        self.start = inverse[-1]
        self.before = tokens.previous(self.ending_at, self.start)

    def pick(self, token_values: np.ndarray) -> np.ndarray:
        """Map per-token values to per-n-gram values. All tokens ending the same n-gram must have the same value."""
        values = np.zeros(len(self.keys), token_values.dtype)
        values[self.ending_at] = token_values
        return values


def _tokenize_bundle(bundle: Bundle) -> WordHashes:
    hashes, offsets = split_words(bundle.docs["text"])
    return WordHashes(
        np.insert(hashes, offsets[1:], END_OF_TEXT), offsets + np.arange(len(offsets))
    )


def _count_ngrams(bundle: Bundle, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram keys, their training counts, and this bundle's share of the distinct successor counts."""
    tokens = _tokenize_bundle(bundle)
    ngrams = _Ngrams(tokens, n)
    is_training = np.repeat(~to_numpy(bundle.docs["held_out"]), tokens.counts)
    counts = np.bincount(ngrams.ending_at[is_training], minlength=len(ngrams.keys))
    if bundle.mail is None:
        return ngrams.keys, counts, np.zeros_like(counts)
    contexts = _Ngrams(tokens, n + 1).pick(ngrams.before)[bundle.firsts()]
    return ngrams.keys, counts, np.bincount(contexts, minlength=len(counts))


def _score_bundle(bundle: Bundle, model: _ModelParams) -> pa.Table:
    tokens = _tokenize_bundle(bundle)
    words = _Ngrams(tokens, 1)
    totals = {
        n: bundle._replace(mail=bundle.mail.filter(pc.field("n") == n)).totals(2).T
        for n in model.discounts
    }
    labels = words.ending_at
    weights = _build_automaton(tokens, words, totals, model).traverse(
        labels, lead_in=labels[-1]
    )

    counts = totals[1][0]
    base_weights = np.log10(
        (counts + BASE_SMOOTHING)
        / (model.tokens + BASE_SMOOTHING * (model.vocabulary + 1))
    )
    columns = {
        "doc_id": bundle.docs["doc_id"],
        "held_out": bundle.docs["held_out"],
        "n_tokens": tokens.counts,
        "n_known": row_sums(counts[labels] > 0, tokens.bounds),
        "train_tokens": np.full(bundle.docs.num_rows, model.tokens),
        "base_score": row_sums(base_weights[labels], tokens.bounds),
        "score": row_sums(weights, tokens.bounds),
    }
    return pa.table(columns)


def _build_automaton(
    tokens: WordHashes,
    words: _Ngrams,
    totals: dict[int, np.ndarray],
    model: _ModelParams,
) -> BackoffAutomaton:
    """Build a backoff automaton with one state per context and one arc per n-gram seen in training.

    States are numbered in order of context length. The end token transitions back to the start state.
    """
    order = len(model.discounts)
    end_label = words.ending_at[-1]
    num_training_docs = totals[1][0][end_label]
    arcs = []
    failure_targets = []
    failure_factors = []

    # These variables describe the (n-1)-grams, so they are initialized for the empty context.
    token_contexts = token_suffixes = np.zeros_like(words.ending_at)
    state_offset = start_index = ROOT
    context_counts = np.array([model.tokens])
    successor_counts = np.array([model.vocabulary])
    backoff_states = np.array([ROOT])
    probabilities = np.array([1 / (model.vocabulary + 1)])

    for n in range(1, order + 1):
        ngrams = words if n == 1 else _Ngrams(tokens, n)
        discount = model.discounts[n]
        counts = totals[n][0]
        backoff_factors = np.divide(
            discount * successor_counts,
            context_counts,
            out=np.ones(len(context_counts)),
            where=successor_counts > 0,
        )
        failure_targets.append(backoff_states)
        failure_factors.append(backoff_factors)

        contexts = ngrams.pick(token_contexts)
        suffixes = ngrams.pick(token_suffixes)
        observed = np.flatnonzero(counts)
        probabilities = backoff_factors[contexts] * probabilities[suffixes]
        probabilities[observed] += (counts[observed] - discount) / context_counts[
            contexts[observed]
        ]
        suffixes[ngrams.start] = start_index
        start_state = state_offset + start_index
        backoff_states = state_offset + suffixes
        next_offset = state_offset + len(context_counts)
        targets = next_offset + observed if n < order else backoff_states[observed]
        labels = ngrams.pick(words.ending_at)[observed]
        arcs.append(
            Arcs(
                state_offset + contexts[observed],
                labels,
                targets,
                np.log10(probabilities[observed]),
            )
        )

        token_contexts = ngrams.before
        token_suffixes = ngrams.ending_at
        state_offset = next_offset
        start_index = ngrams.start
        context_counts = counts.copy()
        successor_counts = totals[n][1]
        context_counts[start_index] = num_training_docs

    arcs = Arcs(*map(np.concatenate, zip(*arcs)))
    arcs.targets[arcs.labels == end_label] = start_state
    failure_weights = np.log10(np.concatenate(failure_factors))
    unknown_weight = failure_weights[ROOT] - np.log10(model.vocabulary + 1)
    return BackoffAutomaton(
        arcs,
        np.concatenate(failure_targets),
        failure_weights,
        unknown_weight,
        order - 1,
    )
