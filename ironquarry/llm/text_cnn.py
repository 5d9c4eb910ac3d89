"""A small convolutional text classifier over hashed word embeddings, in NumPy.

Filters of several widths are convolved with the word embeddings, max-pooled and fed to a logistic
output unit (Kim, "Convolutional neural networks for sentence classification", 2014). An offensive
phrase therefore has the same effect regardless of text length. Pooling keeps the top k activations
(k-max pooling; Kalchbrenner, Grefenstette and Blunsom, 2014), so the network can distinguish one
ambiguous word from several that reinforce each other.

Max pooling backpropagates to only two windows per filter, so training from random initialisation
rarely finds three predictive words among thousands. The first dimension of each embedding is
therefore fixed to the word's smoothed log odds in the training data; the others are learned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ironquarry.llm.texts import (
    from_bytes_and_offsets,
    sizes_to_offsets,
    to_bytes_and_offsets,
)

NUM_EMBEDDINGS = 1 << 20
EMBEDDING_DIM = 3
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
POOLING_TOP_K = 2
NUM_FOLDS = 3

# Prefix lengths used to embed each word (None is the full word). Hashing the full word twice makes
# a collision harmless, and the prefixes cover inflections not seen in training.
_VIEWS = (None, None, 5, 7)
_WORD_EMBEDDING_DIM = len(_VIEWS) * EMBEDDING_DIM
_NUM_FILTERS = len(WIDTHS) * FILTERS_PER_WIDTH
_MAX_KERNEL_WIDTH = max(WIDTHS)

_WORDS_PER_CHUNK = 1 << 16
_ODDS_SMOOTHING = 4.0
_BATCH_SIZE = 32
_TRAIN_STEPS = 300
_EMBEDDING_LEARNING_RATE = 0.05

# Fraction of training examples that use only each filter's top activation, so that a single clear
# insult is still enough to flag a text.
_SECOND_MAX_DROPOUT = 0.2


class Hyperparameters(NamedTuple):
    """Optimizer settings for training the filters. Tune them with `cross_validated_loss`."""

    learning_rate: float
    weight_decay: float


# Learning rates of 0.02 or less may validate equally well, but are too slow to learn word order.
DEFAULT_HYPERPARAMETERS = Hyperparameters(learning_rate=0.1, weight_decay=1e-3)


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logit, np.float64))


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return a matrix of embedding indices for each text, with one row per lowercased word."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    data, offsets = to_bytes_and_offsets(cleaned)
    byte_lookup = [
        byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
        for byte in range(0x100)
    ]
    normalized = from_bytes_and_offsets(np.array(byte_lookup, np.uint8)[data], offsets)
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
    encoded = words.flatten().dictionary_encode()
    vocab = encoded.dictionary.to_pylist()
    hashes = [
        [
            xxhash.xxh32_intdigest(word[:length].encode(), seed) % NUM_EMBEDDINGS
            for word in vocab
        ]
        for seed, length in enumerate(_VIEWS)
    ]
    token_ids = np.array(hashes, np.int32).T.take(encoded.indices.to_numpy(), axis=0)
    return np.split(
        token_ids, sizes_to_offsets(pc.list_value_length(words).to_numpy())[1:-1]
    )


def max_pool(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's top-k activations and their window indices, ordered by rank.

    The selected entries of `activations` are overwritten with -inf. If a text has fewer than k
    windows, the remaining ranks are -inf.
    """
    filters = np.arange(len(activations))
    maxima = []
    windows = []
    for _ in range(POOLING_TOP_K):
        windows.append(activations.argmax(axis=1))
        maxima.append(activations[filters, windows[-1]])
        activations[filters, windows[-1]] = -np.inf
    return np.array(maxima), np.array(windows)


@dataclass
class TextCNN:
    """Model weights and forward pass.

    `kernels[n]` applies to the nth word of a window and is zero for narrower filters.
    `filter_bias` and `readout` have one row per rank of the pooled activations.
    """

    table: np.ndarray
    kernels: np.ndarray
    filter_bias: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    def embed(self, token_ids: np.ndarray) -> np.ndarray:
        """Return one embedding per word, zero-padded so that a window starts at every word."""
        embeddings = np.zeros(
            (len(token_ids) + _MAX_KERNEL_WIDTH - 1, _WORD_EMBEDDING_DIM), np.float32
        )
        embeddings[: len(token_ids)] = self.table.take(token_ids, axis=0).reshape(
            -1, _WORD_EMBEDDING_DIM
        )
        return embeddings

    def responses(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (filters, windows)."""
        num_windows = len(embeddings) - _MAX_KERNEL_WIDTH + 1
        return sum(
            kernel @ embeddings[n : n + num_windows].T
            for n, kernel in enumerate(self.kernels)
        )

    def logit(self, token_ids: np.ndarray) -> float:
        """Return the logit for a full text, processing long texts in overlapping chunks."""
        pooled = np.full(self.readout.shape, -np.inf)
        for start in range(0, len(token_ids), _WORDS_PER_CHUNK):
            chunk = self.embed(
                token_ids[start : start + _WORDS_PER_CHUNK + _MAX_KERNEL_WIDTH - 1]
            )
            maxima, _ = max_pool(self.responses(chunk)[:, :_WORDS_PER_CHUNK])
            pooled = max_pool(np.vstack([pooled, maxima]).T)[0] if start else maxima
        return float(
            np.vdot(np.maximum(pooled + self.filter_bias, 0), self.readout) + self.bias
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        return pa.array(
            sigmoid([self.logit(token_ids) for token_ids in hash_words(texts)])
        )


def _min_trigram_hash(token_ids: np.ndarray) -> int:
    """Return the MinHash of the word trigrams, which near-duplicates usually share."""
    words = token_ids[:, 0].astype(np.int64)
    trigrams = (words * NUM_EMBEDDINGS + np.roll(words, 1)) * NUM_EMBEDDINGS + np.roll(
        words, 2
    )
    return int((trigrams * 0x2545F4914F6CDD1D).min())


class _WordLogOdds:
    """Smoothed log odds of label 1 among texts containing a word, minus the prior log odds.

    Near-duplicates would make all their rare words look predictive, so texts with the same trigram
    MinHash and label share a total sample weight of 1.
    """

    def __init__(self, texts: Sequence[np.ndarray], labels: np.ndarray):
        sketches = [
            (_min_trigram_hash(token_ids), label)
            for token_ids, label in zip(texts, labels)
        ]
        _, group_ids, group_sizes = np.unique(
            sketches, axis=0, return_inverse=True, return_counts=True
        )
        self.votes = 1 / group_sizes[group_ids]
        self._share = np.average(labels, weights=self.votes)
        self._counts = np.zeros((2, NUM_EMBEDDINGS), np.float32)
        for token_ids, label, sample_weight in zip(texts, labels, self.votes):
            self._counts[label, token_ids.ravel()] += sample_weight

    def _log_odds(self, neg_counts: np.ndarray, pos_counts: np.ndarray) -> np.ndarray:
        pos_prior = _ODDS_SMOOTHING * self._share
        log_odds = np.log1p(pos_counts / pos_prior) - np.log1p(
            neg_counts / (_ODDS_SMOOTHING - pos_prior)
        )
        return np.maximum(log_odds, 0)

    def of_table(self) -> np.ndarray:
        return self._log_odds(*self._counts)

    def without_own_vote(
        self, token_ids: np.ndarray, label: int, sample_weight: float
    ) -> np.ndarray:
        """Return leave-one-out log odds for the words of a training text."""
        counts = self._counts.take(token_ids, axis=1)
        counts[label] = np.maximum(counts[label] - sample_weight, 0)
        return self._log_odds(*counts)


class _Adam:
    def __init__(self, weights: Sequence[np.ndarray], weight_decay: float):
        self._decay = weight_decay
        self._state = [(w, np.zeros_like(w), np.zeros_like(w)) for w in weights]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for (weight, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            gradient = gradient + self._decay * weight
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def compute_gradients(
    model: TextCNN, embeddings: np.ndarray, label: int, top1_only: bool = False
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute the gradients of the log loss for one text.

    Returns the gradients for (kernels, filter_bias, readout, bias), the positions of the words
    selected by pooling, and the gradients for those words' embeddings.
    """
    pooled, windows = max_pool(model.responses(embeddings))
    positions = windows[:, None] + np.arange(_MAX_KERNEL_WIDTH)[:, None]
    hidden = np.maximum(pooled + model.filter_bias, 0)
    if top1_only:
        hidden[1:] = 0
    error = sigmoid(np.vdot(hidden, model.readout) + model.bias) - label
    filter_grads = error * model.readout * (hidden > 0)
    window_grads = filter_grads[:, None, :, None]
    kernel_grads = (window_grads * embeddings[positions]).sum(axis=0) * (
        model.kernels != 0
    )
    embedding_grads = window_grads * model.kernels
    return (
        [kernel_grads, filter_grads, error * hidden, error],
        positions,
        embedding_grads,
    )


def _init_model(rng: np.random.Generator) -> TextCNN:
    kernels = rng.normal(
        0, 0.05, (_MAX_KERNEL_WIDTH, _NUM_FILTERS, _WORD_EMBEDDING_DIM)
    ).astype(np.float32)
    kernels[0, :, ::EMBEDDING_DIM] += 1 / len(_VIEWS)
    kernels[
        np.arange(_MAX_KERNEL_WIDTH)[:, None] >= np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    ] = 0
    table = np.zeros((NUM_EMBEDDINGS, EMBEDDING_DIM), np.float32)
    # Stagger the initial thresholds so filters of one width fire on increasingly predictive words.
    thresholds = np.tile(
        np.linspace(0.5, 4.5, FILTERS_PER_WIDTH), (POOLING_TOP_K, len(WIDTHS))
    )
    readout = np.full(thresholds.shape, 0.5 / POOLING_TOP_K)
    return TextCNN(table, kernels, -thresholds, readout, np.array(-4.0))


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    positive_rate: float,
    hyperparams: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    seed: int = 0,
) -> TextCNN:
    """Train a model on the output of `hash_words`.

    `positive_rate` is the fraction of the corpus with label 1. If either class is missing from
    `labels`, training is skipped and the model scores every text close to 0.
    """
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if len(set(labels)) < 2:
        model.bias -= 20
        return model

    log_odds = _WordLogOdds(texts, labels)
    model.table[:, 0] = log_odds.of_table()
    sample_probs = log_odds.votes / (2 * np.bincount(labels, log_odds.votes)[labels])
    class_weights = 2 * np.array([1 - positive_rate, positive_rate])
    weights = [model.kernels, model.filter_bias, model.readout, model.bias]
    optimizer = _Adam(weights, hyperparams.weight_decay)
    for step, batch in enumerate(
        rng.choice(len(texts), (_TRAIN_STEPS, _BATCH_SIZE), p=sample_probs)
    ):
        lr_scale, gradients = 1 - step / _TRAIN_STEPS, []
        for index in batch:
            token_ids, label = texts[index], labels[index]
            embeddings = model.embed(token_ids)
            held_out_log_odds = log_odds.without_own_vote(
                token_ids, label, log_odds.votes[index]
            )
            embeddings[: len(token_ids), ::EMBEDDING_DIM] = held_out_log_odds
            dropout = rng.random() < _SECOND_MAX_DROPOUT
            weight_grads, positions, embedding_grads = compute_gradients(
                model, embeddings, label, dropout
            )
            gradients.append(
                [class_weights[label] * gradient for gradient in weight_grads]
            )

            is_word = positions < len(token_ids)
            table_grads = (
                embedding_grads[is_word].reshape(-1, EMBEDDING_DIM)[:, 1:]
                * class_weights[label]
            )
            selected_ids = token_ids[positions[is_word]].ravel()
            np.subtract.at(
                model.table[:, 1:],
                selected_ids,
                lr_scale * _EMBEDDING_LEARNING_RATE * table_grads,
            )
        mean_grads = [np.mean(grads, axis=0) for grads in zip(*gradients)]
        optimizer.step(mean_grads, lr_scale * hyperparams.learning_rate)
        # Keep output weights non-negative, or adding a benign phrase could cancel out any insult.
        np.maximum(model.readout, 0, out=model.readout)
    return model


def assign_folds(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Assign each text a fold, grouping duplicates and most near-duplicates to avoid leakage."""
    return np.array(
        [_min_trigram_hash(token_ids) % NUM_FOLDS for token_ids in texts], np.int64
    )


def out_of_fold_logits(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    positive_rate: float,
    hyperparams: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> np.ndarray:
    """Return each text's logit from a model trained only on the other folds."""
    folds = assign_folds(texts)
    logits = np.empty(len(texts))
    for fold in np.unique(folds):
        val_idx, train_idx = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        model = train(
            [texts[i] for i in train_idx], labels[train_idx], positive_rate, hyperparams
        )
        logits[val_idx] = [model.logit(texts[i]) for i in val_idx]
    return logits


def cross_validated_loss(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    positive_rate: float,
    hyperparams: Hyperparameters,
) -> float:
    """Estimate the log loss on unseen texts, weighting the classes to match `positive_rate`."""
    logits = out_of_fold_logits(texts, labels, positive_rate, hyperparams)
    losses = np.logaddexp(0, np.where(labels == 1, -logits, logits))
    weights = (
        np.array([1 - positive_rate, positive_rate])[labels]
        / np.bincount(labels, minlength=2)[labels]
    )
    return float(losses @ weights)
