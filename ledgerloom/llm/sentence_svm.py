"""A sentence-level SVM with a string kernel and Nyström approximation.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs.
With words as landmarks, a sentence's margin is therefore a bias plus the sum of its word scores.

Labels apply to whole texts, which may be single sentences. All sentences in a clean text are
treated as clean; a sentence in a toxic text is treated as toxic if it contains a toxic keyword (see
`witnesses`). The training set is augmented with typo variants of the keywords (one inserted
letter), added as single-word toxic sentences.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.sentences import Sentences
from ledgerloom.llm.string_kernel import LandmarkIndex
from ledgerloom.llm.witnesses import find_toxic_keywords
from ledgerloom.llm.words import expand_group_indices

# The bias is fixed so that a sentence with no similarity to any landmark lies on the clean margin.
_BIAS = -1.0
_NUM_TYPO_VARIANTS = 6
_HARD_NEGATIVE_PASSES = 3
_SENTENCES_PER_PASS = 3000
_SVM_COST, _CALIBRATION_COST = 10.0, 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """SVM `weights` for the `landmarks`, plus logistic `calibration` coefficients."""

    landmarks: LandmarkIndex
    weights: np.ndarray
    calibration: np.ndarray

    @classmethod
    def constant(cls, probability: float) -> "ToxicityModel":
        """Return a model that predicts the same probability for every text."""
        log_odds = np.log(probability / (1 - probability))
        return cls(LandmarkIndex(pa.array(["a"])), np.zeros(1), np.array([0, log_odds]))

    def word_scores(self, words: pa.Array) -> np.ndarray:
        return self.landmarks.weighted_sums(words, self.weights)

    def evidence(self, sentences: Sentences, word_scores: np.ndarray) -> np.ndarray:
        """Return each text's calibration features: an aggregate toxicity score and an intercept.

        Each sentence contributes from 0 at the clean margin to 1 at the toxic margin. The total is
        mildly discounted by sentence count, since longer texts are more prone to false positives.
        """
        margins = sentences.sums(word_scores) + _BIAS
        soft_counts = np.add.reduceat(
            ((margins + 1) / 2).clip(0, 1) ** 2, sentences.first_sentences
        )
        text_scores = np.sqrt(soft_counts / np.log2(2 + sentences.per_text))
        return np.column_stack([text_scores, np.ones(len(soft_counts))])

    def probabilities(
        self, sentences: Sentences, word_scores: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(self.evidence(sentences, word_scores) @ self.calibration)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    slack = (1 - margins).clip(0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def _log_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    error_prob = _sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _minimise(
    features: np.ndarray,
    labels: np.ndarray,
    loss_fn: Callable,
    cost: float,
    bias: float = 0.0,
) -> np.ndarray:
    """Minimise |w|^2 / 2 + cost * loss using Newton's method with a line search.

    `loss_fn` returns the per-sample losses and their first and second derivatives.
    """
    signs = np.where(labels, 1, -1)

    def evaluate_loss(weights: np.ndarray) -> tuple[np.ndarray, ...]:
        return loss_fn(signs * (features @ weights + bias))

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + cost * evaluate_loss(weights)[0].sum()

    weights = np.zeros(features.shape[1])
    while True:
        _, gradients, curvatures = evaluate_loss(weights)
        hessian = np.eye(len(weights))
        active_rows = np.flatnonzero(curvatures)
        for rows in np.array_split(active_rows, 8):
            scaled = features[rows] * np.sqrt(cost * curvatures[rows, None])
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, weights + cost * (signs * gradients) @ features)
        best_weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(best_weights) > objective(weights) * (1 - 1e-6):
            return weights
        weights = best_weights


def _generate_typo_variants(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Return variants with one random letter inserted, skipping words too short to stay recognisable."""

    def insert_random_letter(word: str) -> str:
        position = rng.integers(1, len(word))
        return word[:position] + rng.choice(list(ascii_lowercase)) + word[position:]

    variants = [
        insert_random_letter(word)
        for word in words.to_pylist() * _NUM_TYPO_VARIANTS
        if len(word) > 4
    ]
    return pa.array(variants, pa.string())


def _top_k_indices(values: np.ndarray, mask: np.ndarray, count: int) -> np.ndarray:
    candidates = np.flatnonzero(mask)
    return candidates[np.argsort(-values[candidates], kind="stable")[:count]]


def _sentence_kernel(
    sentences: Sentences, indices: np.ndarray, landmarks: LandmarkIndex
) -> np.ndarray:
    """Return the kernel matrix between the sentences at `indices` (rows) and the landmarks."""
    rows, positions = expand_group_indices(sentences.lengths[indices])
    word_codes = sentences.codes[sentences.first_words[indices][rows] + positions]
    unique_codes, inverse = np.unique(word_codes, return_inverse=True)
    word_kernel = landmarks.kernel(sentences.distinct.take(unique_codes))
    sentence_kernel = np.zeros((len(indices), len(landmarks.words)), np.float32)
    for i in range(positions.max() + 1):
        sentence_kernel[rows[positions == i]] += word_kernel[inverse[positions == i]]
    return sentence_kernel


def _fit_svm(
    sentences: Sentences,
    indices: np.ndarray,
    is_toxic: np.ndarray,
    extra_words: pa.Array,
    landmarks: LandmarkIndex,
) -> ToxicityModel:
    """Fit an SVM on Nyström features of the sentences at `indices` and the toxic `extra_words`."""
    features = np.vstack(
        [_sentence_kernel(sentences, indices, landmarks), landmarks.kernel(extra_words)]
    )
    features = features.astype(float)
    whitening = landmarks.whitening()
    for block in np.array_split(features, 8):
        block[:] = block @ whitening
    labels = np.append(is_toxic[indices], np.ones(len(extra_words), bool))
    weights = _minimise(features, labels, _squared_hinge, _SVM_COST, _BIAS)
    return ToxicityModel(landmarks, whitening @ weights, np.zeros(2))


def fit_model(
    sentences: Sentences, labels: np.ndarray, max_landmarks: int
) -> ToxicityModel:
    """Fit and calibrate a toxicity model. `labels` must contain both classes.

    Up to half of the landmarks are the most frequent toxic keywords. The remaining landmarks and
    additional clean training sentences are selected over a few passes of hard negative mining.
    """
    is_keyword = find_toxic_keywords(sentences, labels)
    if not is_keyword.any():
        return ToxicityModel.constant(labels.mean())
    is_clean = ~np.repeat(labels, sentences.per_text)
    is_toxic = ~is_clean & (sentences.sums(is_keyword.astype(int)) > 0)
    is_negative_candidate = np.zeros(len(is_keyword), bool)
    is_negative_candidate[sentences.codes[np.repeat(is_clean, sentences.lengths)]] = (
        True
    )
    is_negative_candidate &= ~is_keyword & np.asarray(
        pc.not_equal(sentences.distinct, "")
    )

    rng = np.random.default_rng(0)
    sample_keys = rng.random(len(is_clean))
    train_indices = np.union1d(
        *(
            _top_k_indices(sample_keys, mask, _SENTENCES_PER_PASS)
            for mask in (is_toxic, is_clean)
        )
    )
    landmark_codes = _top_k_indices(
        np.bincount(sentences.codes), is_keyword, max(max_landmarks // 2, 1)
    )
    typo_variants = _generate_typo_variants(
        sentences.distinct.take(landmark_codes), rng
    )
    landmarks_per_pass = (max_landmarks - len(landmark_codes)) // _HARD_NEGATIVE_PASSES
    for _ in range(_HARD_NEGATIVE_PASSES + 1):
        landmarks = LandmarkIndex(sentences.distinct.take(landmark_codes))
        model = _fit_svm(sentences, train_indices, is_toxic, typo_variants, landmarks)
        scores = model.word_scores(sentences.distinct)
        is_negative_candidate[landmark_codes] = False
        landmark_codes = np.append(
            landmark_codes,
            _top_k_indices(scores, is_negative_candidate, landmarks_per_pass),
        )
        train_indices = np.union1d(
            train_indices,
            _top_k_indices(sentences.sums(scores), is_clean, _SENTENCES_PER_PASS),
        )
    calibration = _minimise(
        model.evidence(sentences, scores), labels, _log_loss, _CALIBRATION_COST
    )
    return replace(model, calibration=calibration)
