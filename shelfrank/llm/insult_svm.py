"""A multiple-instance SVM that learns to detect insults from labelled sentences.

Each sentence is a bag scored by its most toxic word, the witness, which is selected during training
(Andrews et al., NIPS 2002). The subsequence kernel is replaced by its Nystroem approximation on a few
landmark words (Williams and Seeger, NIPS 2000), which reduces each fit to a small linear problem.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.llm.string_kernel import SubsequenceKernel

_NEWTON_STEPS = 30
_SMALLEST_EIGENVALUE = 1e-4

# Pseudocount, in texts, that smooths each subsequence's toxicity rate towards the base rate.
_PRIOR_TEXT_COUNT = 0.5

# A witness must be at least this many times more likely in toxic texts than in clean ones.
_MIN_LIFT = 4


class Sentences(NamedTuple):
    """Parallel arrays of each token's ``vocabulary`` index, sentence index and text index, in token order."""

    vocabulary: pa.Array
    words: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters. Each of the ``passes`` mines ``hard_words`` hard negatives and refits.

    Hard negatives are the top-scoring words of clean sentences, and positives are the ``max_insults`` most
    frequent witnesses. ``cost`` scales the squared hinge loss. Positive landmarks are augmented with
    single-character insertions, which together get ``variant_share`` of the original word's weight.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    cost: float = 3.0
    passes: int = 4
    hard_words: int = 1000
    max_insults: int = 4000
    variant_share: float = 0.3

    def __post_init__(self):
        if (
            min(self.landmarks - 1, self.passes, self.hard_words, self.max_insults) < 1
            or self.cost <= 0
        ):
            raise ValueError(
                f"Need two landmarks, and a positive cost and counts, not {self}"
            )


@dataclass(frozen=True)
class InsultSvm:
    """A fitted SVM. A word's margin is ``bias`` plus its weighted kernel similarities to the ``landmarks``."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        return self.kernel.fold(pa.array(self.landmarks, pa.string()), self.weights)

    def margins(self, words: pa.Array, table: np.ndarray) -> np.ndarray:
        return self.kernel.against(words, table) + self.bias


def fit_insult_svm(
    sample: Sentences, is_toxic: np.ndarray, settings: SvmSettings
) -> InsultSvm:
    """Fit the SVM on sentences, using the text-level labels in ``is_toxic``.

    All sentences in a clean text are negatives. In a toxic text, the highest-scoring sentence is a positive,
    as is any other that the previous pass's model classifies as toxic; the rest are left unlabelled.
    """
    kernel = settings.kernel
    in_toxic = is_toxic[sample.texts]
    clean_freqs, toxic_freqs = (
        _document_frequencies(sample, mask) for mask in (~in_toxic, in_toxic)
    )
    has_min_lift = (
        toxic_freqs * clean_freqs.sum() >= _MIN_LIFT * clean_freqs * toxic_freqs.sum()
    )
    is_candidate = in_toxic & has_min_lift[sample.words]
    if in_toxic.all() or not is_candidate.any():
        return InsultSvm(kernel, [], np.zeros(0), 1.0 if is_candidate.any() else -1.0)
    margins = _initial_margins(sample.vocabulary, toxic_freqs, clean_freqs, kernel)
    negatives = _top_words(
        np.flatnonzero(clean_freqs), clean_freqs, settings.hard_words
    )
    for _ in range(settings.passes):
        scores = np.where(
            in_toxic == is_candidate, margins.astype(np.float32)[sample.words], -np.inf
        )
        witnesses = _argmax_per_group(sample.sentences, scores)
        text_witnesses = _argmax_per_group(sample.texts, scores)
        selected_tokens = np.union1d(text_witnesses, witnesses[scores[witnesses] > 0])
        witness_freqs = _document_frequencies(
            sample, selected_tokens[is_candidate[selected_tokens]]
        )
        negative_candidates = np.setdiff1d(
            sample.words[witnesses[~in_toxic[witnesses]]], negatives
        )
        negatives = np.concatenate(
            [negatives, _top_words(negative_candidates, margins, settings.hard_words)]
        )
        insults = _top_words(
            np.flatnonzero(witness_freqs), witness_freqs, settings.max_insults
        )
        top_insults = insults[: settings.landmarks // 2]
        landmarks = np.union1d(
            top_insults,
            _top_words(negatives, margins, settings.landmarks - len(top_insults)),
        )
        variants, variant_weights = _generate_noisy_variants(
            sample.vocabulary.take(top_insults).to_pylist(), witness_freqs[top_insults]
        )
        examples = [
            *sample.vocabulary.take(np.concatenate([negatives, insults])).to_pylist(),
            *variants,
        ]
        signed_weights = np.concatenate(
            [
                -clean_freqs[negatives],
                witness_freqs[insults],
                variant_weights * settings.variant_share,
            ]
        )
        svm = _fit_on_landmarks(
            pa.array(examples),
            signed_weights,
            sample.vocabulary.take(landmarks),
            settings,
        )
        margins = svm.margins(sample.vocabulary, svm.table())
    return svm


def _document_frequencies(sample: Sentences, selected_tokens: np.ndarray) -> np.ndarray:
    """Return each word's document frequency, counting only the selected tokens."""
    vocab_size = len(sample.vocabulary)
    pairs = np.sort(
        sample.texts[selected_tokens] * np.int64(vocab_size)
        + sample.words[selected_tokens]
    )
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] % vocab_size, minlength=vocab_size
    )


def _initial_margins(
    vocabulary: pa.Array,
    toxic_freqs: np.ndarray,
    clean_freqs: np.ndarray,
    kernel: SubsequenceKernel,
) -> np.ndarray:
    """Return negative margins, highest for words whose subsequences are overrepresented in toxic texts."""
    toxic, clean = (
        kernel.fold(vocabulary, freqs) for freqs in (toxic_freqs, clean_freqs)
    )
    base_rate = toxic_freqs.sum() / (toxic_freqs.sum() + clean_freqs.sum())
    excess_rate = (toxic + _PRIOR_TEXT_COUNT * base_rate) / (
        toxic + clean + _PRIOR_TEXT_COUNT
    ) - base_rate
    scores = kernel.against(
        vocabulary, np.square(excess_rate.clip(0), dtype=np.float32)
    )
    return scores - scores.max() - 1


def _argmax_per_group(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum score in each run of equal group ids."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    group_max = np.maximum.reduceat(scores, starts).repeat(
        np.diff(starts, append=len(groups))
    )
    max_indices = np.flatnonzero(scores == group_max)
    return max_indices[np.diff(groups[max_indices], prepend=-1) > 0]


def _top_words(words: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return words[np.argsort(-scores[words], kind="stable")[:k]]


def _generate_noisy_variants(
    words: list[str], weights: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Insert ``*`` at each interior position of each word, splitting its weight evenly among the variants."""
    variants = [
        f"{word[:pos]}*{word[pos:]}" for word in words for pos in range(1, len(word))
    ]
    n_variants = np.array([len(word) - 1 for word in words])
    return variants, (weights / n_variants.clip(1)).repeat(n_variants)


def _fit_on_landmarks(
    examples: pa.Array,
    signed_weights: np.ndarray,
    landmarks: pa.Array,
    settings: SvmSettings,
) -> InsultSvm:
    """Fit on Nystroem features. ``signed_weights`` encodes labels (sign) and sample weights (magnitude)."""
    kernel = settings.kernel
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(float)
    )
    mask = eigenvalues > _SMALLEST_EIGENVALUE
    whitening = eigenvectors[:, mask] / np.sqrt(eigenvalues[mask])
    features = np.column_stack(
        [kernel.matrix(examples, landmarks) @ whitening, np.ones(len(examples))]
    )
    coef = _solve_linear_svm(
        features, np.sign(signed_weights), np.abs(signed_weights) * settings.cost
    )
    return InsultSvm(
        kernel, landmarks.to_pylist(), whitening @ coef[:-1], float(coef[-1])
    )


def _solve_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularized squared hinge loss using damped Newton steps."""

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ (1 - labels * (features @ coef)).clip(0) ** 2

    coef = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (features @ coef) < 1
        sqrt_costs = np.sqrt(costs[is_support])
        scaled = features[is_support] * sqrt_costs[:, None]
        newton_coef = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(coef)),
            scaled.T @ (labels[is_support] * sqrt_costs),
        )
        prev_loss = loss(coef)
        coef = min(
            (coef + (newton_coef - coef) / 2**halvings for halvings in range(6)),
            key=loss,
        )
        if loss(coef) > prev_loss * (1 - 1e-4):
            break
    return coef
