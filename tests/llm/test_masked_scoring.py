import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import masked_scoring
from shelfrank.llm.masked_scoring import (
    TrainingSettings,
    fit_masked_model,
    score_documents,
)
from shelfrank.llm.window_network import WindowNetwork
from tests.llm.corpus import create_df, generate_text, words

PHRASES = [generate_text(4, seed) for seed in range(8)]


def generate_phrase_text(seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=40))


def compute_log_likelihoods(spark, texts, model):
    scored_df = score_documents(create_df(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [row.log_likelihood for row in scored_df.collect()]


def test_gradient_matches_finite_differences():
    network = WindowNetwork(5, 4, radius=1, embedding=2, hidden=3)
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=len(network.initial(np.ones(4), 0)))
    examples = rng.integers(5, size=(9, 2)), rng.integers(4, size=9)

    def compute_loss(values):
        return -network.log_probabilities(values, *examples).mean()

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in np.eye(len(parameters)) * 1e-6
    ]
    assert network.gradient(parameters, *examples) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("frequent_words", [5, 1000])
def test_untrained_model_matches_unigram_log_likelihood(spark, frequent_words):
    texts = [
        " ".join(words(30, seed) + ["the"] * seed + ["of", "of"]) for seed in range(6)
    ]
    counts = Counter(" ".join(texts).split())
    model = fit_masked_model(
        create_df(spark, enumerate(texts)), TrainingSettings(frequent_words, passes=0)
    )
    texts.append("the unseen")
    expected = [
        sum(math.log(counts.get(w, 1) / (counts.total() + 1)) for w in text.split())
        for text in texts
    ]
    assert compute_log_likelihoods(spark, texts, model) == pytest.approx(
        expected, rel=0.01
    )


def test_held_out_text_scores_much_higher_than_shuffled_text(spark, monkeypatch):
    monkeypatch.setattr(masked_scoring, "_COPIES_PER_SUM", 2)
    docs_df = create_df(
        spark, [(seed, generate_phrase_text(seed)) for seed in range(600)]
    )
    model = fit_masked_model(
        docs_df, TrainingSettings(mask_rate=0.5, words_per_copy=11_000, batch_size=64)
    )
    held_out = generate_phrase_text("held out")
    shuffled = " ".join(random.Random(0).sample(held_out.split(), 160))
    first, second, third, fourth = PHRASES[0].split()
    other_words = PHRASES[1].split()
    corrupted_left = f"{other_words[0]} {second} {third} {fourth}"
    corrupted_right = f"{first} {second} {third} {other_words[3]}"
    scores = compute_log_likelihoods(
        spark, [held_out, shuffled, PHRASES[0], corrupted_left, corrupted_right], model
    )
    assert math.exp(-scores[0] / 160) < 1.5 < 32 < math.exp(-scores[1] / 160)
    assert scores[2] > max(scores[3:])


def test_trained_model_is_independent_of_partitioning_and_matches_per_word_scoring(
    spark,
):
    docs_df = create_df(spark, [(n, generate_phrase_text(n)) for n in range(60)])
    settings = TrainingSettings(words_per_copy=2000, passes=2)
    model, repartitioned_model = (
        fit_masked_model(docs_df.repartition(num_partitions), settings)
        for num_partitions in (1, 8)
    )
    assert np.array_equal(model.parameters, repartitioned_model.parameters)

    tokens = generate_phrase_text("new").split()
    lexicon = model.lexicon.value
    slots = [
        masked_scoring._encode(pa.array([token]), lexicon, 2)[1][0] for token in tokens
    ]
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
        model.network._layers(model.parameters.astype(float))
    )
    input_ids = [0, 0, *lexicon["inputs"][slots], 0, 0]
    log_likelihood = 0
    for pos, slot in enumerate(slots):
        context = np.concatenate(
            [embeddings[input_ids[pos + offset]] for offset in (0, 1, 3, 4)]
        )
        exp_logits = np.exp(
            (context @ hidden_weights + hidden_bias).clip(0) @ output_weights
            + output_bias
        )
        log_likelihood += (
            math.log(exp_logits[lexicon["classes"][slot]] / exp_logits.sum())
            + lexicon["within_class"][slot]
        )
    assert output_weights.any() and compute_log_likelihoods(
        spark, [" ".join(tokens)], model
    ) == pytest.approx([log_likelihood], abs=1e-3)
