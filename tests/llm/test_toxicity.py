"""Test the string kernel against its definition and the SVM on held-out texts. All texts are synthetic."""

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.llm import toxicity
from shelfrank.llm.insult_svm import SvmSettings
from shelfrank.llm.queries import document_toxicity
from shelfrank.llm.string_kernel import SubsequenceKernel
from shelfrank.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfrank.sources.scratch import scratch_scope
from tests.llm.corpus import create_df, generate_text, words

INSULTS = ["nitwit", "dullard", "blockhead", "numbskull"]
SMALL_SVM_SETTINGS = SvmSettings(landmarks=120, hard_words=200)
LABELS_SCHEMA = "doc_id long, toxic int"


def compute_subsequence_features(word, kernel):
    features, padded_word = Counter(), f" {word} "
    for length in range(kernel.shortest, kernel.longest + 1):
        for indices in itertools.combinations(range(len(padded_word)), length):
            if (skips := indices[-1] - indices[0] + 1 - length) <= kernel.skips:
                features["".join(padded_word[i] for i in indices)] += (
                    kernel.decay**skips
                )
    return {
        subsequence: weight / math.hypot(*features.values())
        for subsequence, weight in features.items()
    }


def generate_document_text(doc_id):
    """Generate five sentences, replacing one word with an insult in every fourth document."""
    rng = random.Random(doc_id)
    sentences = [words(9, f"{doc_id} {n}") for n in range(5)]
    if doc_id % 4 == 0:
        rng.choice(sentences)[rng.randrange(9)] = rng.choice(INSULTS)
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def create_labelled_dfs(spark, doc_ids):
    return create_df(
        spark, [(n, generate_document_text(n)) for n in doc_ids]
    ), create_df(spark, [(n, int(n % 4 == 0)) for n in doc_ids], LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(session):
    with scratch_scope(session):
        return fit_toxicity_model(
            *create_labelled_dfs(session, range(400)), SMALL_SVM_SETTINGS
        )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 3, 20, 0.5)]
)
def test_kernel_sums_over_common_subsequences(kernel):
    tokens = [
        "a",
        "aaaaaa",
        "banana",
        "bandana",
        "nitwit",
        "nixtwit",
        "éçà",
        "日本語です",
    ]
    features = [compute_subsequence_features(token, kernel) for token in tokens]
    expected = np.array(
        [
            [sum(v * b.get(key, 0) for key, v in a.items()) for b in features]
            for a in features
        ]
    )
    token_array = pa.array(tokens)
    weights = np.linspace(-1, 2, len(tokens))
    assert kernel.matrix(token_array, token_array) == pytest.approx(expected, abs=1e-5)
    assert kernel.against(
        token_array, kernel.fold(token_array, weights)
    ) == pytest.approx(expected @ weights, abs=1e-5)


def test_classifies_held_out_texts(spark, model):
    rows = score_toxicity(
        create_labelled_dfs(spark, range(400, 800))[0], model
    ).collect()
    assert [row.predicted for row in rows] == [int(row.doc_id % 4 == 0) for row in rows]
    assert {row.worst_word for row in rows if row.predicted} == set(INSULTS)


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "BLOCKHEAD",
        "blocxkhead",
        "numbskuull",
        "dulard",
        "n i t w i t",
        "dul.lard",
        "n-u-m-b-s-k-u-l-l",
    ]
    texts = [
        f"{generate_text(20, word)} {word}, {generate_text(20, 1)}."
        for word in [*obfuscated_insults, "bake,nitwit", "dollar"]
    ]
    rows = score_toxicity(create_df(spark, enumerate(texts)), model).collect()
    assert [row.predicted for row in rows] == [1] * 8 + [0]


def test_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_text(300_000, "long") + " " + "x" * 100_000
    docs = create_df(
        spark, enumerate([long_text, f"{long_text} nitwit dullard blockhead"])
    )
    rows = score_toxicity(docs, model).collect()
    assert [row.predicted for row in rows] == [0, 1]


def test_scores_are_independent_of_partitioning(spark, model):
    docs = create_labelled_dfs(spark, range(400, 440))[0]
    single_partition_rows, multi_partition_rows = (
        score_toxicity(docs.repartition(n), model).collect() for n in (1, 7)
    )
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)


def test_training_sample_respects_per_label_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "_fit", lambda texts, is_toxic, *_: (texts.to_pylist(), is_toxic)
    )
    docs, labels = create_labelled_dfs(spark, range(200))
    texts, is_toxic = fit_toxicity_model(docs, labels, texts_per_label=7)
    assert Counter(is_toxic.tolist()) == {False: 7, True: 7}
    assert (
        fit_toxicity_model(
            docs.repartition(4), labels.union(labels), texts_per_label=7
        )[0]
        == texts
    )
    assert (
        2000
        < sum(map(len, fit_toxicity_model(docs, labels, chars_per_label=2000)[0]))
        <= 4000
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0), (2, None)], 0), ([(1, 1)], 1)]
)
def test_single_class_or_no_labels_gives_constant_prediction(spark, labels, predicted):
    docs = create_labelled_dfs(spark, range(4))[0]
    rows = score_toxicity(
        docs, fit_toxicity_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert {row.predicted for row in rows} == {predicted}


def test_report_is_accurate_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    rows = (
        document_toxicity(spark, data_dir)
        .filter("held_out")
        .toArrow()
        .join(labels, "doc_id", join_type="inner")
    )
    predicted, is_toxic = (
        rows[column].to_numpy() == 1 for column in ("predicted", "toxic")
    )
    assert predicted[is_toxic].mean() > 0.88 and predicted[~is_toxic].mean() < 0.01
