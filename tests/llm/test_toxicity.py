"""Test the toxicity classifier's gradients, held-out accuracy and per-language thresholds."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellweave.llm import queries, text_cnn, toxicity
from cellweave.llm.text_cnn import TextCnnConfig, TextCnn
from cellweave.llm.toxicity import (
    SampleLimits,
    calibrate,
    drop_toxic,
    fit_classifier,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_random_text,
    load_sample_rows,
)

# Made-up insults.
TOXIC_WORDS = ("grolk", "snarfle", "blemp")


def labels(spark, rows):
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
    return spark.createDataFrame(
        pa.table([*columns, columns[0]], ["doc_id", "toxic", "score"])
    )


def make_text_with_phrases(seed, phrases):
    words = make_random_text(seed, 40).split()
    rng = random.Random(seed)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_random_network():
    rng = np.random.default_rng(0)
    network = TextCnn(TextCnnConfig(table_bits=10), rng)
    network.table[:] = rng.normal(0, 0.1, network.table.shape)
    network.readout[:], network.offset[:] = rng.normal(0, 0.2, network.readout.shape), 0
    return network


def test_gradients_match_finite_differences():
    network = make_random_network()
    [rows] = network.design.table_rows(pa.array([make_random_text(0, 8)]))
    dense_grads, sparse_indices, sparse_grads = network.gradients(rows, 1)
    embedding_grad = np.zeros(network.table.shape)
    np.add.at(embedding_grad, sparse_indices, sparse_grads)
    for weights, gradient in zip(
        [*network.dense, network.table], [*dense_grads, embedding_grad], strict=True
    ):
        direction = gradient / np.linalg.norm(gradient)
        initial_weights = weights.copy()
        losses = []
        for step in (1e-3, -1e-3, 0):
            weights[:] = initial_weights + step * direction
            losses.append(
                -np.log(network(pa.array([make_random_text(0, 8)]))[0].as_py())
            )
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )


@pytest.mark.parametrize("words_at_once", [7, 100])
def test_smooth_gradients_match_finite_differences(monkeypatch, words_at_once):
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", words_at_once)
    network = make_random_network()
    [rows] = network.design.table_rows(pa.array([make_random_text(0, 30)]))

    def compute_loss():
        embeddings = np.pad(
            network.table[rows].sum(axis=0, dtype=float), [(0, 2), (0, 0)]
        )
        activations = np.array(
            [network.filters @ embeddings[i : i + 3].ravel() for i in range(30)]
        )
        smooth_maxima = np.log(
            np.exp(network.design.sharpness * activations).sum(axis=0)
        )
        return np.logaddexp(0, 5 - smooth_maxima.mean())

    (filter_grad, _), word_grads = network.smooth_gradients(rows, 1, -5)
    embedding_grad = np.zeros(network.table.shape)
    np.add.at(embedding_grad, rows.ravel(), np.tile(word_grads, (len(rows), 1)))
    for weights, gradient in (
        (network.filters, filter_grad),
        (network.table, embedding_grad),
    ):
        direction = gradient / np.linalg.norm(gradient)
        initial_weights = weights.copy()
        losses = []
        for step in (1e-3, -1e-3, 0):
            weights[:] = initial_weights + step * direction
            losses.append(compute_loss())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.01
        )


def test_ranking_depends_only_on_gradient_updates():
    y_true = np.arange(300) % 2
    texts = pa.array(
        [make_text_with_phrases(i, TOXIC_WORDS[: 2 * y]) for i, y in enumerate(y_true)]
    )
    rows = TextCnnConfig().table_rows(texts[:200])
    frozen_config = TextCnnConfig(smooth_rate=0, embedding_rate=0)
    assert (
        len(text_cnn.train(rows, y_true[:200], frozen_config)(texts[200:]).unique())
        == 1
    )
    scores = text_cnn.train(rows, y_true[:200], TextCnnConfig())(texts[200:]).to_numpy()
    assert ((scores >= 0.5) == y_true[200:]).all()


@pytest.mark.parametrize("truth", [(0, 0, 0), (1, 1, 1), (1, 0, 0)])
def test_training_handles_single_class_labels_and_empty_texts(truth):
    texts = pa.array(["", None, make_random_text(3, 20)])
    scores = text_cnn.train(
        TextCnnConfig().table_rows(texts), np.array(truth), TextCnnConfig()
    )(texts)
    assert all(0 < score < 1 for score in scores.to_pylist())


def test_chunked_pooling_matches_single_pass_pooling(monkeypatch):
    network = make_random_network()
    texts = pa.array([make_random_text(1, 500), "one", "", None])
    expected = network(texts).to_pylist()
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", 7)
    assert network(texts).to_pylist() == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("n_words", [0, 1, 2, 40])
def test_scores_match_naive_forward_pass(n_words):
    network = make_random_network()
    texts = pa.array([make_random_text(2, n_words)])
    config, logit = network.design, network.offset[0]
    embeddings = [
        sum(network.table[row] for row in word)
        for word in config.table_rows(texts)[0].T
    ]
    for filter_idx, weights in enumerate(network.filters):
        kernel = weights.reshape(-1, config.dimensions)[
            : config.widths[filter_idx // 6]
        ]
        activations = [
            sum(map(np.dot, kernel, embeddings[pos:])) for pos in range(n_words)
        ]
        for activation, weight in zip(
            sorted(activations)[::-1], network.readout[filter_idx], strict=False
        ):
            logit += weight * max(activation + network.biases[filter_idx], 0)
    assert network(texts)[0].as_py() == pytest.approx(
        1 / (1 + np.exp(-logit)), rel=1e-5
    )


def test_training_stops_early_when_validation_loss_increases(monkeypatch):
    epochs, original_epochs = [], text_cnn._epochs
    monkeypatch.setattr(
        text_cnn,
        "_epochs",
        lambda *args: (epochs.append(1) or n for n in original_epochs(*args)),
    )
    config = TextCnnConfig(min_validation=10)
    noise_labels = np.arange(400) % 2
    text_cnn.train(
        config.table_rows(pa.array([make_random_text(i, 40) for i in range(400)])),
        noise_labels,
        config,
    )
    assert 1 < len(epochs) < config.max_epochs


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    y_true = np.arange(1400) % 2
    texts = pa.array(
        [
            make_text_with_phrases(i, ["go away"] if y else ["away go"])
            for i, y in enumerate(y_true)
        ]
    )
    network = text_cnn.train(
        TextCnnConfig().table_rows(texts[:1000]), y_true[:1000], TextCnnConfig()
    )
    assert np.mean((network(texts[1000:]).to_numpy() >= 0.5) == y_true[1000:]) > 0.9


def test_learns_recurring_stem_from_four_toxic_texts():
    def make_text(doc_id, is_toxic):
        word_forms = (
            [f"snarfle{doc_id}{suffix}" for suffix in "abc"] if is_toxic else []
        )
        rare_words = [f"{doc_id:03}{pos:03}" for pos in range(200)]
        return make_text_with_phrases(doc_id, [*word_forms, *rare_words])

    y_true = np.r_[np.arange(60) < 4, np.arange(40) % 2]
    texts = pa.array(
        [make_text(doc_id, is_toxic) for doc_id, is_toxic in enumerate(y_true)]
    )
    network = text_cnn.train(
        TextCnnConfig().table_rows(texts[:60]), y_true[:60], TextCnnConfig()
    )
    assert ((network(texts[60:]).to_numpy() >= 0.5) == y_true[60:]).all()


def test_calibrates_threshold_per_language(spark):
    score_ranges = {"low": (0.1, 0.3), "high": (0.755, 0.9), "wide": (0.1, 0.9)}
    rows = [
        (lang, scores[i % 2], i % 2)
        for lang, scores in score_ranges.items()
        for i in range(60)
    ]
    rows = [
        (i, *row) for i, row in enumerate([*rows, ("rare", 0.2, 1), ("rare", 0.1, 0)])
    ]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds = dict(calibrate(scored_df.drop("toxic"), scored_df).collect())
    assert thresholds == pytest.approx({"low": 0.3, "high": 0.76, "wide": 0.5})


def test_drops_toxic_documents_and_keeps_clean_edge_cases(spark):
    texts = [
        make_text_with_phrases(i, random.Random(i).sample(TOXIC_WORDS, i % 2 * 2))
        for i in range(400)
    ]
    labels_df = labels(
        spark,
        [*((i, i % 2) for i in range(300)), (1, 1), (2, None), (None, 1), (-9, 1)],
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS, 500), (0, texts[0]), (None, texts[2])]
    toxic_rows = [
        (600, f"{make_random_text('long', 60_000)} grolk and snarfle"),
        (None, texts[1]),
        (3, texts[3]),
    ]
    rows = [*enumerate(texts), *clean_rows, *toxic_rows]
    docs = documents(
        spark, rows, lang=[("aa", "bb", None)[i % 3] for i in range(len(rows))]
    )
    filtered_df = drop_toxic(
        docs,
        labels_df,
        fit_classifier(docs, labels_df, SampleLimits(max_documents=120)),
    )
    assert filtered_df.dtypes == docs.dtypes
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        rows[:400:2] + clean_rows
    )


def test_scoring_handles_empty_labels_or_documents(spark):
    [row] = score_toxicity(
        documents(spark, [(1, "grolk")], lang=["aa"]), labels(spark, [])
    ).collect()
    assert 0 <= row.score < row.threshold == 0.5 and not row.rejected
    assert (
        score_toxicity(documents(spark, [], lang=[]), labels(spark, [(1, 1)])).collect()
        == []
    )


def test_no_label_leakage_between_training_calibration_and_held_out_sets(
    spark, tmp_path, monkeypatch
):
    texts = [make_text_with_phrases(i, TOXIC_WORDS[: i % 2 * 2]) for i in range(400)]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_ids = {i for i in range(400) if zlib.crc32(b"%d" % i) % 5 == 0}
    seen_ids = {}
    results = []

    def spy_on(name, func):
        def wrapper(docs, labels_df):
            seen_ids[name] = {row.doc_id for row in labels_df.collect()}
            return func(docs, labels_df)

        monkeypatch.setattr(toxicity, name, wrapper)

    spy_on("fit_classifier", fit_classifier)
    spy_on("calibrate", calibrate)
    for flipped_ids in (set(), held_out_ids):
        label_data = {
            "doc_id": range(400),
            "toxic": [(i + (i in flipped_ids)) % 2 for i in range(400)],
        }
        pq.write_table(pa.table(label_data), f"{tmp_path}/labels.parquet")
        results.append(sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()))
    assert results[0] == results[1]
    assert (
        seen_ids["calibrate"]
        == set(range(400)) - held_out_ids - seen_ids["fit_classifier"]
        != set()
    )


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    label_by_id = dict(load_sample_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in label_by_id]
    for prediction_col in ("predicted", "rejected"):
        y_pred, y_true = np.array(
            [(row[prediction_col], label_by_id[row.doc_id]) for row in held_out_rows]
        ).T
        assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.9
