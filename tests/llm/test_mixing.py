"""Tests for domain posteriors and the sampling rates fitted from them."""

import re
from unittest.mock import Mock

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import array, col, expr

from tallyfit.llm import jobs, mixing
from tallyfit.llm.domains import NUM_FEATURES, DomainClassifier
from tallyfit.llm.mixing import mix_to_targets
from tests.llm.cases import EDGE_CASE_ROWS, collect_sorted, prose, split, table

LABEL_SCHEMA = "doc_id bigint, domain string"
DOMAINS = ["news", "code", "verse", "unseen"]
SIZE_EXPRS = ("1 AS repeats", "1 + doc_id % 50 AS n_tokens")
TRUE_DOMAINS = {
    doc_id: DOMAINS[(doc_id % 10 > 5) + (doc_id % 10 > 7)] for doc_id in range(600)
}
ROWS = [
    *(
        (n, f"{prose(n, 5 + n % 40)} {f'{domain} ' * (n % 7 > 0)}")
        for n, domain in TRUE_DOMAINS.items()
    ),
    *EDGE_CASE_ROWS[:4],
    *EDGE_CASE_ROWS[5:],
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        *list(TRUE_DOMAINS.items())[:400],
        (0, "news"),
        (1, None),
        (2, "other"),
        (None, "code"),
    ]
    return DomainClassifier.fit(
        table(spark, ROWS), table(spark, labels, LABEL_SCHEMA), DOMAINS
    )


def arrays(mixture) -> tuple:
    rows = collect_sorted(mixture.rows, "n_tokens", "posteriors", "rate", "copies")
    tokens, posteriors, rates, copies = zip(*rows)
    return tuple(
        map(
            np.array,
            (tokens, [[*probs.values()] for probs in posteriors], rates, copies),
        )
    )


def test_expected_token_counts_match_targets(spark, classifier, capsys):
    weights = {"news": 3, "code": 4, "verse": 3, "unseen": 5}
    mixture = mix_to_targets(
        table(spark, ROWS), classifier, weights, total_tokens=10_000
    )
    tokens, posteriors, rates, copies = arrays(mixture)
    np.testing.assert_allclose(
        (rates * tokens) @ posteriors, [3_000, 4_000, 3_000, 0], atol=5
    )
    np.testing.assert_allclose(posteriors.sum(1), 1)
    assert tokens.sum() == sum(len(split(text)) for _, text in ROWS)
    assert (rates >= 0).all() and (rates[tokens == 0] == 0).all()
    assert (abs(copies - rates) < 1).all()
    assert (
        mixture.sample().count() == copies.sum() == pytest.approx(rates.sum(), rel=0.1)
    )

    predicted = dict(collect_sorted(mixture.rows, "doc_id", "domain"))
    assert all(predicted[n] == TRUE_DOMAINS[n] for n in range(400, 600) if n % 7 > 0)
    classifier.posteriors(table(spark, ROWS)).explain()
    mixture.sample().explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_infeasible_targets_use_least_squares_rates(spark, classifier, caplog):
    mixture = mix_to_targets(table(spark, ROWS), classifier, {"verse": 1}, max_rate=2)
    tokens, posteriors, rates, _ = arrays(mixture)
    target, best_rates = np.array([0, 0, tokens.sum()]), np.ones(len(tokens))
    probs = posteriors[:, :3]
    scale = np.maximum(tokens @ posteriors[:, :3], target)
    for _ in range(3_000):
        best_rates = np.clip(
            best_rates + probs @ ((target - (best_rates * tokens) @ probs) / scale),
            0,
            2,
        )
    loss, min_loss = (
        (((r * tokens) @ probs - target) ** 2 / scale).sum()
        for r in (rates, best_rates)
    )
    assert (
        rates.max() == 2
        and rates.min() == 0
        and loss == pytest.approx(min_loss, rel=0.01)
    )
    assert mixture.expected["verse"] < mixture.targets["verse"]
    assert not mixture.report()["verse"]["met"] and "tokens of verse" in caplog.text


def test_rare_domain_is_upsampled_to_target(spark, classifier, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_PER_TASK", 7)
    rows = [row for row in ROWS[:600] if TRUE_DOMAINS[row[0]] != "verse" or row[0] < 20]
    mixture = mix_to_targets(
        table(spark, rows), classifier, {"news": 1, "code": 1, "verse": 18}
    )
    tokens, posteriors, rates, copies = arrays(mixture)
    targets = tokens.sum() * np.array([0.05, 0.05, 0.9, 0])
    assert targets[2] > 20 * mixture.supply["verse"]
    np.testing.assert_allclose((rates * tokens) @ posteriors, targets, 0.005)
    assert all(stats["met"] for stats in mixture.report().values())
    sampled = collect_sorted(mixture.sample(), "doc_id", "copy")
    assert len(set(sampled)) == len(sampled) == copies.sum() and copies.max() > 20


def test_unclipped_rates_minimize_distance_from_uniform(spark, classifier):
    weights = {"news": 0.55, "code": 0.25, "verse": 0.2}
    mixture = mix_to_targets(table(spark, ROWS[:600]), classifier, weights)
    tokens, posteriors, rates, _ = arrays(mixture)
    probs = posteriors[:, :3]
    targets = tokens.sum() * np.array([*weights.values()])
    multipliers = np.linalg.solve(probs.T * tokens @ probs, targets - tokens @ probs)
    np.testing.assert_allclose(rates, 1 + probs @ multipliers, 1e-5)


def test_posteriors_match_softmax_of_distinct_word_weights(spark, classifier):
    feature_weights = {
        feature: weights for feature, *weights in classifier.extras.fillna(0).collect()
    }
    mixture = mix_to_targets(table(spark, ROWS), classifier, {"news": 1})
    for text, posteriors in collect_sorted(mixture.rows, "text", "posteriors"):
        features = [
            xxhash.xxh64_intdigest(w.encode(), 42) % NUM_FEATURES
            for w in set(split(text))
        ]
        weight_sum = sum(
            np.array(feature_weights.get(feature, 0)) / 2**20 for feature in features
        )
        logits = (
            classifier.priors + len(features) * np.array(classifier.shared) + weight_sum
        )
        np.testing.assert_allclose(
            [*posteriors.values()], np.exp(logits - np.logaddexp.reduce(logits))
        )


def test_overlapping_domains_converge_in_few_passes(spark, monkeypatch):
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id", "repeat('x ', 1 + id % 50) AS text"
    )

    class StubClassifier:
        domains = ["a", "b"]

        def posteriors(self, df, fields):
            prob_b = 0.005 + 0.9 * (col("doc_id") / 4_000) ** 4
            posteriors_col = array(1 - prob_b, prob_b).alias("posteriors")
            return df.select(*fields.key, *map(expr, SIZE_EXPRS), posteriors_col)

    token_sums_spy = Mock(wraps=mixing._token_sums)
    monkeypatch.setattr(mixing, "_token_sums", token_sums_spy)
    mixture = mix_to_targets(docs, StubClassifier(), {"a": 0.985, "b": 0.015})
    assert (
        mixture.expected == pytest.approx(mixture.targets, rel=0.005)
        and token_sums_spy.call_count < 20
    )


def test_rates_are_uniform_without_labels(spark):
    docs = table(spark, EDGE_CASE_ROWS)
    labels = table(spark, [], LABEL_SCHEMA)
    untrained = DomainClassifier.fit(docs, labels, ["a", "b"])
    tokens, posteriors, rates, _ = arrays(
        mix_to_targets(docs, untrained, {"a": 1, "b": 1})
    )
    assert (
        (posteriors == 0.5).all()
        and (rates == (tokens > 0)).all()
        and tokens.max() == 40_000
    )
    assert (
        mix_to_targets(table(spark, []), untrained, {"a": 1}).sample().collect() == []
    )


def test_mixing_rates_job(spark, corpus_dir, corpus):
    result = jobs.mixing_rates(spark, corpus_dir).toArrow().to_pandas()
    assert sorted(result.doc_id) == sorted(corpus.sql("FROM documents").df().doc_id)
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        share = (
            result.rate * result.n_tokens * result[f"p_{domain}"]
        ).sum() / result.n_tokens.sum()
        assert share == pytest.approx(weight, abs=0.005)
