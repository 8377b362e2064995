import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_colliding_words,
    documents,
    make_edge_case_rows,
    random_text,
    table,
)
from triplake.llm import queries
from triplake.llm.additive_model import (
    fit_additive_model,
    score_quality,
    train_quality_model,
)
from triplake.llm.decision_list import (
    apply_quality_rules,
    fit_decision_list,
    learn_quality_rules,
)
from triplake.llm.text_statistics import FEATURES, labelled_sample, text_statistics

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeat_positions) > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
        base_failed,
    )


def counts_of(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_rules_query_matches_reference_counts_and_predicts_labels(spark, sample):
    result = collect_by_id(queries.quality_rules(spark, str(sample)))
    for doc in table(sample, "documents"):
        row = result[doc["doc_id"]]
        assert counts_of(row) == compute_base_counts(doc["text"])
        assert row.kept == (not row.base_failed and row.rule is None)
    labelled_rows = [
        (result[label["doc_id"]], label["quality"]) for label in table(sample, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept == quality
                for row, quality in labelled_rows
                if not row.base_failed
            ]
        )
        > 0.95
    )
    assert any(row.rule and not row.base_failed for row in result.values())


def test_decision_list_recovers_conjunctions_despite_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    labels = (features[:, 0] > 0.9) | ((features[:, 1] < 0.3) & (features[:, 2] > 0.6))
    rules = fit_decision_list(
        features[:5000], labels[:5000] ^ (rng.random(5000) < 0.03), "abc"
    )
    held_out_df = spark.createDataFrame(
        features[5000:].tolist(), "a double, b double, c double"
    )
    rejected = [
        rule is not None
        for (rule,) in held_out_df.select(rules.rejecting_rule()).collect()
    ]
    assert np.mean(rejected == labels[5000:]) > 0.98
    assert 2 <= len(rules.rules) <= 4 and max(map(len, rules.rules)) <= 3


def test_decision_list_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(1)
    assert (
        fit_decision_list(rng.random((3000, 4)), rng.random(3000) < 0.15, "abcd").rules
        == ()
    )


def test_classifier_query_is_accurate_on_held_out_documents(spark, sample):
    result = collect_by_id(queries.quality_scores(spark, str(sample)))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labelled_rows = [
        (result[label["doc_id"]], label["quality"]) for label in table(sample, "labels")
    ]
    assert (
        np.mean(
            [row.predicted == quality for row, quality in labelled_rows if row.held_out]
        )
        > 0.9
    )


def test_pairwise_terms_learn_feature_interactions():
    rng = np.random.default_rng(2)
    features = rng.random((5000, 4))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)
    pairwise_model, baseline_model = (
        fit_additive_model(features[:4000], labels[:4000], n_pairs)
        for n_pairs in (1, 0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean((pairwise_model.probabilities(features[4000:]) > 0.5) == labels[4000:])
        > 0.95
    )
    assert (
        np.mean((baseline_model.probabilities(features[4000:]) > 0.5) == labels[4000:])
        < 0.6
    )


def test_labelled_sample_respects_row_limit(spark):
    docs = documents(spark, [random_text(seed, 30) for seed in range(40)])
    features, is_good = labelled_sample(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(400)]), 25
    )
    assert len(features) == len(is_good) == 25


def test_handles_edge_case_rows_and_empty_input(spark, odd, no_documents):
    all_labels_df = make_labels_df(
        spark, [(0, 1), (0, 0), (1, None), (None, 1), (5, 1), (6, 1), (7, 0), (99, 0)]
    )
    for labels_df in (all_labels_df, all_labels_df.limit(0)):
        rules, model = learn_quality_rules(odd, labels_df), train_quality_model(
            odd, labels_df
        )
        rule_results = apply_quality_rules(odd, rules).collect()
        assert sorted(map(counts_of, rule_results)) == sorted(
            compute_base_counts(row[1]) for row in make_edge_case_rows()
        )
        scores = [row.score for row in score_quality(odd, model).collect()]
        assert len(scores) == len(rule_results) and all(
            0 < score < 1 for score in scores
        )
    assert set(scores) == {0.5}
    assert (
        apply_quality_rules(no_documents, rules).count()
        == score_quality(no_documents, model).count()
        == 0
    )


def test_held_out_predictions_and_scores_match_reference_implementation(spark, sample):
    docs, labels_df = (
        queries.read_table(spark, str(sample), name) for name in ("documents", "labels")
    )
    features, is_good = labelled_sample(docs, labels_df.filter("doc_id % 3 != 0"), 1000)
    rules = fit_decision_list(features, ~is_good, FEATURES)
    model = fit_additive_model(features, is_good, pairs=3)
    held_out_df = docs.filter("doc_id % 3 = 0")
    rule_results = collect_by_id(apply_quality_rules(held_out_df, rules))
    scores = collect_by_id(score_quality(held_out_df, model))

    for doc_id, row in rule_results.items():
        matches = [
            all(
                (row[name] > threshold) == is_above
                for name, is_above, threshold in rule
            )
            for rule in rules.rules
        ]
        assert row.rule == next(
            (text for text, is_match in zip(rules.descriptions(), matches) if is_match),
            None,
        )
        assert row.kept == (not row.base_failed and not any(matches))
        logit = model.intercept
        for term in model.terms:
            bins = (
                sum(edge < row[FEATURES[i]] for edge in bin_edges)
                for i, bin_edges in zip(term.features, term.cuts)
            )
            logit += term.table[tuple(bins)]
        assert scores[doc_id].score == pytest.approx(1 / (1 + math.exp(-logit)))
    held_out = [
        label for label in table(sample, "labels") if label["doc_id"] in rule_results
    ]
    assert (
        rules.rules
        and np.mean(
            [
                rule_results[label["doc_id"]].kept == label["quality"]
                for label in held_out
            ]
        )
        > 0.9
    )


def test_collision_prone_words_are_not_counted_as_repeats(spark):
    text = " ".join(f"{word} {random_text(1, 7)}" for word in make_colliding_words())
    assert text_statistics(documents(spark, [text])).first().n_repeat_words == 0
