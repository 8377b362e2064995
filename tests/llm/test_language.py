import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    random_text,
    table,
)
from triplake.llm import queries
from triplake.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        "en": "the thing was singing and walking tie",
        "de": "die zeitung und die meinung",
        None: "the the",
    }
    rows = [(0, text, lang, "web", 0) for lang, text in texts.items()] + [
        (1, "xung", "en", "web", 0)
    ]
    return train_language_model(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))


def predict_languages(spark, model, *texts):
    return [
        row.lang_pred
        for row in sorted(
            identify_languages(documents(spark, list(texts)), model).collect()
        )
    ]


def test_known_words_take_precedence_over_ngrams(spark, model):
    assert predict_languages(spark, model, "XUNG", "ordnung", "running", "Die!") == [
        "en",
        "de",
        "en",
        "de",
    ]


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    assert predict_languages(spark, model, "qzq", "qwq") == ["de", "en"]


def test_texts_without_letters_are_undetermined_and_unknown_letters_score_equally(
    spark, model
):
    rows = sorted(
        identify_languages(
            documents(spark, [None, "", "12 ?! \u0301", "中文"]), model
        ).collect()
    )
    assert [row[1:] for row in rows] == [("und", 0.0)] * 3 + [("de", 0.5)]


def features(word, size):
    padded = f" {word} "
    ngrams = (padded[start : start + size] for start in range(len(padded) - size + 1))
    return [ngram for ngram in ngrams if ngram != " "] if size else [word]


def predict_by_brute_force(train_texts, text):
    """Return the predicted language and its normalized score from raw word (size 0) and n-gram counts."""
    counts = {
        (lang, size): Counter(
            term for word in words.split() for term in features(word, size)
        )
        for lang, words in train_texts.items()
        for size in range(5)
    }
    scores = dict.fromkeys(sorted(train_texts), 0.0)
    for word in text.split():
        for size in (0, 4, 3, 2, 1):
            if known_terms := [
                term
                for term in features(word, size)
                if any(term in counts[lang, size] for lang in scores)
            ]:
                floor = 0.1 / max(counts[lang, size].total() for lang in scores)
                for lang in scores:
                    freqs = (
                        counts[lang, size][term] / counts[lang, size].total()
                        for term in known_terms
                    )
                    scores[lang] += np.mean(
                        [math.log10(freq or floor) for freq in freqs]
                    )
                break
    best = max(scores, key=scores.get)
    return best, 1 / sum(
        10 ** ((score - scores[best]) / math.sqrt(len(text.split())))
        for score in scores.values()
    )


def test_predictions_use_full_vocabulary_regardless_of_broadcast_limit(spark, request):
    train_texts = {
        "aa": random_text(1, 400, "abcde"),
        "bb": random_text(2, 300, "bcdef"),
        "cc": random_text(3, 200, "abcdef"),
    }
    docs = spark.createDataFrame(
        [(0, text, lang, "web", 0) for lang, text in train_texts.items()],
        DOCUMENTS_SCHEMA,
    )
    texts = [random_text(seed, 6, "abcdefg") for seed in range(4, 24)]
    texts += [
        " ".join(text.split()[:2]) + " gabg gabg" for text in train_texts.values()
    ]
    texts += [random_text(30, 20_000, "abcdef").replace(" ", ""), "a" * 32 + "f"]

    def train_and_predict(max_frequent):
        model = train_language_model(docs, max_frequent=max_frequent)
        return [
            row[1:]
            for row in sorted(
                identify_languages(documents(spark, texts), model).collect()
            )
        ]

    broadcast_result = train_and_predict(10_000)
    expected = [predict_by_brute_force(train_texts, text) for text in texts]
    assert broadcast_result == [
        (lang, pytest.approx(score, abs=0.005)) for lang, score in expected
    ]
    request.getfixturevalue("nothing_fits_broadcast")
    assert train_and_predict(3) == broadcast_result


def test_handles_edge_case_rows_and_empty_input(odd, no_documents):
    model = train_language_model(odd)
    assert identify_languages(odd, model).count() == odd.count()
    filtered_df = filter_by_language_score(odd, model)
    assert filtered_df.columns == odd.columns
    assert {(row.doc_id, row.score) for row in filtered_df.collect()} == {
        (doc_id, "mine") for doc_id in (0, 5, 6, 7, 8, None)
    }
    assert identify_languages(no_documents, model).count() == 0
    empty_model = train_language_model(no_documents)
    assert {
        row.lang_pred for row in identify_languages(odd, empty_model).collect()
    } == {"und"}


def test_query_is_accurate_on_held_out_documents(spark, sample):
    result = collect_by_id(queries.language_identification(spark, str(sample)))
    docs = table(sample, "documents")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in result.items()
    )
    assert all(0 <= row.score <= 1 for row in result.values())
    held_out = [
        (result[doc["doc_id"]], doc["lang"])
        for doc in docs
        if result[doc["doc_id"]].held_out
    ]
    assert np.mean([row.lang_pred == lang for row, lang in held_out]) > 0.97
