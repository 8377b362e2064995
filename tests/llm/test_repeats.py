import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    random_text,
    table,
)
from triplake.llm import queries, repeats
from triplake.llm.repeats import remove_repeats, repeat_groups, strip_repeats
from triplake.llm.suffix_array import Fragment, maximal_repeats


def removal_by_brute_force(texts, length):
    """Return the removed spans and the remaining bytes for each text."""
    encoded_docs = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(doc[pos : pos + length])
        for doc in encoded_docs
        for pos in range(len(doc) - length + 1)
    )
    results = []
    for doc in encoded_docs:
        mask = bytearray(len(doc))
        for pos in range(len(doc) - length + 1):
            if window_counts[hash(doc[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, is_removed in zip(doc, mask) if not is_removed),
            )
        )
    return results


def word_repeats_by_brute_force(texts, n):
    """Return, for each text, the byte spans of word n-grams that occur more than once in the corpus."""
    word_matches = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    tokens = [[match[0] for match in doc] for doc in word_matches]
    ngram_hashes = [
        [hash(tuple(doc[pos : pos + n])) for pos in range(len(doc) - n + 1)]
        for doc in tokens
    ]
    ngram_counts = Counter(ngram for doc in ngram_hashes for ngram in doc)
    repeat_starts = [
        [pos for pos, ngram in enumerate(doc) if ngram_counts[ngram] > 1]
        for doc in ngram_hashes
    ]
    return [
        [(doc[pos].start(), doc[pos + n - 1].end()) for pos in starts]
        for doc, starts in zip(word_matches, repeat_starts)
    ]


def to_removal_tuples(rows):
    return [(list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


def test_interval_scan_finds_each_maximal_repeat_with_all_occurrences():
    rng = random.Random(2)
    for _ in range(300):
        contexts = sorted(
            {
                tuple("".join(rng.choices("ab", k=rng.randint(0, 4))) for _ in "lr")
                for _ in range(5)
            }
        )
        fragments = [
            Fragment(f"{prefix}ANCHOR{suffix}".encode(), len(prefix), rng.randint(1, 2))
            for prefix, suffix in contexts
        ]
        occurrences_by_content = defaultdict(list)
        for index, (data, _, copies) in enumerate(fragments):
            for start in range(len(data)):
                for end in range(start + 10, len(data) + 1):
                    for copy in range(copies):
                        neighbors = data[start - 1] if start else (index, copy), data[
                            end : end + 1
                        ] or (index, copy)
                        occurrences_by_content[data[start:end]].append(
                            (index, start, *neighbors)
                        )
        expected = {
            content: {entry[:2] for entry in occurrences}
            for content, occurrences in occurrences_by_content.items()
            if len({entry[2] for entry in occurrences}) > 1
            and len({entry[3] for entry in occurrences}) > 1
        }
        actual = list(maximal_repeats(fragments, 10))
        assert {
            content: set(occurrences) for content, occurrences in actual
        } == expected and len(actual) == len(expected)


@pytest.mark.parametrize(
    "max_fragments, broadcast", [(256, True), (1, True), (3, False)]
)
def test_removal_matches_brute_force_across_fragment_limits_and_join_strategies(
    spark, request, max_fragments, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(max_fragments)
    passages = [random_text(seed, rng.randint(5, 30), "abé") for seed in range(6)] + [
        "ab" * 45,
        "z" * 51,
    ]
    texts = [
        "".join(
            rng.choice(passages)[rng.randint(0, 9) :] + random_text(rng.random(), 2)
            for _ in range(rng.randint(0, 4))
        )
        for _ in range(60)
    ]
    texts += [
        random_text(9, 15_000) + passages[0] + random_text(10, 15_000),
        "q" * 50,
        "r" * 51,
        texts[0],
    ]
    rows = sorted(remove_repeats(documents(spark, texts), 50, max_fragments).collect())
    assert to_removal_tuples(rows) == removal_by_brute_force(texts, 50)


@pytest.mark.parametrize("max_fragments", [256, 1])
def test_combined_byte_and_word_search_matches_brute_force(spark, max_fragments):
    rng = random.Random(max_fragments)
    passages = [random_text(seed, 40, "ab").split() for seed in range(4)] + [
        ["x", "y"] * 20
    ]
    word_lists = [
        [word for _ in range(3) for word in rng.choice(passages)[rng.randint(0, 35) :]]
        for _ in range(25)
    ]
    texts = [
        "".join(word + rng.choice([*" " * 9, "\n", "  "]) for word in words) + "."
        for words in word_lists
    ]
    texts += [None, "z " * 12, "w " * 13 + "."]
    expected = {}
    for doc_id, text in enumerate(texts):
        spans = (
            removal_by_brute_force(texts, 90)[doc_id][0]
            + word_repeats_by_brute_force(texts, 12)[doc_id]
        )
        removed_positions = {pos for span in spans for pos in range(*span)}
        expected[doc_id] = text and "".join(
            char for pos, char in enumerate(text) if pos not in removed_positions
        )
    stripped_df = strip_repeats(
        documents(spark, texts), 90, max_fragments, min_words=12
    ).select("doc_id", "text")
    assert dict(stripped_df.collect()) == {
        n: text for n, text in expected.items() if text is None or text.strip()
    }


def test_periodic_text_produces_few_fragment_rows():
    text = b"=" * 200_000 + b" ab" * 70_000
    batch = pa.record_batch(
        {"source_a": [0], "source_b": [0], "copies": [1], "data": [text]}
    )
    assert (
        sum(
            len(columns[0])
            for columns in repeats._fragment_batches(
                repeats._SearchConfig(400, 256, 51), 0, [batch]
            )
        )
        < 40
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(1, 200)
    rows = remove_repeats(
        documents(spark, [text[:399], text[399:798], text[:798]])
    ).collect()
    assert [row.spans for row in rows] == [[], [], []]


@pytest.mark.parametrize("max_fragments", [256, 2])
def test_long_passage_forms_one_group_with_all_occurrences(spark, max_fragments):
    long_passage = random_text(1, 900)[:3000]
    short_passage = random_text(2, 200)[:400]
    texts = [
        f"{'<' * doc_id}{chr(65 + doc_id)}{long_passage}{doc_id}" for doc_id in range(5)
    ] + [f"{short_passage}|{short_passage}"]
    groups = defaultdict(list)
    for row in sorted(
        repeat_groups(documents(spark, texts), max_fragments=max_fragments).collect()
    ):
        groups[row.repeat_id].append(row[1:])
    assert sorted(groups.values()) == [
        [(n, n + 1, 3000) for n in range(5)],
        [(5, 0, 400), (5, 401, 400)],
    ]


def test_groups_have_identical_content_and_cover_every_repeated_window(spark):
    rng = random.Random(4)
    passages = [random_text(seed, 40, "ab") for seed in range(3)] + ["xy" * 60]
    texts = [
        "".join(rng.choice(passages)[rng.randint(0, 60) :] for _ in range(3))
        for _ in range(12)
    ]
    contents = defaultdict(set)
    covered = [set() for _ in texts]
    for repeat_id, doc_id, start, length in repeat_groups(
        documents(spark, texts), 50
    ).collect():
        contents[repeat_id].add(texts[doc_id][start : start + length])
        covered[doc_id].update(range(start, start + length))
    assert all(len(content) == 1 for content in contents.values())
    expected = [
        {pos for span in spans for pos in range(*span)}
        for spans, _ in removal_by_brute_force(texts, 50)
    ]
    assert covered == expected


def test_strip_repeats_respects_character_boundaries_and_drops_blank_results(spark):
    passage = random_text(1, 100)
    texts = [
        f"one é{passage}ä two",
        f"three ©{passage}ö four",
        f" {passage}\n",
        "untouched \ufffd",
        None,
    ]
    text_by_id = {
        doc_id: row.text
        for doc_id, row in collect_by_id(strip_repeats(documents(spark, texts))).items()
    }
    assert text_by_id == {0: "one  two", 1: "three  four", 3: texts[3], 4: None}


def test_removal_handles_edge_case_rows_and_empty_tables(odd, no_documents):
    expected = removal_by_brute_force([row[1] for row in make_edge_case_rows()], 400)
    assert sorted(to_removal_tuples(remove_repeats(odd).collect())) == sorted(expected)
    stripped_df = strip_repeats(odd)
    assert stripped_df.columns == odd.columns and stripped_df.count() == odd.count() - 3
    assert remove_repeats(no_documents).count() == 0


def test_repeat_groups_handles_edge_case_rows_and_empty_tables(odd, no_documents):
    groups_df = repeat_groups(
        odd.filter("doc_id IS DISTINCT FROM 7").selectExpr(
            "*", "1 AS start", "2 AS repeat_id"
        )
    )
    assert [row[1:] for row in groups_df.collect()] == [
        (0, 0, len(make_edge_case_rows()[0][1]))
    ]
    assert repeat_groups(no_documents).count() == 0


def test_query_matches_brute_force(spark, sample):
    docs = table(sample, "documents")
    result = collect_by_id(queries.repeated_passages(spark, str(sample)))
    texts = [doc["text"] for doc in docs]
    word_repeats = word_repeats_by_brute_force(texts, 51)
    for doc, (spans, remaining), word_spans in zip(
        docs, removal_by_brute_force(texts, 400), word_repeats
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        assert result[doc["doc_id"]][1:] == (
            size,
            size - len(remaining),
            len(spans),
            digest,
            bool(spans or word_spans),
        )
    assert any(
        row.has_repeated_passage and not row.n_removed for row in result.values()
    )
