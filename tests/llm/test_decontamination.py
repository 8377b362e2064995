import random

import pytest
import regex

from tests.llm.corpus import collect_by_id, documents, replace_words, random_text, table
from triplake.llm import queries
from triplake.llm.decontamination import (
    SpacedSeedConfig,
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)

BENCHMARK_ITEM = random_text(100, 13)


def make_benchmark_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def tokenize(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def overlaps_by_brute_force(doc, item, config=SpacedSeedConfig()):
    window = min(config.window, len(item))
    if (max_mismatches := config.tolerance(window)) < 0:
        return False
    padded = [None] * window + doc + [None] * window
    return any(
        sum(
            a != b
            for a, b in zip(
                item[start : start + window], padded[offset : offset + window]
            )
        )
        <= max_mismatches
        for start in range(len(item) - window + 1)
        for offset in range(len(padded) - window + 1)
    )


def test_matching_tolerates_at_most_two_substitutions(spark):
    pairs = [(i, j) for i in range(13) for j in range(i)]
    texts = [
        f"{random_text(n, 9)} {replace_words(BENCHMARK_ITEM, *pair)} {random_text(-n, 5)}"
        for n, pair in enumerate(pairs, 1)
    ]
    texts += [
        replace_words(BENCHMARK_ITEM, 0, 1, 2),
        replace_words(BENCHMARK_ITEM, 3, 6, 12),
    ]
    flagged = collect_by_id(
        flag_contaminated(
            documents(spark, texts), make_benchmark_df(spark, BENCHMARK_ITEM)
        )
    )
    assert [flagged[n].contaminated for n in range(len(texts))] == [True] * len(
        pairs
    ) + [False, False]


@pytest.mark.parametrize("broadcast", [True, False])
def test_overlaps_match_brute_force_on_small_vocabulary(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(7)
    items = [
        " ".join(rng.choices("ab", k=size)) for size in (3, 7, 9, 11, 12, 13, 14, 20)
    ]
    texts = [
        " ".join(rng.choices("aaaabbbbc", k=rng.randint(0, 60))) for _ in range(60)
    ]
    overlaps = benchmark_overlaps(
        documents(spark, texts), make_benchmark_df(spark, *items)
    ).collect()
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(items)
        if overlaps_by_brute_force(tokenize(text), tokenize(question))
    }
    assert {(row.doc_id, row.item_id) for row in overlaps} == expected
    assert 20 < len(expected) < 300


def test_overlap_reports_offsets_and_ignores_case_and_punctuation(spark):
    item = random_text(101, 30)
    text = f"{random_text(1, 10)} " + ", ".join(item.upper().split()[:20])
    (row,) = benchmark_overlaps(
        documents(spark, [text]), make_benchmark_df(spark, item)
    ).collect()
    assert (row.doc_start, row.item_start, row.n_tokens) == (10, 0, 22)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeedConfig(masks=("######",))


def test_handles_edge_case_rows_and_empty_input(spark, odd, no_documents):
    benchmark_df = make_benchmark_df(
        spark,
        None,
        "",
        "too short",
        random_text(4, 20),
        random_text(3, 20),
        random_text(3, 20),
    )
    flagged = flag_contaminated(odd, benchmark_df).collect()
    assert len(flagged) == odd.count()
    assert {
        (row.doc_id, tuple(row.item_ids)) for row in flagged if row.contaminated
    } == {(None, (3,)), (5, (4, 5))}
    clean_df = drop_contaminated(odd, benchmark_df)
    assert clean_df.columns == odd.columns and clean_df.count() == odd.count() - 3
    assert flag_contaminated(no_documents, benchmark_df).count() == 0
    assert drop_contaminated(odd, benchmark_df.limit(0)).count() == odd.count()


def test_query_flags_all_exact_matches_without_python_udfs(spark, sample):
    result = queries.benchmark_decontamination(spark, str(sample))
    items = [" ".join(tokenize(row["text"])) for row in table(sample, "benchmark")]
    doc_tokens = {
        row["doc_id"]: tokenize(row["text"]) for row in table(sample, "documents")
    }
    exact_match_ids = {
        doc_id
        for doc_id, words in doc_tokens.items()
        if any(item in " ".join(words) for item in items)
    }
    flagged = {
        doc_id: row.item_ids
        for doc_id, row in collect_by_id(result).items()
        if row.contaminated
    }
    assert exact_match_ids and exact_match_ids <= set(flagged)
    for doc_id in set(flagged) - exact_match_ids:
        assert overlaps_by_brute_force(
            doc_tokens[doc_id], items[flagged[doc_id][0]].split()
        )
    assert not regex.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


def test_items_shorter_than_masks_require_full_match(spark):
    items = [random_text(200 + size, size) for size in range(1, 7)]
    texts = [
        f"{random_text(1, 9)} {item.upper()}, {random_text(2, 9)}" for item in items
    ]
    texts += [
        items[2],
        replace_words(items[5], 3),
        items[5].rsplit(" ", 1)[0],
        "?!",
        None,
    ]
    docs = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, *items, "?!")
    expected = [[0], [1], [2], [3], [4], [5], [2], [], [], [], []]
    flagged = sorted(
        flag_contaminated(
            docs, benchmark_df, SpacedSeedConfig(short_items_count=True)
        ).collect()
    )
    assert (
        [row.item_ids for row in flagged]
        == [row.short_item_ids for row in flagged]
        == expected
    )
    flagged = sorted(flag_contaminated(docs, benchmark_df).collect())
    assert [row.short_item_ids for row in flagged] == expected and not any(
        row.contaminated for row in flagged
    )
    assert drop_contaminated(docs, benchmark_df).count() == len(texts)


def test_scripts_without_spaces_are_tokenized_by_character(spark):
    # A synthetic benchmark question in Chinese.
    item = "一列火车每小时行驶八十公里那么三个小时以后它走了多远"
    texts = [f"请看abc{item}请回答", item.replace("八", "九"), item[:10]]
    overlaps = benchmark_overlaps(
        documents(spark, texts), make_benchmark_df(spark, item)
    ).collect()
    assert sorted((row.doc_id, row.doc_start, row.n_tokens) for row in overlaps) == [
        (0, 3, len(item)),
        (1, 0, len(item)),
    ]
