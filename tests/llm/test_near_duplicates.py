import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_colliding_words,
    documents,
    replace_words,
    random_text,
    table,
)
from triplake.llm import near_duplicates, prefix_filter, queries
from triplake.llm.bag_minhash import Bag, compute_signatures
from triplake.llm.components import connected_components
from triplake.llm.hashing import mix64
from triplake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)


def classes_by_brute_force(texts):
    tokenized = [(text or "").lower().split() for text in texts]
    bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    inverted_index = defaultdict(list)
    for doc_id, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    roots = list(range(len(texts)))
    groups = set(map(tuple, inverted_index.values()))
    for left, right in {
        pair for group in groups for pair in itertools.combinations(group, 2)
    }:
        if (
            5 * (bags[left] & bags[right]).total()
            >= 4 * (bags[left] | bags[right]).total()
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def collect_class_ids(docs, config=SimilarityConfig()):
    return [
        row.class_id
        for _, row in sorted(
            collect_by_id(near_duplicate_classes(docs, config)).items()
        )
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [3]),
        ([5, 1, 0], [7, 1, 2]),
        ([1000, 3], [640, 200]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    one, other, estimates = np.array(one), np.array(other), []
    for trial in range(40):
        elements = mix64(
            np.arange(len(one), dtype=np.uint64) + np.uint64(1000 * trial + 1)
        )
        sig_a, sig_b = compute_signatures(
            [
                Bag(elements[weights > 0], weights[weights > 0])
                for weights in (one, other)
            ],
            256,
        )
        estimates.append(np.mean(sig_a == sig_b))
    assert np.mean(estimates) == pytest.approx(
        np.minimum(one, other).sum() / np.maximum(one, other).sum(), abs=0.02
    )


def test_signatures_are_independent_of_batching():
    bags = [
        Bag(mix64(np.arange(1, size + 1, dtype=np.uint64)), np.arange(1, size + 1))
        for size in (1, 7, 300)
    ]
    assert (
        compute_signatures(bags, 128)
        == np.vstack([compute_signatures([bag], 128) for bag in bags])
    ).all()


def test_clustering_is_transitive_and_respects_weights_and_threshold(spark):
    base = random_text(1, 104)
    phrase = random_text(2, 12)
    texts = [
        base,
        replace_words(base, 20, 50),
        replace_words(replace_words(base, 20, 50), 30, 70),
        replace_words(base, 10, 40, 60, 90),
        base.upper().replace(" ", " \n"),
        " ".join([phrase] * 3),
        " ".join([phrase] * 9),
        " ".join([phrase] * 10),
    ]
    assert (
        collect_class_ids(documents(spark, texts))
        == classes_by_brute_force(texts)
        == [0, 0, 0, 3, 0, 5, 6, 6]
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_groups_exceeding_block_size_match_brute_force(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(5)
    base = random_text(1, 100)
    passage = random_text(2, 150)
    texts = [
        replace_words(base, *rng.sample(range(0, 100, 7), rng.randint(1, 5)))
        for _ in range(70)
    ]
    texts += [
        f"{passage} {random_text(i + 10, rng.choice([18, 22, 45]))}" for i in range(40)
    ]
    expected = classes_by_brute_force(texts)
    assert 10 < len(set(expected)) < 90
    assert (
        collect_class_ids(documents(spark, texts), SimilarityConfig(block_bytes=12_000))
        == expected
    )


def test_boilerplate_is_never_compared_across_blocks(spark, monkeypatch):
    # Near-duplicate pairs whose similarity to other pairs is just below the threshold, plus documents that match only
    # the standalone copy of their boilerplate.
    boilerplate_a = random_text(1, 150)
    boilerplate_b = random_text(2, 150)
    pages = [f"{boilerplate_a} {random_text(10 + i, 25)}" for i in range(60)]
    texts = pages + [f"{page} reprinted" for page in pages]
    texts += [f"{boilerplate_b} {random_text(100 + i, 25)}" for i in range(80)] + [
        boilerplate_b
    ]
    verify = near_duplicates._verified_links
    verify_inputs = []
    monkeypatch.setattr(
        near_duplicates,
        "_verified_links",
        lambda *args: verify_inputs.append(args[0]) or verify(*args),
    )

    expected = classes_by_brute_force(texts)
    assert len(set(expected)) == 61
    assert (
        collect_class_ids(documents(spark, texts), SimilarityConfig(block_bytes=12_000))
        == expected
    )
    _, second_pass_df = verify_inputs
    assert second_pass_df.count() < 1.2 * len(texts)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_prefix_filter_groups_similar_sets_from_different_classes(spark, threshold):
    rng = random.Random(3)
    sets = [
        {100 * (doc_id // 4) + x for x in rng.sample(range(11), rng.randint(5, 10))}
        for doc_id in range(600)
    ]
    rows = [
        (doc_id, doc_id // 2, 0, len(elements), x)
        for doc_id, elements in enumerate(sets)
        for x in elements
    ]
    elements_df = spark.createDataFrame(
        rows, "doc_id long, root long, version long, size long, element long"
    )
    family_by_id = dict(prefix_filter.assign_families(elements_df, threshold).collect())

    pairs = [
        (i, j)
        for i, j in itertools.combinations(range(len(sets)), 2)
        if i // 2 != j // 2
    ]
    jaccard = {
        (i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in pairs
    }
    assert threshold in jaccard.values() and len(family_by_id) < len(sets)
    assert all(
        family_by_id[i] == family_by_id[j]
        for (i, j), score in jaccard.items()
        if score >= threshold
    )


def test_connected_components_on_long_shuffled_chain(spark):
    nodes = random.Random(1).sample(range(1, 200), 199)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (500, 500), (301, 300)], "a long, b long"
    )
    components = connected_components(edges_df)
    assert dict(components.collect()) == {301: 300} | dict.fromkeys(range(2, 200), 1)
    assert (
        components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20
    )


def test_rejects_lsh_bands_that_would_miss_similar_pairs():
    with pytest.raises(ValueError, match="miss similar pairs"):
        SimilarityConfig(bands=4, band_rows=16).least_shared_bands()


def test_handles_edge_case_rows_and_empty_input(
    odd, no_documents, nothing_fits_broadcast
):
    assert collect_class_ids(odd) == [0, 1, 1, 1, 4, 5, 6, 7, 8]
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 1, 4, 5, 6, 7, 8, None]
    )
    assert (
        near_duplicate_classes(no_documents).count()
        == drop_near_duplicates(no_documents).count()
        == 0
    )


def test_query_matches_brute_force(spark, sample):
    docs = sorted(table(sample, "documents"), key=lambda doc: doc["doc_id"])
    result = collect_by_id(queries.near_duplicate_classes(spark, str(sample)))
    expected = [
        docs[root]["doc_id"]
        for root in classes_by_brute_force([doc["text"] for doc in docs])
    ]
    assert [result[doc["doc_id"]].class_id for doc in docs] == expected
    assert all(
        row.is_duplicate == (row.class_id != row.doc_id) for row in result.values()
    )


def test_collision_prone_words_are_not_flagged_as_duplicates(spark):
    assert (
        near_duplicate_classes(documents(spark, list(make_colliding_words())))
        .filter("is_duplicate")
        .isEmpty()
    )
