import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, make_edge_case_rows, table
from triplake.llm import queries
from triplake.llm.alignment import TokenizerConfig, align_tokens
from triplake.llm.bitmaps import CAPACITY, Bitmaps
from triplake.llm.bpe import Tokenizer, tokenizer_path
from triplake.llm.pair_index import BLOCK_DOCUMENTS, index_links
from triplake.llm.pieces import PieceModel

LINKS_SCHEMA = "doc_id long, links array<struct<a_id: int, b_id: int, count: int>>"


@pytest.fixture(scope="module")
def groups_of():
    """Return a function that aligns a text into (A ids, B ids) groups using the reference tokenizer libraries."""
    a = tokenizers.Tokenizer.from_file(str(tokenizer_path(queries.BYTE_TOKENIZER)))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=str(tokenizer_path(queries.PIECE_TOKENIZER)))
    b_vocab = [b.id_to_piece(piece).replace("▁", " ") for piece in range(len(b))]
    b_bytes = [
        bytes.fromhex(text[3:5]) if b.is_byte(piece) else text.encode()
        for piece, text in enumerate(b_vocab)
    ]

    def align_text(text):
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        if (
            not text
            or b"".join(b_bytes[piece] for piece in b_ids) != f" {text}".encode()
        ):
            return []
        # Tokens in A's vocabulary use one character per byte.
        a_ends = {
            end: n
            for n, end in enumerate(
                itertools.accumulate(len(a.id_to_token(i)) for i in a_ids), 1
            )
        }
        b_ends = enumerate(
            itertools.accumulate(len(b_bytes[piece]) for piece in b_ids), 1
        )
        boundaries = [(0, 0), *((a_ends[end], n) for n, end in b_ends if end in a_ends)]
        return [
            (a_ids[a0:a1], b_ids[b0:b1])
            for (a0, b0), (a1, b1) in itertools.pairwise(boundaries)
        ]

    return align_text


def format_notation(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def links_of(groups):
    return Counter((a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups)


def scores_by_brute_force(links_per_doc):
    counts, max_counts = Counter(), Counter()
    for links in links_per_doc:
        counts.update(links)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            len(pairs),
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
        )
        for pairs in (list(links.elements()) for links in links_per_doc)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 70) | st.integers(CAPACITY - 20, CAPACITY - 1)),
        min_size=1,
        max_size=6,
    )
)
def test_bitmaps_behave_like_sets(member_lists):
    bitmap_ids = np.repeat(
        np.arange(len(member_lists)) + 1, list(map(len, member_lists))
    )
    serialized = Bitmaps.of_members(
        np.append(0, bitmap_ids),
        np.array([9, *sum(member_lists, [])]),
        len(member_lists) + 1,
    ).to_arrow()
    merged = Bitmaps.from_arrow(serialized[1:]).merged(
        np.arange(len(member_lists)) % 2, 3
    )
    unions = [sorted(set().union(*member_lists[target::2])) for target in range(2)]
    assert merged.popcounts().tolist() == [*map(len, unions), 0]
    assert list(zip(*merged.members())) == [
        (target, member) for target, union in enumerate(unions) for member in union
    ]


def test_dense_bitmap_uses_two_bits_per_member():
    assert (
        len(
            Bitmaps.of_members(np.zeros(4096), np.arange(4096), 1).to_arrow()[0].as_py()
        )
        == 1024
    )


def test_index_built_from_small_batches_matches_brute_force(spark):
    rng = random.Random(1)
    pairs = list(itertools.product((0, 7, 2**20 - 1), range(6)))
    counts = (1, 1, 2, 3, 64, 1000)
    links_per_doc = [
        Counter({pair: rng.choice(counts) for pair in rng.sample(pairs, n % 6)})
        for n in range(99)
    ]
    links_per_doc += [
        Counter({(1, 9): 2, (2, 9): 1, (3, 9): 1}),
        Counter({(2, 9): 1}),
        Counter(),
    ]
    rows = [
        (n, [(*pair, count) for pair, count in links.items()] or None)
        for n, links in enumerate(links_per_doc)
    ]
    aligned_df = (
        spark.createDataFrame(rows, LINKS_SCHEMA)
        .repartition(3)
        .selectExpr("*", "'mine' AS number", "0 AS n_best")
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        index = index_links(aligned_df)
        scores = sorted(index.scores().collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    assert scores == [
        (n, "mine", *score)
        for n, score in enumerate(scores_by_brute_force(links_per_doc))
    ]
    assert scores[-3].n_best == 3
    for a_id, b_id, n_docs, n_links, _ in index.pairs.rows.collect():
        link_counts = [
            links[a_id, b_id] for links in links_per_doc if links[a_id, b_id]
        ]
        assert (n_docs, n_links) == (len(link_counts), sum(link_counts))
    expected_postings = [
        (n, "mine", 0, links[7, 2])
        for n, links in enumerate(links_per_doc)
        if links[7, 2]
    ]
    assert sorted(index.holders(7, 2).collect()) == expected_postings


def test_postings_for_hot_pair_are_split_into_blocks(spark):
    n_docs = 2 * BLOCK_DOCUMENTS + 5
    link_expr = "named_struct('a_id', 1, 'b_id', 2, 'count', 2147483647)"
    index = index_links(
        spark.range(n_docs, numPartitions=1).selectExpr(
            "id", f"array({link_expr}) AS links"
        )
    )
    assert sorted(row.n_docs for row in index.postings.select("n_docs").collect()) == [
        5,
        *[BLOCK_DOCUMENTS] * 2,
    ]
    assert index.pairs.rows.collect() == [(1, 2, n_docs, n_docs * (2**31 - 1), True)]


def test_handles_edge_case_rows_and_empty_input(spark, odd, no_documents, groups_of):
    a = TokenizerConfig(
        Tokenizer.from_file(
            tokenizer_path(queries.BYTE_TOKENIZER), special_tokens=False
        )
    )
    b = TokenizerConfig(
        PieceModel.from_file(tokenizer_path(queries.PIECE_TOKENIZER)), adds_space=True
    )
    texts = ["a<|endoftext|>b <s> <0x41>", "not ▁faithful", "  two  spaces ", "龘\t😀"]
    docs = odd.unionByName(documents(spark, texts), allowMissingColumns=True)
    expected = []
    for doc_id, text in [
        *(row[:2] for row in make_edge_case_rows()),
        *enumerate(texts),
    ]:
        groups = groups_of(text)
        ids = [
            [token_id for group in groups for token_id in group[side]]
            for side in (0, 1)
        ]
        ends = [
            list(itertools.accumulate(len(group[side]) for group in groups))
            for side in (0, 1)
        ]
        expected.append(
            (doc_id, *ids, *ends, format_notation(groups), links_of(groups))
        )

    rows = [
        list(row.values()) for row in align_tokens(docs, a, b).toArrow().to_pylist()
    ]
    actual = [
        (*row[:-1], {(link["a_id"], link["b_id"]): link["count"] for link in row[-1]})
        for row in rows
    ]
    assert actual == expected and actual[-3][1:] == ([], [], [], [], "", {})
    assert index_links(align_tokens(no_documents, a, b)).scores().count() == 0
    assert index_links(align_tokens(documents(spark, [None]), a, b)).scores().first()[
        -3:
    ] == (0, 0, 0)


def test_query_matches_brute_force(spark, sample, groups_of):
    aligned = {
        doc["doc_id"]: groups_of(doc["text"]) for doc in table(sample, "documents")
    }
    expected = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            *score,
            (
                hashlib.sha256(format_notation(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for (doc_id, groups), score in zip(
            aligned.items(), scores_by_brute_force([*map(links_of, aligned.values())])
        )
    ]
    assert sorted(queries.tokenizer_alignment(spark, str(sample)).collect()) == sorted(
        expected
    )
