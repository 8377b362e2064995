import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, table
from triplake.llm import byte_marks, queries
from triplake.llm.infilling import (
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restore_text,
)

UNIT_PATTERNS = {
    byte_marks.token_ends: "[A-Za-z]+|[^A-Za-z]",
    byte_marks.character_ends: "(?s).",
    byte_marks.line_ends: "[^\n]*\n|[^\n]+",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def infill_by_brute_force(doc_id, text, config=InfillingConfig()):
    text, digest = text or "", sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}"
    )
    first_draw, second_draw, rate_draw, order_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    units = re.findall(UNIT_PATTERNS[config.unit_ends], text)
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or rate_draw % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    parts = [
        sentinel + part
        for sentinel, part in zip(config.sentinels, (prefix, suffix, middle))
    ]
    form = "spm" if order_draw % 100 < config.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(parts["psm".index(part)] for part in form),
    )


def assert_marks_match(texts, unit_ends):
    units = [re.findall(UNIT_PATTERNS[unit_ends], text) for text in texts]
    ends = np.cumsum(
        [0, *(len(unit.encode()) for text_units in units for unit in text_units)]
    )
    buffer = byte_marks.TextBuffer([text.encode() for text in texts])
    marks = buffer.marks(unit_ends)
    offsets = np.arange(ends[-1] + 1)
    assert marks.select(np.arange(len(ends))).tolist() == ends.tolist()
    assert (
        marks.rank(offsets).tolist()
        == (np.searchsorted(ends, offsets, "right") - 1).tolist()
    )
    assert np.diff(marks.rank(buffer.bounds)).tolist() == list(map(len, units))


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.text("azAZ@[`{ \n\x00\x0b\x7fÁáÊ中😀", max_size=25), max_size=5),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_rank_and_select_match_regex_reference(texts, unit_ends):
    assert_marks_match(texts, unit_ends)


@pytest.mark.parametrize("unit_ends", UNIT_PATTERNS)
def test_adjacent_characters_do_not_interfere_at_any_byte_alignment(unit_ends):
    pairs = "".join(map("".join, itertools.product(map(chr, range(0x100)), repeat=2)))
    assert_marks_match(["." * shift + pairs for shift in range(8)], unit_ends)


@pytest.mark.parametrize("unit_ends", UNIT_PATTERNS)
def test_custom_config_matches_brute_force_and_round_trips(spark, unit_ends):
    config = InfillingConfig(7, 80, 50, unit_ends, Sentinels("«pre»", "«suf»", "«mid»"))
    texts = [
        "«pre",
        "suf»«mid«pre\n»id»",
        "has «mid» inside",
        "x",
        "\n\n",
        "ab😀cd é\nf",
        "<P>",
    ] * 30
    infilled_df = fill_in_middle(documents(spark, texts), config)
    rows = sorted(
        infilled_df.withColumn(
            "text", restore_text(F.col("output"), F.col("form"), config.sentinels)
        ).collect()
    )
    assert rows == [
        (*infill_by_brute_force(doc_id, text, config), text)
        for doc_id, text in enumerate(texts)
    ]
    assert {row.form for row in rows} == {"plain", "psm", "spm"} and any(
        row.middle_chars == 0 for row in rows
    )


def test_rejects_ambiguous_sentinels():
    for sentinels in (
        ("<P>", "<P>", "<M>"),
        ("##", "<S>", "<M>"),
        ("<P|", "|S>", "<M>"),
        ("", "<S>", "<M>"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            InfillingConfig(sentinels=Sentinels(*sentinels))


def test_handles_edge_case_rows_and_empty_input(odd, no_documents):
    name_collision_df = odd.selectExpr(
        "*", "1 AS form", "2 AS first", "3 AS prefix", "4 AS n"
    )
    expected = [infill_by_brute_force(*row[:2]) for row in make_edge_case_rows()]
    assert sorted(
        map(tuple, fill_in_middle(name_collision_df).collect()), key=repr
    ) == sorted(expected, key=repr)
    assert fill_in_middle(no_documents).count() == 0


def test_query_matches_brute_force(spark, sample):
    expected = []
    for doc in table(sample, "documents"):
        *metadata, output = infill_by_brute_force(doc["doc_id"], doc["text"])
        expected.append((*metadata, sha256(output), sha256(doc["text"])))
    assert sorted(queries.fill_in_middle(spark, str(sample)).collect()) == sorted(
        expected
    )
