import pytest

import corpus_pipeline
from tests.llm.corpus import collect_by_id, documents, replace_words, random_text
from triplake.llm.language import train_language_model


def write_tables(spark, data_dir, docs, *items):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    original = random_text(1, 200)
    passage = random_text(2, 100)
    item = random_text(3, 25)
    texts = [
        random_text(4, 90),
        "123 456 !!!",
        original,
        replace_words(original, 100),
        f"{random_text(5, 90)}.{passage}",
        f"{passage}!{random_text(6, 90)}",
        f"{random_text(7, 90)} {replace_words(item, 12)}",
    ]
    docs = documents(spark, texts)
    data_dir = write_tables(spark, tmp_path, docs, item)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        docs = spark.createDataFrame(result.collect(), result.schema)
        ids_by_stage.append(sorted(collect_by_id(docs)))
    assert ids_by_stage == [
        [0, 2, 3, 4, 5, 6],
        [0, 2, 4, 5, 6],
        [0, 2, 4, 5, 6],
        [0, 2, 4, 5],
    ]
    expected_texts = [
        texts[0],
        original,
        f"{random_text(5, 90)}.",
        f"!{random_text(6, 90)}",
    ]
    assert [(row.text, row.n_chars) for row in sorted(docs.collect())] == [
        (text, len(text)) for text in expected_texts
    ]

    tokens = collect_by_id(corpus_pipeline.run(spark, data_dir))
    assert sorted(tokens) == ids_by_stage[-1] and all(
        row.n_tokens == len(row.token_ids) > 0 for row in tokens.values()
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path, odd):
    tokens = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, odd, None, random_text(4, 20))
    )
    assert sorted(row.doc_id for row in tokens.collect()) == [0, 5, 6, 8]


@pytest.mark.parametrize(
    "stage, rows", list(zip(dict(corpus_pipeline.STAGES).values(), (8, 8, 9, 11, 12)))
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, odd, stage, rows
):
    result = stage(
        spark,
        odd,
        write_tables(spark, tmp_path, odd.limit(0), None, random_text(4, 20)),
    )
    assert result.count() == rows and (
        result.dtypes == odd.dtypes or stage is corpus_pipeline.tokenize
    )


def test_unlabelled_corpus_is_retained_and_trained_model_fills_missing_labels(
    spark, caplog
):
    unlabelled_df = documents(
        spark, [random_text(1, 30), "123", None, random_text(2, 30, "αβγδ")], lang=None
    )
    filtered_df = corpus_pipeline.identify_language(spark, unlabelled_df, "")
    assert (
        sorted(collect_by_id(filtered_df)) == [0, 3]
        and "No language was learned" in caplog.text
    )

    train_df = documents(spark, [random_text(3, 300)]).union(
        documents(spark, [random_text(4, 300, "αβγδ")], "el")
    )
    mixed_df = unlabelled_df.union(documents(spark, [random_text(1, 30)], "xx"))
    labelled_df = corpus_pipeline.identify_language(
        spark, mixed_df, "", train_language_model(train_df)
    )
    assert sorted(labelled_df.select("doc_id", "lang").collect()) == [
        (0, "en"),
        (0, "xx"),
        (3, "el"),
    ]


def test_empty_input_produces_no_tokens(spark, tmp_path, no_documents):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, no_documents)).count()
        == 0
    )


def test_strips_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    words = [
        letter + digit
        for letter in "abcdefghijklmnopqrstuvwxé"
        for digit in "0123456789"
    ]
    passage, short_passage, left, right = (
        " ".join(words[a:b]) for a, b in ((199, 250), (0, 50), (50, 80), (80, 110))
    )
    excerpt = " ".join(words[205:245])
    to_strip = [
        f"öne {passage} two",
        "three\t" + passage.replace(" ", "\n", 9),
        f"{passage} four",
    ]
    unchanged = [
        f"five {short_passage} six",
        f"seven {short_passage} eight",
        f"{left} {right}",
        left,
        right,
        excerpt,
    ]
    stripped_df = corpus_pipeline.strip_repeated_passages(
        spark, documents(spark, to_strip + unchanged), ""
    )
    assert [row.text for row in sorted(stripped_df.collect())] == [
        "öne  two",
        "three\t",
        " four",
        *unchanged,
    ]
