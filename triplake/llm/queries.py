"""Queries that run each operator with its standard settings. Each takes a SparkSession and a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``),
each stored as ``<table>.parquet``. Model training holds out one fold of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import storage
from triplake.llm import (
    additive_model,
    alignment,
    bpe,
    chat,
    context_mixing,
    decision_list,
    decontamination,
)
from triplake.llm import (
    infilling,
    language,
    licenses,
    near_duplicates,
    pair_index,
    pieces,
    repeats,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(
        storage.literal(f"{data_dir.rstrip('/')}/{table}.parquet")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document overlaps the benchmark and list the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their match positions."""
    scanned = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    names = F.array_sort(F.array_distinct("matches.license"))
    return scanned.select(
        "doc_id",
        (F.size("matches") > 0).alias("has_license"),
        names.alias("licenses"),
        "matches",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and the unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = context_mixing.train_corpus_model(docs.filter(~held_out))
    return context_mixing.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the fixed and learned quality rules, and which rule rejects it, if any."""
    docs = read_table(spark, data_dir, "documents")
    rules = decision_list.learn_quality_rules(
        docs, read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return decision_list.apply_quality_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.from_file(bpe.tokenizer_path(WORD_TOKENIZER))
    return _round_trip_digests(
        bpe.encode_texts(
            read_table(spark, data_dir, "documents"), tokenizer, decode=True
        ),
        " ",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, identified by its first member."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    ).drop("n_rows")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long repeated substrings and return per-document removal counts and a digest of the remaining text.

    ``has_repeated_passage`` is also set for a repeated passage of over 50 words that has too few bytes to be removed.
    """
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), flag_words=repeats.PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "has_repeated_passage",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document would be labelled as good quality."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = additive_model.train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scores = additive_model.score_quality(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, with a confidence score."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as ChatML from each participant's perspective, with its loss mask."""
    rendered = chat.render_chatml(
        chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))
    )
    return rendered.withColumn("n_turns", F.size("messages")).drop("messages")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score its links by corpus frequency."""
    a = alignment.TokenizerConfig(
        bpe.Tokenizer.from_file(
            bpe.tokenizer_path(BYTE_TOKENIZER), special_tokens=False
        )
    )
    b = alignment.TokenizerConfig(
        pieces.PieceModel.from_file(bpe.tokenizer_path(PIECE_TOKENIZER)),
        adds_space=True,
    )
    aligned = alignment.align_tokens(read_table(spark, data_dir, "documents"), a, b)
    size_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_ends"}
    digest = (
        F.when(F.col("notation") != "", F.sha2("notation", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    counts = (
        F.size(array_col).cast("long").alias(name)
        for name, array_col in size_cols.items()
    )
    scores = pair_index.index_links(
        aligned.select("doc_id", *counts, digest, "links")
    ).scores()
    return scores.select(
        "doc_id", *size_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split points and digests of the transformed and restored text."""
    transformed = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = infilling.restore_text(F.col("output"), F.col("form"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    return transformed.withColumns(digests).drop("output")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    model = pieces.PieceModel.from_file(bpe.tokenizer_path(PIECE_TOKENIZER))
    return _round_trip_digests(
        pieces.encode_pieces(
            read_table(spark, data_dir, "documents"), model, decode=True
        ),
        ",",
    )


def _round_trip_digests(encoded: DataFrame, separator: str) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), separator), 256
        ).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
