"""Pipeline from raw documents to token ids: language filtering, deduplication, decontamination and BPE.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All but the last
preserve the input schema. The first stage drops null and blank texts, and the second deduplicates rows
that share a ``doc_id``.

Each stage can also run standalone on any rows. Texts are never truncated, and empty input produces empty
output. Extra columns may have any name: the first four stages pass them through, and the last ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import storage
from triplake.llm import bpe, decontamination, language, near_duplicates, repeats
from triplake.llm.queries import WORD_TOKENIZER, read_table


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill in null ``lang`` values.

    Without a ``model``, one is trained on the documents' own labels. If there are no labels, only texts without
    letters are dropped, with a warning. Ties are broken by language name, and duplicate rows are retained.
    """
    return language.filter_by_language_score(
        docs, model or language.train_language_model(docs), fill_lang=True
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates, ordered by id and then by text.

    Null and blank texts count as duplicates of each other. Rows with a null id are always retained.
    """
    return near_duplicates.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes, update ``n_chars``, and drop blank results.

    Every occurrence is removed, so duplicate rows all lose their long texts. Null texts stay null.
    """
    stripped_df = repeats.strip_repeats(docs, min_words=repeats.PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Rows with the same id, even null, are kept or dropped together."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded text for each document.

    Null and empty texts produce no tokens. Duplicate rows each produce an output row.
    """
    tokenizer = bpe.Tokenizer.from_file(bpe.tokenizer_path(WORD_TOKENIZER))
    return bpe.encode_texts(docs, tokenizer, decode=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("strip_repeated_passages", strip_repeated_passages),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = storage.spill_to_parquet(stage(spark, docs, sf_dir))
    return docs
