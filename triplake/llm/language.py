"""Word-based language identification with character n-gram backoff (HeLI; Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary (OOV)
word gets the mean score of its known n-grams, using the largest n-gram size that has a match.
The language with the highest total score is predicted.

The model stores every word and n-gram in the training data. Frequent words are broadcast for local lookup,
and the rest are joined. Log frequencies are quantized to integers, so both paths give identical totals.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.llm import tasks
from triplake.operators import joins
from triplake.schemas import quoted

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_WORD = r"\p{L}[\p{L}\p{M}]*"
_WHOLE_WORD = 0
_CHUNK_BYTES = 4 << 20
# A gain is the log10 ratio of a feature's frequency to that of a feature unseen in the language, in thousandths.
_QUANTIZATION_STEPS = 1000
_MAX_FREQUENT_CELLS = 1 << 22
_MAX_FREQUENT_WORD_LENGTH = 32


@dataclass(frozen=True)
class FrequentWords:
    """Lookup table of per-language ``gains`` for ``words``, with a final row of zeros for all other words."""

    words: pa.Array
    gains: np.ndarray

    SCHEMA = "n_words long, gains array<long>, rare array<string>"

    def look_up(self, texts: list[bytes]) -> list:
        """Score texts of space-separated words and return the columns in `SCHEMA`."""
        word_lists = pc.split_pattern(pa.array(texts, pa.string()), " ")
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        indices = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        gains = [
            np.add.reduceat(column[indices], offsets[:-1], dtype=np.int64)
            for column in self.gains.T
        ]
        is_word = pc.binary_length(words).to_numpy() > 0
        is_rare = is_word & (indices < 0)
        rare_words = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_rare))[offsets], words.filter(is_rare)
        )
        return [
            np.add.reduceat(is_word, offsets[:-1], dtype=np.int64),
            list(np.column_stack(gains)),
            rare_words,
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Trained model for ``languages``. Its tables identify each language by its index in that list.

    ``words`` holds a ``gain`` for each observed (``feature``, ``language``) pair. ``grams`` holds a
    ``gains`` array for each ``feature``, with one entry per language.
    """

    languages: list[str]
    words: joins.SizedTable
    grams: joins.SizedTable
    frequent: FrequentWords
    longest_gram: int


def train_language_model(
    docs: DataFrame, longest_gram: int = 4, max_frequent: int = 400_000
) -> LanguageModel:
    """Train a model on the unpruned word and n-gram counts of all documents with a non-null ``lang``.

    ``max_frequent`` limits the number of broadcast words and does not affect results.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    words = labelled.select(
        F.col("lang").cast("string"), F.explode(_words()).alias("feature")
    )
    words = storage.spill_to_parquet(
        words.groupBy("lang", "feature").count()
    ).withColumn("size", F.lit(_WHOLE_WORD))
    ngrams = storage.spill_to_parquet(_count_ngrams(words, longest_gram))

    totals = (
        words.unionByName(ngrams)
        .groupBy("lang", "size")
        .agg(F.sum("count").alias("total"), F.count("*"))
    )
    totals = totals.collect()
    languages = sorted({row.lang for row in totals})
    max_totals = {
        size: max(row.total for row in totals if row.size == size)
        for size in {row.size for row in totals}
    }
    # Smoothing: treat an unseen feature as ten times rarer than the lowest frequency observable in any language.
    scales = [
        (lang, size, languages.index(lang), 10 * max_totals[size] / total)
        for lang, size, total, _ in totals
    ]
    scales = storage.create_local_df(
        docs.sparkSession, "lang string, size int, language int, scale double", scales
    )
    gain = F.round(F.log10(F.col("count") * F.col("scale")) * _QUANTIZATION_STEPS).cast(
        "int"
    )
    words, ngrams = (
        joins.join_lookup(df, scales, ["lang", "size"]).withColumn("gain", gain)
        for df in (words, ngrams)
    )

    n_words = sum(row.total for row in totals if row.size == _WHOLE_WORD)
    n_entries = sum(entries for _, size, _, entries in totals if size == _WHOLE_WORD)
    return LanguageModel(
        languages,
        joins.SizedTable(
            words.select("feature", "language", "gain"), n_entries, fits_broadcast=False
        ),
        joins.measure(
            ngrams.groupBy("feature").agg(_sum_gains_by_language(len(languages)))
        ),
        _collect_frequent_words(words, len(languages), n_words, max_frequent),
        longest_gram,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its confidence ``score`` for each row.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Every row is scored without truncation, including duplicates
    and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    if not model.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    vocab_bc = docs.sparkSession.sparkContext.broadcast(model.frequent)
    tokenized = docs.select("doc_id", F.array_join(_words(), " ").alias("text"))
    df = tasks.annotate_ids(
        tokenized,
        lambda texts: vocab_bc.value.look_up(texts),
        FrequentWords.SCHEMA,
        _CHUNK_BYTES,
    )
    df = storage.spill_to_parquet(
        df.withColumn("number", F.monotonically_increasing_id())
    )

    rare_gains = _score_rare_words(
        df.select("number", F.explode("rare").alias("feature")), model
    )
    totals = F.coalesce(F.zip_with("gains", "rare_gains", lambda x, y: x + y), "gains")
    df = df.join(
        rare_gains.withColumnRenamed("gains", "rare_gains"), "number", "left"
    ).withColumn("gains", totals)
    df = df.withColumn("best", F.array_max("gains"))
    # Words in a text are not independent, so scale the gains down by the square root of the word count.
    scale = F.sqrt("n_words") * _QUANTIZATION_STEPS
    odds_sum = F.aggregate(
        "gains",
        F.lit(0.0),
        lambda acc, gain: acc + F.pow(10, (gain - F.col("best")) / scale),
    )
    language = F.get(
        F.lit(model.languages), F.array_position("gains", F.col("best")).cast("int") - 1
    )
    has_words = F.col("n_words") > 0
    return df.select(
        "doc_id",
        F.when(has_words, language).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_words, 1 / odds_sum).otherwise(0.0).alias("score"),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    fill_lang: bool = False,
) -> DataFrame:
    """Return the rows of ``docs`` whose predicted language scores at least ``min_score``.

    Rows are unchanged, except that ``fill_lang`` fills a null ``lang`` with the prediction. Null texts and
    texts without letters are always dropped. If the model has no languages, all other rows are kept and
    a warning is logged.
    """
    if not model.languages:
        log.warning(
            "No language was learned, as no labelled text has a word. Every text with a letter is kept."
        )
        return docs.filter(F.col("text").cast("string").rlike(_WORD))
    needs_lang = F.col("lang").isNull() if fill_lang else F.lit(False)
    key = F.struct(
        F.unhex(F.md5(tasks.text_bytes())).alias("digest"),
        needs_lang.alias("is_wanted"),
    ).alias("doc_id")
    scored = identify_languages(docs.select(key, "text"), model)
    scored = scored.withColumn(
        "is_rejected", (F.col("score") < min_score) | (F.col("score") == 0)
    )
    changes = scored.filter("is_rejected OR doc_id.is_wanted").select(
        "doc_id.digest", "lang_pred", "is_rejected"
    )
    keyed = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"), key["digest"].alias("digest")
    )
    accepted = joins.join_lookup(keyed, changes.distinct(), ["digest"]).filter(
        ~F.col("is_rejected").eqNullSafe(True)
    )
    if fill_lang:
        accepted = accepted.withColumn(
            "row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
        )
    return accepted.select("row.*")


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(_WORD), 0
    )


def _explode_ngrams(df: DataFrame, word_col: str, max_length: int) -> DataFrame:
    """Pad ``word_col`` with spaces and emit one ``gram`` of up to ``max_length`` characters per position."""
    # A single regex pass is linear in the word length, unlike taking a substring at each position.
    ngrams = F.regexp_extract_all(
        F.concat(F.lit(" "), word_col, F.lit(" ")),
        F.lit(f"(?=(.{{1,{max_length}}}))."),
        1,
    )
    return df.withColumn("gram", F.explode_outer(ngrams)).drop(word_col)


def _explode_prefixes(df: DataFrame) -> DataFrame:
    """Emit each prefix of ``gram`` as a ``feature`` with its ``size``, excluding the single-space prefix."""
    with_sizes = df.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.length("gram")))
    )
    return (
        with_sizes.withColumn("feature", F.left("gram", "size"))
        .filter("feature != ' '")
        .drop("gram")
    )


def _count_ngrams(words: DataFrame, max_length: int) -> DataFrame:
    # Shorter n-grams are prefixes of the longest ones, so aggregating those first leaves far fewer rows to explode.
    longest = (
        _explode_ngrams(words, "feature", max_length)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    return (
        _explode_prefixes(longest)
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _sum_gains_by_language(n_languages: int) -> Column:
    """Build an aggregate expression that sums ``gain`` per ``language`` into a ``gains`` array."""
    sums = (
        F.sum(F.when(F.col("language") == i, F.col("gain")).otherwise(0))
        for i in range(n_languages)
    )
    return F.array(*sums).cast("array<long>").alias("gains")


def _collect_frequent_words(
    words: DataFrame, n_languages: int, n_words: int, max_frequent: int
) -> FrequentWords:
    limit = min(max_frequent, _MAX_FREQUENT_CELLS // max(n_languages, 1))
    # Fewer than 100 * `limit` words can pass this frequency threshold, which keeps the sort small.
    common = words.filter(
        (F.col("count") * 100 * limit > n_words)
        & (F.length("feature") <= _MAX_FREQUENT_WORD_LENGTH)
    )
    common = common.orderBy(F.desc("count"), "feature", "lang")
    top_words = F.broadcast(common.limit(limit).select("feature"))
    entries = (
        words.join(top_words, "feature", "left_semi")
        .select("feature", "language", "gain")
        .toArrow()
    )
    encoded = entries["feature"].combine_chunks().cast(pa.string()).dictionary_encode()
    gains = np.zeros((len(encoded.dictionary) + 1, n_languages), np.int16, order="F")
    gains[encoded.indices.to_numpy(), entries["language"].to_numpy()] = entries[
        "gain"
    ].to_numpy()
    return FrequentWords(encoded.dictionary, gains)


def _score_rare_words(occurrences: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum the ``gains`` of rare-word (``feature``) occurrences for each row id (``number``)."""
    oov_word = F.when(F.col("language").isNull(), F.col("feature")).alias("unseen")
    joined = joins.join_lookup(occurrences, model.words, ["feature"]).groupBy(
        "number", "language", oov_word
    )
    joined = storage.spill_to_parquet(
        joined.agg(F.sum("gain").alias("gain"), F.count("*").alias("uses"))
    )
    word_gains = joined.filter("unseen IS NULL").select("number", "language", "gain")
    backoff_gains = _back_off_to_ngrams(
        joined.filter("unseen IS NOT NULL").select("number", "unseen", "uses"), model
    )
    return (
        word_gains.unionByName(backoff_gains)
        .groupBy("number")
        .agg(_sum_gains_by_language(len(model.languages)))
    )


def _back_off_to_ngrams(oov_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Score OOV words by their longest known n-grams.

    Returns ``number``, ``language`` and ``gain``, weighted by the word's occurrence count (``uses``).
    """
    group_keys = ["number", "word", "uses"]
    # Partition by row and word up front so that aggregating a word's n-grams needs no further shuffle.
    oov_words = oov_words.withColumn("word", F.xxhash64("unseen")).repartition(
        "number", "word"
    )
    ngrams = _explode_prefixes(_explode_ngrams(oov_words, "unseen", model.longest_gram))
    matched = joins.join_lookup(ngrams, model.grams, ["feature"], "inner")
    means = (
        F.floor(F.sum(F.col("gains")[i]) / F.count("*"))
        for i in range(len(model.languages))
    )
    by_size = matched.groupBy(*group_keys, "size").agg(F.array(*means).alias("gains"))
    longest = by_size.groupBy(*group_keys).agg(F.max_by("gains", "size").alias("gains"))
    gains = longest.select(
        "number", "uses", F.posexplode("gains").alias("language", "gain")
    )
    return gains.select(
        "number", "language", (F.col("gain") * F.col("uses")).alias("gain")
    )
