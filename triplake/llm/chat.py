"""Chat formatting by perspective rotation: render a dialogue once with each participant as the assistant.

From a participant's perspective, their own turns have the role ``assistant`` and count toward the loss. Other
speakers become a named ``user``, and system turns are unchanged. A three-person dialogue therefore yields
three training examples, and each participant turn is trained on in exactly one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake import storage
from triplake.operators import joins

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
TURNS_PER_PART = 512

_TURN_POSITION_COLUMNS = ["dialogue", "number", "order"]


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Build ``messages`` (``role``, ``name``, ``content``, ``train``) for each ``conv_id`` and ``perspective``.

    ``turns_df`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. So that no row or task
    has to hold an entire dialogue, each ``part`` holds up to ``turns_per_part`` consecutive turns, by rank rather
    than turn number. Concatenating a perspective's ``n_parts`` parts in order gives its full message list.

    Null text becomes empty, a null or blank speaker becomes ``unknown``, and a null ``turn`` sorts first. Ties on
    turn number are broken arbitrarily but deterministically, and exact duplicate rows are removed. Rows with a
    null ``conv_id`` form one dialogue. Dialogues with only system turns produce no rows. Text is never
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    speaker = F.coalesce(
        F.nullif(F.trim(F.col(speaker_col).cast("string")), F.lit("")),
        F.lit(UNKNOWN_SPEAKER),
    )
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normalized_df = turns_df.select(
        # Wrap the join key in a struct to make joins null-safe.
        F.struct("conv_id").alias("dialogue"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("number"),
        F.xxhash64(speaker, content).alias("order"),
        speaker.alias("speaker"),
        content.alias("content"),
    )
    # A short dialogue fits in part 0, which already contains all its speakers, so only long ones need a lookup.
    stats_df = normalized_df.groupBy("dialogue").agg(
        F.count("*").alias("rows"), F.collect_set("speaker").alias("speakers")
    )
    long_dialogues = joins.measure(
        stats_df.filter(F.col("rows") > turns_per_part).drop("rows")
    )
    assigned_df = joins.join_lookup(
        normalized_df,
        _assign_parts(normalized_df, long_dialogues, turns_per_part),
        _TURN_POSITION_COLUMNS,
    ).fillna({"part": 0, "n_parts": 1})
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("number", "order", "speaker", "content"))
    ).alias("turns")
    parts_df = joins.join_lookup(
        assigned_df.groupBy("dialogue", "part", "n_parts").agg(sorted_turns),
        long_dialogues,
        ["dialogue"],
    )
    participants = F.array_remove(
        F.coalesce("speakers", F.array_distinct("turns.speaker")), SYSTEM
    )
    rotated_df = parts_df.withColumn("perspective", F.explode(participants))
    messages = F.transform(
        "turns", lambda turn: _build_message(turn, F.col("perspective"))
    )
    return rotated_df.select(
        "dialogue.conv_id", "perspective", "part", "n_parts", messages.alias("messages")
    )


def render_chatml(rotated_df: DataFrame) -> DataFrame:
    """Add the ChatML ``text`` and its loss ``mask``, a list of character ranges to train on.

    ``offset`` is the number of characters in the preceding parts. Concatenating the parts' texts in order gives
    the full dialogue, and shifting each range by its part's offset gives the full mask.

    Ranges are zero-based and cover a turn's content and end token. Special tokens inside a turn are escaped
    with a space and names are sanitized to a single word, so that no speaker can impersonate another.
    """
    headers = F.transform("messages", _render_header)
    bodies = F.transform(
        "messages",
        lambda message: F.concat(
            _escape_special_tokens(message["content"]), F.lit(TURN_END)
        ),
    )
    turns = F.arrays_zip(
        headers.alias("head"),
        bodies.alias("body"),
        F.col("messages.train").alias("train"),
    )

    def accumulate_mask(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        mask = F.when(turn["train"], F.array_append(acc["mask"], span)).otherwise(
            acc["mask"]
        )
        return F.struct((end + 1).alias("length"), mask.alias("mask"))

    initial_acc = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("mask"),
    )
    text = F.array_join(
        F.transform(
            turns, lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
        ),
        "",
    )
    rendered_df = rotated_df.withColumns(
        {"text": text, "mask": F.aggregate(turns, initial_acc, accumulate_mask)["mask"]}
    )

    join_key = F.struct("conv_id", "perspective", "part")
    size = F.col("size")
    sizes_df = rendered_df.filter(F.col("n_parts") > 1).withColumn(
        "size", F.length("text")
    )
    offset = (
        F.sum(size).over(Window.partitionBy("conv_id", "perspective").orderBy("part"))
        - size
    )
    offsets_df = sizes_df.select(join_key.alias("_place"), offset.alias("offset"))
    joined_df = joins.join_lookup(
        rendered_df.drop("offset").withColumn("_place", join_key),
        offsets_df,
        ["_place"],
    )
    return joined_df.drop("_place").fillna({"offset": 0})


def _assign_parts(
    turns_df: DataFrame, dialogues: joins.SizedTable, turns_per_part: int
) -> DataFrame:
    """Assign each turn of ``dialogues`` to a ``part`` by rank, and compute ``n_parts`` per dialogue.

    Only the turn positions are sorted, within range partitions, so one dialogue can span any number of tasks.
    """
    positions_df = (
        joins.join_lookup(turns_df, dialogues, ["dialogue"], "left_semi")
        .select(*_TURN_POSITION_COLUMNS)
        .distinct()
    )
    partitioned_df = storage.checkpoint(
        positions_df.repartitionByRange(*_TURN_POSITION_COLUMNS).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    dialogue_window = Window.partitionBy("dialogue")
    count = F.col("count")
    partition_offset = (
        F.sum(count).over(dialogue_window.orderBy("slice")) - count
    ).alias("before")
    n_parts = F.ceil(F.sum(count).over(dialogue_window) / turns_per_part).alias(
        "n_parts"
    )
    offsets_df = (
        partitioned_df.groupBy("dialogue", "slice")
        .count()
        .select("dialogue", "slice", partition_offset, n_parts)
    )
    rank = (
        F.col("before")
        + F.row_number().over(
            Window.partitionBy("dialogue", "slice").orderBy("number", "order")
        )
        - 1
    )
    joined_df = joins.join_lookup(
        partitioned_df, offsets_df, ["dialogue", "slice"], "inner"
    )
    return joined_df.select(
        *_TURN_POSITION_COLUMNS, F.floor(rank / turns_per_part).alias("part"), "n_parts"
    )


def _build_message(turn: Column, perspective: Column) -> Column:
    is_assistant = turn["speaker"] == perspective
    is_system = turn["speaker"] == SYSTEM
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, turn["speaker"]).alias("name"),
        turn["content"].alias("content"),
        is_assistant.alias("train"),
    )


def _render_header(message: Column) -> Column:
    name = F.concat(
        F.lit(" name="), F.regexp_replace(message["name"], r"[\s<|>]+", "_")
    )
    return F.concat(
        F.lit(TURN_START), message["role"], F.coalesce(name, F.lit("")), F.lit("\n")
    )


def _escape_special_tokens(content: Column) -> Column:
    return F.regexp_replace(content, r"<(?=\|im_(?:start|end)\|>)", "< ")
