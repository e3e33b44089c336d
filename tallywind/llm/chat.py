"""Convert conversations to training examples using built-in Spark functions.

Each turn is formatted as ``### role: text</turn>``. Every reply becomes a separate example, with
all preceding turns as context. The loss mask covers only the text of that reply.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywind.llm.corpus import null_to_empty

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"

# Control strings and their escapes. Escape backslashes first so every remaining one starts an escape.
TEXT_ESCAPES = (("\\", "\\b"), ("###", "\\h"), (TURN_END, "\\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, (":", "\\c"))


def expand_conversations(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, the example's ``n_turns`` and ``text``, and ``loss_start`` and exclusive
    ``loss_end`` as code point offsets into that text. With ``keep_unanswered``, a conversation that
    does not end in a reply gets an extra example with all turns and an empty loss mask, so no turn
    is lost.

    A null role or text is treated as empty. Every row counts as a turn, including duplicates. Turns
    are ordered by ``turn`` (nulls last), then role and text. Rows with a null ``conv_id`` are
    dropped, and text is never truncated. Each task collects one conversation at a time, which its
    last example must hold anyway, and renders it only once.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    df = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), ROLE_ESCAPES), F.lit(ROLE_END)
    )
    # Repartition first to shuffle only the raw text, not its escaped and rendered copies.
    df = df.repartition("conv_id").withColumn(
        "body", _escape(F.col("text"), TEXT_ESCAPES)
    )
    df = df.withColumn("rendered", F.concat(header, "body", F.lit(TURN_END)))

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_reply = F.col("role") == target_role
    is_last = F.lead("role").over(turn_window).isNull()
    example_bounds = F.struct(
        F.count("*").over(cumulative_window).alias("n_turns"),
        F.sum(F.octet_length("rendered"))
        .over(cumulative_window)
        .cast("int")
        .alias("n_bytes"),
        (F.sum(F.length("rendered")).over(cumulative_window) - len(TURN_END)).alias(
            "loss_end"
        ),
        F.when(is_reply, F.length("body")).otherwise(0).alias("loss_length"),
    )
    indexed_turns = df.select(
        "conv_id",
        F.struct(F.row_number().over(turn_window).alias("place"), "rendered").alias(
            "turn"
        ),
        F.when(is_reply | (is_last & keep_unanswered), example_bounds).alias("stop"),
    )
    transcript = F.array_join(F.sort_array(F.collect_list("turn"))["rendered"], "")
    conversations = indexed_turns.groupBy("conv_id").agg(
        transcript.cast("binary").alias("transcript"),
        F.collect_list("stop").alias("stops"),
    )
    return conversations.select("conv_id", "transcript", F.inline("stops")).select(
        "conv_id",
        "n_turns",
        F.substring("transcript", 1, F.col("n_bytes")).cast("string").alias("text"),
        (F.col("loss_end") - F.col("loss_length")).alias("loss_start"),
        "loss_end",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_END, 1)
        role = F.substr(header, F.lit(len(TURN_START) + 1))
        body = F.substr(turn, F.length(header) + len(ROLE_END) + 1)
        return F.struct(
            _unescape(role, ROLE_ESCAPES).alias("role"),
            _unescape(body, TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return _unescape(F.substring("text", start + 1, end - start), TEXT_ESCAPES)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its examples and hash it for comparison with the source.

    ``turns_sha256`` hashes the role and text of every turn in the longest example, each followed by
    a newline. ``loss_sha256`` hashes the target texts in order. ``formatted_chars`` is the total
    length of all examples, which shows the overhead of repeating the context.
    """
    target = F.struct("n_turns", extract_target_text().alias("text"))
    conversations = examples.groupBy("conv_id").agg(
        parse_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.array_join(F.sort_array(F.collect_list(target))["text"], "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text)


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(
        text, tuple((escape, control) for control, escape in reversed(escapes))
    )
