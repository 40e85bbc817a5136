"""Format conversations as size-bounded training windows, using only DataFrame operations.

A turn is serialized as ``<turn>role<text>text</turn>`` followed by a newline. Within roles and texts, any substring
that matches one of these markers, with or without backslashes after its ``<``, is escaped with one more backslash.
Markers therefore never occur in content, all other text is unchanged, and parsing removes the added backslash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecrate.llm.columns import array_sum, null_to_empty
from pricecrate.operators.joins import lookup
from pricecrate.operators.ordered import position_block
from pricecrate.session import staged

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"

_MARKER_SUFFIX_PATTERN = r"(?=\\*+(?:/?turn|text)>)"
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: ``tokens`` in total, including up to ``history_tokens`` for ``history_turns`` prior turns."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256


def escape_markers(content: Column) -> Column:
    """Escape any turn markers in a role or text."""
    return F.regexp_replace(content, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\")


def unescape_markers(content: Column) -> Column:
    """Reverse ``escape_markers``."""
    return F.regexp_replace(content, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<")


def format_turn() -> Column:
    """Serialize a row's ``role`` and ``text`` as they appear in a window, including the markers."""
    return F.concat(
        F.lit(TURN),
        escape_markers(null_to_empty("role")),
        F.lit(TEXT),
        escape_markers(null_to_empty("text")),
        F.lit(END),
    )


def format_windows(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    turn_tokens: Column | None = None,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) at turn boundaries into formatted windows.

    Every turn is new in exactly one window. Each window is prefixed with the initial system turn, if any, and as
    much history as the budget allows. Only new assistant texts contribute to the loss. Returns ``conv_id``,
    ``first_turn`` (the number of turns preceding the new ones), ``n_repeated``, ``n_tokens``, ``over_budget``,
    ``text`` and ``loss_spans`` (zero-based ``start`` and ``length``, in code points).

    ``turn_tokens`` is the token count of each ``format_turn`` result; compute it with ``count_tokens`` to fill the
    windows exactly. It falls back to the turn's byte length, which is an upper bound for a byte-level tokenizer,
    but prose then fills only about a third of the budget.

    Turns are never truncated: one that doesn't fit alongside the system turn gets a window flagged ``over_budget``.
    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input
    produces no windows.
    """
    ordered_df = staged(
        _with_prefix_sums(
            turns_df, F.coalesce(F.lit(turn_tokens), F.octet_length(format_turn()))
        )
    )
    is_system_prompt = (F.col("position") == 0) & (F.col("role") == "system")
    system_prompts_df = ordered_df.filter(is_system_prompt).select(
        "conv_id", F.col("tokens").alias("system_tokens")
    )
    spans_df = _compute_window_spans(
        lookup(ordered_df.drop("role", "text"), system_prompts_df, ["conv_id"], "left"),
        budget,
    )

    first_turn = F.col("first_turn")
    position = F.col("position")
    has_system = F.col("system_tokens") > 0
    history_start = F.least(
        first_turn,
        F.greatest(first_turn - budget.history_turns, has_system.cast("int")),
    )
    system_positions = F.array_repeat(
        F.lit(0), (has_system & (first_turn > 0)).cast("int")
    )
    candidates_df = spans_df.withColumn(
        "position",
        F.explode(F.concat(system_positions, F.sequence(history_start, "last_turn"))),
    )
    window_turns_df = lookup(candidates_df, ordered_df, ["conv_id", "position"]).filter(
        is_system_prompt | (F.col("start") >= F.col("reach"))
    )

    header = F.concat(F.lit(TURN), "role", F.lit(TEXT))
    turn_struct = F.struct(
        position,
        "tokens",
        F.concat(header, "text", F.lit(END)).alias("written"),
        F.when(
            (position >= first_turn) & (F.col("role") == "assistant"), F.length("text")
        ).alias("loss_chars"),
    )
    total_tokens = array_sum(F.col("members.tokens"))
    return (
        window_turns_df.groupBy("conv_id", "first_turn")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("members"),
            F.count_if(position < first_turn).alias("n_repeated"),
        )
        .select(
            "conv_id",
            "first_turn",
            "n_repeated",
            total_tokens.alias("n_tokens"),
            (total_tokens > budget.tokens).alias("over_budget"),
            F.array_join("members.written", "").alias("text"),
            _loss_spans(F.col("members")).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of ``role`` and ``text`` structs, one per turn."""
    raw_turns = F.regexp_extract_all(text, F.lit(f"(?s){TURN}(.*?){END}"))
    return F.transform(
        raw_turns,
        lambda turn: F.struct(
            unescape_markers(F.substring_index(turn, TEXT, 1)).alias("role"),
            unescape_markers(F.substring_index(turn, TEXT, -1)).alias("text"),
        ),
    )


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss spans."""
    return F.transform(
        loss_spans,
        lambda span: unescape_markers(F.substring(text, span.start + 1, span.length)),
    )


def windows_to_examples(windows_df: DataFrame) -> DataFrame:
    """Convert each window to an instruction example whose ``texts`` hold context at even indices and targets at odd.

    Texts remain escaped, since that is what the model sees. A target is a new assistant text plus its end marker, so
    the model learns to stop. ``doc_id`` is ``conv_id/first_turn``, with an empty string for a null ``conv_id``.
    """
    boundaries = F.flatten(
        F.transform(
            "loss_spans",
            lambda span: F.array(span.start, span.start + span.length + len(END)),
        )
    )
    starts = F.array_prepend(boundaries, 0)
    ends = F.array_append(boundaries, F.length("text"))
    return windows_df.select(
        F.concat_ws(
            "/", null_to_empty(F.col("conv_id").cast("string")), "first_turn"
        ).alias("doc_id"),
        F.zip_with(
            starts, ends, lambda start, end: F.substring("text", start + 1, end - start)
        ).alias("texts"),
    )


def _with_prefix_sums(turns_df: DataFrame, tokens: Column) -> DataFrame:
    """Return escaped turns with their ``tokens`` and counts of preceding turns (``position``) and tokens (``start``).

    Prefix sums are computed within blocks of turn numbers and then offset by the block totals, so a whole
    conversation never has to fit in a single task.
    """
    turn = F.coalesce("turn", F.lit(_MAX_TURN))
    role = escape_markers(F.col("role"))
    text = escape_markers(F.col("text"))
    normalized_df = turns_df.select(
        "conv_id",
        turn,
        null_to_empty("role"),
        null_to_empty("text"),
        F.greatest(tokens, F.lit(1)).cast("long"),
    )
    bucketed_df = normalized_df.toDF(
        "conv_id", "turn", "role", "text", "tokens"
    ).withColumn("block", position_block("turn"))

    def sum_preceding(value: Column | str, window: Window) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    across_blocks = Window.partitionBy("conv_id").orderBy("block")
    block_totals_df = bucketed_df.groupBy("conv_id", "block").agg(
        F.count("*").alias("turns"), F.sum("tokens").alias("tokens")
    )
    offsets_df = block_totals_df.select(
        "conv_id",
        "block",
        sum_preceding("turns", across_blocks).alias("position"),
        sum_preceding("tokens", across_blocks).alias("start"),
    )
    within_block = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    return lookup(
        bucketed_df,
        offsets_df.filter(F.col("position") > 0),
        ["conv_id", "block"],
        "left",
    ).select(
        "conv_id",
        (F.zeroifnull("position") + sum_preceding(F.lit(1), within_block)).alias(
            "position"
        ),
        (F.zeroifnull("start") + sum_preceding("tokens", within_block)).alias("start"),
        "tokens",
        role.alias("role"),
        text.alias("text"),
    )


def _compute_window_spans(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Compute each window's range of new turns and the earliest token offset its history may include (``reach``).

    Token offsets are bucketed into strides that leave room for the system turn and the history. Turns that end in
    the same stride form a window. If the first starts so early that they might not fit, it gets its own window.
    """
    system_tokens = F.zeroifnull("system_tokens")
    start = F.col("start")
    end = F.col("start") + F.col("tokens")
    capacity = F.greatest(budget.tokens - system_tokens, F.lit(1))
    stride = F.greatest(capacity - budget.history_tokens, F.ceil(capacity / 2))
    stride_index = F.floor((end - system_tokens - 1) / stride)
    needs_own_window = system_tokens + (stride_index + 1) * stride - start > capacity
    is_system_prompt = (F.col("position") == 0) & (system_tokens > 0)
    spans_df = (
        turns_df.filter(~is_system_prompt)
        .groupBy(
            "conv_id",
            system_tokens.alias("system_tokens"),
            stride_index.alias("number"),
            needs_own_window.alias("alone"),
        )
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.min(start),
            F.max(end),
        )
        .toDF(
            "conv_id",
            "system_tokens",
            "number",
            "alone",
            "first_turn",
            "last_turn",
            "start",
            "end",
        )
    )
    history_budget = F.greatest(
        F.least(F.lit(budget.history_tokens), capacity - (F.col("end") - start)),
        F.lit(0),
    )
    # The system turn counts as new in the next turn's window, or gets its own window if there is no next turn.
    first_turn = F.when((system_tokens > 0) & (F.col("first_turn") == 1), 0).otherwise(
        F.col("first_turn")
    )
    return (
        spans_df.select(
            "conv_id", "system_tokens", first_turn, "last_turn", start - history_budget
        )
        .union(
            turns_df.filter(is_system_prompt).select(
                "conv_id", "system_tokens", "position", "position", "start"
            )
        )
        .toDF("conv_id", "system_tokens", "first_turn", "last_turn", "reach")
        .groupBy("conv_id", "first_turn", "system_tokens")
        .agg(F.max("last_turn").alias("last_turn"), F.min("reach").alias("reach"))
    )


def _loss_spans(window_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc.end + F.length(turn.written)
        span = F.struct(
            (end - len(END) - turn.loss_chars).alias("start"),
            turn.loss_chars.alias("length"),
        )
        spans = F.when(turn.loss_chars.isNull(), acc.spans).otherwise(
            F.array_append(acc.spans, span)
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return F.aggregate(
        window_turns, initial, accumulate_spans, lambda result: result.spans
    )
