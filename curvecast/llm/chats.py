"""Deduplicate cumulative chat snapshots and render the remaining conversations, using only Spark SQL.

A service that logs the whole conversation after every turn produces many logs that are prefixes of a longer one.
A rolling hash is computed for every proper prefix of every log, and a log is dropped if its full hash matches one.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.frames import hash_text, text_or_empty
from curvecast.operators.skew import SkewAwareLookup, with_prefix_sum, with_prefix_sums
from curvecast.session import checkpoint

_TURN_KEY = ["conv_id", "turn", "content"]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space after their first character, to prevent turn injection."""
        patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
        ]
        return F.regexp_replace(text, "|".join(patterns), "$0 ")

    def head(self, role: Column) -> Column:
        """Return the header that precedes a turn's text."""
        return F.concat(
            F.lit(self.opening), self.defused(F.translate(role, "\n", " ")), F.lit("\n")
        )

    def rendered(self, role: Column, text: Column) -> Column:
        return F.concat(self.head(role), self.defused(text), F.lit(f"{self.closing}\n"))


def _prepare_turns(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role)).alias(
            "role"
        ),
        text_or_empty().alias("text"),
    )
    return turns.withColumn(
        "content", hash_text(F.concat_ws(":", F.length("role"), "role", "text"))
    )


def _find_maximal_conversations(turn_offsets: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_chars`` for each log that is not a prefix of a longer one.

    Identical logs are deduplicated by keeping the lowest ``conv_id``.
    """
    # The rolling hash is a sum of 96-bit terms. Each term depends on its position, so the hash is order-sensitive.
    high = F.xxhash64("position", "content")
    low = F.hash("position", "content")
    terms = turn_offsets.select(
        "conv_id",
        "position",
        "chars",
        (high.cast("decimal(19, 0)") * 2**32 + low).alias("term"),
    )
    prefixes = with_prefix_sum(
        terms.drop("chars"), ["conv_id"], ["position"], "term", "hash"
    ).filter("position > 0")
    log_stats = F.struct(
        "conv_id", F.count("*").alias("n_turns"), F.sum("chars").alias("n_chars")
    )
    logs = terms.groupBy("conv_id").agg(
        F.sum("term").alias("hash"), log_stats.alias("log")
    )
    distinct_logs = logs.groupBy("hash").agg(F.min("log").alias("log"))
    return distinct_logs.join(
        prefixes.select("hash").distinct(), "hash", "left_anti"
    ).select("log.*")


def format_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the chat logs ``(conv_id, turn, role, text)`` that are not a prefix of another, one row per turn.

    Logs are compared by role and text in ``turn`` order, and the lowest ``conv_id`` is kept among duplicates. Each
    output row has ``conv_id``, a zero-based ``position``, ``n_turns``, ``role`` and the rendered ``text``.
    Concatenating the texts gives the rendered conversation, which is ``n_chars`` code points long. All offsets are
    relative to that string: ``start`` is the turn's offset, and ``trained_start:trained_end`` spans the trained role's
    text including the closing marker (both are null for other roles). No task needs to hold a whole conversation.

    Rows with a null ``conv_id`` and duplicate rows are dropped. A null ``turn`` sorts last, a null role defaults to the
    template's ``missing_role`` and null text is treated as empty. Distinct rows with the same turn number are all kept,
    ordered by content hash. Text is never truncated, and empty input produces empty output. Extra columns are ignored
    regardless of their names.
    """
    turns = _prepare_turns(conversations, template)
    role = F.col("role")
    rendered = template.rendered(role, F.col("text"))
    turn_lengths = turns.select(
        *_TURN_KEY, F.length(rendered).alias("chars")
    ).distinct()
    turn_offsets = checkpoint(
        with_prefix_sums(
            turn_lengths,
            ["conv_id"],
            _TURN_KEY[1:],
            position=F.lit(1),
            start=F.col("chars"),
        )
    )
    maximal_offsets = SkewAwareLookup(
        checkpoint(_find_maximal_conversations(turn_offsets)), "conv_id"
    ).attach_to(turn_offsets, "position", "inner")

    def get_trained_offset(offset: Column) -> Column:
        return F.when(role == template.trained_role, F.col("start") + offset)

    deduped_turns = turns.dropDuplicates(_TURN_KEY).join(maximal_offsets, _TURN_KEY)
    return deduped_turns.select(
        "conv_id",
        "position",
        "n_turns",
        "role",
        rendered.alias("text"),
        "start",
        "n_chars",
        get_trained_offset(F.length(template.head(role))).alias("trained_start"),
        get_trained_offset(F.col("chars") - 1).alias("trained_end"),
    )
