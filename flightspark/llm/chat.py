"""Format conversations as training text with a loss mask, using an encoding that round-trips losslessly."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from flightspark.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from flightspark.llm.corpus import materialize_result
from flightspark.llm.tasks import Columns, map_batches
from flightspark.operators.ordering import number_rows_per_key

RECORDS_PER_SEGMENT = 1000

_SPANS_TYPE = "array<struct<start: int, length: int>>"
_CHECKSUMS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, unmapped long"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `start`, role, `body`, text and `end`. The loss mask covers the text of `learnt` roles.

    The three delimiters and the `reserved` special tokens are the *control strings*. To keep them out of roles and
    text, each occurrence is escaped with a backslash after its first character, and literal backslashes are doubled.
    """

    start: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "</s>"
    reserved: Sequence[str] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    learnt: Sequence[str] = ("assistant",)

    def __post_init__(self):
        for control in self.controls:
            if (
                len(control) < 2
                or "\\" in control
                or sum(control in other for other in self.controls) > 1
            ):
                raise ValueError(
                    f"{control!r} is too short, holds a backslash or is part of another control string"
                )
        for left, right in product(self.controls, repeat=2):
            if any(right.startswith(left[offset:]) for offset in range(1, len(left))):
                raise ValueError(
                    f"the end of {left!r} could be read as the start of {right!r}"
                )

    @property
    def controls(self) -> list[str]:
        return [self.start, self.body, self.end, *self.reserved]

    def escape(self, text: Column) -> Column:
        first_char_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, text: Column | str) -> Column:
        """Parse formatted `text` into an array of turns, each with its original `role` and `text`."""

        def parse_turn(raw_turn: Column) -> Column:
            role, content = (
                self.unescape(substring_index(raw_turn, self.body, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), content.alias("text"))

        turn_pattern = lit(f"(?s){re.escape(self.start)}(.*?){re.escape(self.end)}")
        return transform(regexp_extract_all(text, turn_pattern), parse_turn)

    def read_loss(self, text: Column | str, spans: Column | str) -> Column:
        """Extract the loss `spans` from formatted `text`, unescape them and concatenate them without a separator."""
        parts = transform(
            spans,
            lambda span: self.unescape(substr(text, span["start"] + 1, span["length"])),
        )
        return array_join(parts, "")


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    segment_records: int = RECORDS_PER_SEGMENT,
) -> DataFrame:
    """Format `records` (`conv_id`, `part`, `record`) in any of the given `layouts`; see `chat_layouts.to_json_records`.

    For each `conv_id`, the output has its `text`, its `loss_spans` (zero-based `start` and `length`, in code points)
    and the count of `unmapped` records, which produced no turns. A conversation with more than `segment_records`
    records is flagged `is_cut` and split into rows of up to that many, numbered by `segment`, whose texts concatenate
    to the full conversation. It is ordered with a range-partitioned sort, so no task holds more than one segment.
    A single text is never split, but a record over 128 MiB exceeds Spark's variant size limit and counts as `unmapped`.

    Records are ordered by `part`, nulls first, with ties broken by their turns. Duplicates are kept.
    Records with a null ID form one conversation, and a null role or text is treated as an empty string.
    """
    if segment_records < 1:
        raise ValueError(f"a segment needs at least 1 record, not {segment_records}")
    key = struct("conv_id").alias("key")
    oversized_keys = materialize_result(
        records.groupBy(key).count().filter(col("count") > segment_records),
        "long-conversations",
    )
    parts = normalize_turns(records, layouts).select(key, "part", "turns")
    unsplit = _assemble_segments(
        parts.join(oversized_keys, "key", "left_anti"), lit(0), False, template
    )
    if oversized_keys.isEmpty():
        return unsplit
    numbered = number_rows_per_key(
        parts.join(oversized_keys, "key", "left_semi"),
        ["key"],
        ["part", "turns"],
        "number",
        start=0,
    )
    segment = call_function("div", col("number"), lit(segment_records))
    return unsplit.union(_assemble_segments(numbered, segment, True, template))


def compute_checksums(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each conversation from its `formatted` text and loss mask, and compute checksums to compare with the source.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline. `loss_chars` and
    `loss_sha256` describe the unescaped text in the loss spans, and `formatted_chars` is the total formatted length.
    A conversation is complete only if it has no `unmapped` records.
    SHA-256 is sequential, so the segments of a split conversation stream through one task; other rows are not shuffled.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    parsed = formatted.withColumn("turns", template.read_turns("text")).select(
        "conv_id",
        "segment",
        "is_cut",
        size("turns").alias("n_turns"),
        array_join(transform("turns", serialize_turn), "").alias("lines"),
        template.read_loss("text", "loss_spans").alias("loss"),
        length("text").alias("chars"),
        "unmapped",
    )
    segmented = (
        parsed.filter("is_cut")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    schema = f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, {_CHECKSUMS_SCHEMA}"
    return map_batches(parsed.filter(~col("is_cut")), _checksum_batches, schema).union(
        map_batches(segmented, _checksum_batches, schema)
    )


def _assemble_segments(
    parts: DataFrame, segment: Column, is_cut: bool, template: ChatTemplate
) -> DataFrame:
    def escape_turn(turn: Column) -> Column:
        role, text = (
            template.escape(turn[name]).alias(name) for name in ("role", "text")
        )
        return struct(role, text, turn["role"].isin(*template.learnt).alias("learnt"))

    sorted_turns = sort_array(collect_list(struct("part", "turns")))["turns"]
    aggregated = parts.groupBy("key", segment.cast("long").alias("segment")).agg(
        transform(flatten(array_compact(sorted_turns)), escape_turn).alias("turns"),
        count_if(col("turns").isNull()).alias("unmapped"),
    )
    text = _render_turns(template).alias("text")
    spans = _loss_spans(template).alias("loss_spans")
    return aggregated.select(
        "key.conv_id", "segment", lit(is_cut).alias("is_cut"), text, spans, "unmapped"
    )


def _render_turns(template: ChatTemplate) -> Column:
    start, body, end = map(lit, (template.start, template.body, template.end))
    return array_join(
        transform(
            "turns", lambda turn: concat(start, turn["role"], body, turn["text"], end)
        ),
        "",
    )


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + length(turn["role"]) + len(template.start + template.body)
        span = struct(start.alias("start"), length(turn["text"]).alias("length"))
        spans = when(turn["learnt"], concat(acc["spans"], array(span))).otherwise(
            acc["spans"]
        )
        return struct(
            (start + span["length"] + len(template.end)).alias("at"),
            spans.alias("spans"),
        )

    return aggregate(
        "turns",
        struct(lit(0).alias("at"), array().cast(_SPANS_TYPE).alias("spans")),
        accumulate_spans,
    )["spans"]


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def checksum_conversation(conv_id, segments: Iterator[dict]) -> tuple:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        unmapped = 0
        for segment in segments:
            turns_hash.update(segment["lines"].encode())
            loss_hash.update(segment["loss"].encode())
            n_turns += segment["n_turns"]
            loss_chars += len(segment["loss"])
            formatted_chars += segment["chars"]
            unmapped += segment["unmapped"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            unmapped,
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    checksums = (
        checksum_conversation(*group) for group in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(checksums, 10_000)):
        yield [list(column) for column in zip(*chunk)]
