"""Normalize chat records with different layouts into canonical turns using schema fingerprinting.

Each record is JSON, and its *paths* identify its nested fields, such as `messages[].role`. Its *fingerprint* is a hash
of only the paths used by some layout, so field order and extra metadata do not affect it. Layouts are declarative, and
each registers the fingerprints its fields can produce, so a single lookup selects the mapping for a record.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from flightspark.operators.rows import with_columns_no_pushdown

# Separator used when joining multiple fields or list elements into one text.
TEXT_SEPARATOR = "\n\n"

_OBJECT = "map<string, variant>"
_LIST = "array<variant>"


@dataclass(frozen=True)
class TurnSpec:
    """Location of a turn in a record: its `text` paths, and either a fixed `role` or a `speaker` path.

    If `each` is set, every element of the list at that path is a turn, and the other paths are relative to the element.
    """

    text: Sequence[str]
    role: str | None = None
    speaker: str | None = None
    each: str | None = None

    def paths(self) -> set[str]:
        relative_paths = [*self.text, *([self.speaker] if self.speaker else [])]
        return {
            f"{self.each}[].{path}" if self.each else path for path in relative_paths
        }


@dataclass(frozen=True)
class Layout:
    """A record format: its ordered `turns`, and a `roles` mapping from its speaker names to canonical roles.

    The `optional` paths may be missing from a record. If null or empty, they are skipped and produce no empty turn.
    """

    name: str
    turns: Sequence[TurnSpec]
    optional: Sequence[str] = ()
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return set().union(*(turn.paths() for turn in self.turns))

    def fingerprints(self) -> list[str]:
        optional_subsets = (
            subset
            for count in range(len(self.optional) + 1)
            for subset in combinations(self.optional, count)
        )
        return [
            _fingerprint(self.paths().difference(subset)) for subset in optional_subsets
        ]


_SYSTEM_TURN = TurnSpec(["system"], "system")
LAYOUTS = (
    Layout("single turn", [TurnSpec(["text"], speaker="role")]),
    Layout(
        "prompt",
        [
            _SYSTEM_TURN,
            TurnSpec(["prompt"], "user"),
            TurnSpec(["completion"], "assistant"),
        ],
        ["system"],
    ),
    Layout(
        "question",
        [TurnSpec(["context", "question"], "user"), TurnSpec(["answer"], "assistant")],
        ["context"],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            TurnSpec(["instruction", "input"], "user"),
            TurnSpec(["output"], "assistant"),
        ],
        ["system", "input"],
    ),
    Layout(
        "messages",
        [_SYSTEM_TURN, TurnSpec(["content"], speaker="role", each="messages")],
        ["system"],
    ),
    Layout(
        "message parts",
        [_SYSTEM_TURN, TurnSpec(["content[].text"], speaker="role", each="messages")],
        ["system"],
    ),
    Layout(
        "speakers",
        [_SYSTEM_TURN, TurnSpec(["value"], speaker="from", each="conversations")],
        ["system"],
        {"human": "user", "gpt": "assistant"},
    ),
)


def to_json_records(
    df: DataFrame, conversation_col: str = "conv_id", order_col: str | None = "turn"
) -> DataFrame:
    """Convert typed rows to `conv_id`, `part` (position in the conversation) and a JSON `record` of the other columns."""
    payload = struct(
        *(
            df[f"`{name}`"]
            for name in df.columns
            if name not in (conversation_col, order_col)
        )
    )
    return df.select(
        col(conversation_col).alias("conv_id"),
        (col(order_col) if order_col else lit(0)).cast("long").alias("part"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("record"),
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each record's `conv_id`, `part`, `paths`, `fingerprint`, `layout` and `turns` (`role`, `text`).

    A null role or text is treated as empty. Records that are null, are invalid JSON, match none of the `layouts` or
    exceed Spark's 128 MiB variant size limit are kept with a null layout and null turns. No shuffle is required, and
    each record uses a few times its size in memory.
    """
    layout_by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if (
                layout_by_fingerprint.setdefault(fingerprint, layout.name)
                != layout.name
            ):
                raise ValueError(
                    f"the layouts {layout_by_fingerprint[fingerprint]!r} and {layout.name!r} cannot be told apart"
                )
    known_paths = sorted(set().union(*(layout.paths() for layout in layouts)))
    max_depth = max(len(_split_path(path)) for path in known_paths)

    parsed_df = _parse_records(records.select("conv_id", "part", "record"))
    # Traverse one level deeper than any layout reads, to detect an object where a string is expected.
    paths_df = with_columns_no_pushdown(
        parsed_df, {"paths": _extract_paths(col("record"), max_depth + 1)}
    )
    fingerprint = sha2(
        array_join(array_intersect("paths", lit(known_paths)), "\n"), 256
    )
    layout_df = with_columns_no_pushdown(
        paths_df,
        {
            "fingerprint": fingerprint,
            "layout": _map_lookup(fingerprint, layout_by_fingerprint),
        },
    )
    turns = coalesce(
        *(
            when(col("layout") == layout.name, _extract_turns(layout))
            for layout in layouts
        )
    )
    return layout_df.withColumn("turns", turns).drop("record")


def count_records_by_layout(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count `records` per set of `paths`, with an `example` id. A null `layout` marks an unsupported format."""
    grouped = normalize_turns(records, layouts).groupBy(
        "layout", "fingerprint", "paths"
    )
    return grouped.agg(F.count("*").alias("records"), F.min("conv_id").alias("example"))


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each `record` into a variant, or null if it is invalid JSON.

    `try_parse_json` rejects strings longer than 20 million characters. Only `from_json` allows raising that limit,
    and only for a field, so the record is wrapped in an object and parsed as its field.
    """
    wrapped_json = concat(lit('{"value":'), "record", lit("}"))
    options = {
        "maxStringLen": str(2**31 - 1),
        "allowSingleQuotes": "false",
        "columnNameOfCorruptRecord": "damaged",
    }
    parsed_df = with_columns_no_pushdown(
        records,
        {"record": from_json(wrapped_json, "value variant, damaged string", options)},
    )
    return parsed_df.withColumn(
        "record", when(col("record.damaged").isNull(), col("record.value"))
    )


def _fingerprint(paths: Iterable[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _split_path(path: str) -> list[str]:
    return path.replace("[]", ".[]").split(".")


def _extract_paths(record: Column, depth: int) -> Column:
    """Return the sorted, distinct paths of a record's values, including nulls, up to `depth` levels deep."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        entries = map_entries(try_variant_get(value, "$", _OBJECT))
        items = try_variant_get(value, "$", _LIST)
        return coalesce(
            transform(
                entries,
                lambda entry: make_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                items, lambda item: make_node(concat_ws("", path, lit("[]")), item)
            ),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    return sort_array(array_distinct(array_compact(nodes["path"])))


def _extract_turns(layout: Layout) -> Column:
    def build_turn(spec: TurnSpec, value: Column) -> Column:
        role = _text(value, spec.speaker) if spec.speaker else lit(spec.role)
        texts = (nullif(_text(value, path), lit("")) for path in spec.text)
        canonical_role = coalesce(_map_lookup(role, layout.roles), role, lit(""))
        return struct(
            canonical_role.alias("role"),
            concat_ws(TEXT_SEPARATOR, *texts).alias("text"),
        )

    def build_turn_array(spec: TurnSpec) -> Column:
        values = (
            try_variant_get("record", f"$.{spec.each}", _LIST)
            if spec.each
            else array("record")
        )
        turns = coalesce(
            transform(values, lambda value: build_turn(spec, value)), array()
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if spec.paths() <= set(layout.optional)
            else turns
        )

    return concat(*map(build_turn_array, layout.turns))


def _text(value: Column, path: str) -> Column:
    outer, is_list, inner = path.partition("[]")
    json_path = f"$.{outer}" if outer else "$"
    if not is_list:
        return try_variant_get(value, json_path, "string")
    parts = transform(
        try_variant_get(value, json_path, _LIST),
        lambda part: _text(part, inner.removeprefix(".")),
    )
    return array_join(parts, TEXT_SEPARATOR)


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    keys, values = (
        lit(list(items)).cast("array<string>")
        for items in (mapping.keys(), mapping.values())
    )
    return try_element_at(map_from_arrays(keys, values), key)
