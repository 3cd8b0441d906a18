"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, repeat

from flightspark.llm.chat import ChatTemplate, compute_checksums, format_conversations
from flightspark.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    to_json_records,
    normalize_turns,
    count_records_by_layout,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

SAMPLE_TURNS = [("user", "hi"), ("assistant", "yo")]
RECORD_CASES = [
    ({"role": None, "text": None}, "single turn", [("", "")]),
    (
        {"completion": "yo", "prompt": "hi", "meta": {"prompt": 1, "tags": [1, {}]}},
        "prompt",
        SAMPLE_TURNS,
    ),
    (
        {"system": "ok", "prompt": "hi", "completion": 4},
        "prompt",
        [("system", "ok"), SAMPLE_TURNS[0], ("assistant", "4")],
    ),
    ({"question": "hi", "answer": "yo", "context": None}, "question", SAMPLE_TURNS),
    (
        {"instruction": "hi", "input": "", "output": "yo", "system": ""},
        "instruction",
        SAMPLE_TURNS,
    ),
    (
        {"instruction": "add", "input": "1", "output": None},
        "instruction",
        [("user", "add\n\n1"), ("assistant", "")],
    ),
    (
        {
            "messages": [
                {"role": role, "content": text, "id": 1} for role, text in SAMPLE_TURNS
            ]
        },
        "messages",
        SAMPLE_TURNS,
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [
                        {"type": "text", "text": "a"},
                        {"type": "image"},
                        {"text": "b"},
                    ],
                }
            ]
        },
        "message parts",
        [("user", "a\n\nb")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "yo"},
            ]
        },
        "speakers",
        SAMPLE_TURNS,
    ),
    ({"prompt": "no answer"}, None, None),
    ({"prompt": {"nested": "hi"}, "completion": "yo"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def make_records_df(spark, texts):
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "conv_id long, part long, record string")


def make_turns_df(spark, rows):
    clashing_columns = dict.fromkeys(
        ["key", "record", "turns", "part", "odd.name"], lit("taken")
    )
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).withColumns(clashing_columns)


def test_detects_layout_from_json_paths(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in RECORD_CASES),
        '{"prompt": "cut',
        "",
        None,
    ]
    actual = sorted(normalize_turns(make_records_df(spark, texts)).collect())
    assert [(row.layout, row.turns) for row in actual] == [
        *(record[1:] for record in RECORD_CASES),
        *[(None, None)] * 3,
    ]
    assert actual[1].paths == ["completion", "meta.prompt", "meta.tags[]", "prompt"]


def test_layout_counts_report_paths_needed_for_custom_layout(spark):
    records = make_records_df(
        spark,
        [json.dumps({"log": {"lines": [{"who": "bot", "says": ["a", "b"]}]}})] * 2,
    )
    (summary,) = count_records_by_layout(records).collect()
    assert (summary.layout, summary.paths, summary.records) == (
        None,
        ["log.lines[].says[]", "log.lines[].who"],
        2,
    )
    assert {
        (row.text, row.unmapped) for row in format_conversations(records).collect()
    } == {("", 1)}
    custom_layout = Layout(
        "log",
        [TurnSpec(["says[]"], speaker="who", each="log.lines")],
        roles={"bot": "assistant"},
    )
    formatted = format_conversations(records, layouts=[*LAYOUTS, custom_layout]).first()
    assert (formatted.text, formatted.loss_spans) == (
        "<|turn|>assistant<|text|>a\n\nb</s>",
        [(25, 4)],
    )
    with pytest.raises(ValueError, match="told apart"):
        normalize_turns(records, [custom_layout, Layout("twin", custom_layout.turns)])


@pytest.mark.parametrize(
    ("template", "segment_records"),
    [(ChatTemplate(), 1000), (ChatTemplate("«(", "$^", "*)", ()), 7)],
)
def test_conversations_round_trip(spark, template, segment_records):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        "\\",
        "\\\\",
        "\n",
        "<",
        "$1",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(300)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "tool\n", template.end]
    rows = [
        (
            rng.choice([0, 0, None, *range(9)]),
            rng.choice([None, *range(30)]),
            rng.choice(roles),
            t,
        )
        for t in texts
    ]
    rows += [
        *rows[:20],
        (50, 0, "assistant", generate_text(400_000, 1)),
        (51, 0, "user", "alone"),
    ]

    formatted = format_conversations(
        to_json_records(make_turns_df(spark, rows)),
        template,
        segment_records=segment_records,
    )
    segments = sorted(
        formatted.withColumn("turns", template.read_turns("text")).collect(),
        key=lambda row: row.segment,
    )
    assert max(len(row.turns) for row in segments) <= segment_records
    checksums = {
        row.conv_id: row[1:] for row in compute_checksums(formatted, template).collect()
    }
    assert set(checksums) == {row[0] for row in rows}
    for conv_id, actual in checksums.items():
        conv_rows = sorted(
            (-1 if turn_index is None else turn_index, role or "", text or "")
            for i, turn_index, role, text in rows
            if i == conv_id
        )
        turns = [turn[1:] for turn in conv_rows]
        text = "".join(row.text for row in segments if row.conv_id == conv_id)
        assert [
            turn for row in segments if row.conv_id == conv_id for turn in row.turns
        ] == turns
        assert [text.count(control) for control in template.controls] == [
            len(turns)
        ] * 3 + [0] * len(template.reserved)
        transcript = "".join(f"{role}\n{message}\n" for role, message in turns)
        loss_text = "".join(message for role, message in turns if role == "assistant")
        digests = [
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        ]
        assert actual == (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            len(text),
            0,
        )


@pytest.mark.parametrize(
    ("length", "fits"), [(20_000_000, True), (20_000_001, True), (2**27 + 1, False)]
)
def test_long_text_is_preserved_within_variant_limit_and_unmapped_above_it(
    spark, length, fits
):
    base_df = spark.range(length, length + 1, 1, 1).selectExpr(
        "id AS conv_id", "0 AS turn", "'assistant' AS role"
    )
    long_text_df = base_df.withColumn(
        "text", repeat(lit("a"), col("conv_id").cast("int"))
    )
    formatted = format_conversations(to_json_records(long_text_df)).select(
        "loss_spans", "unmapped"
    )
    assert formatted.collect() == [([(25, length)], 0) if fits else ([], 1)]


def test_malformed_records_are_skipped_and_counted_as_unmapped(spark):
    valid = '{"role": "user", "text": "hi"}'
    malformed = [
        valid[:-1],
        valid + " more",
        valid + valid,
        valid.replace('"', "'"),
        f'{{"a": oops, "value": {valid}}}',
    ]
    records = make_records_df(
        spark, [valid, valid[:-1] + ', "score": NaN}', *malformed]
    ).withColumn("conv_id", lit(1))
    checksums = compute_checksums(format_conversations(records, segment_records=2))
    assert checksums.select("n_turns", "unmapped").collect() == [(2, len(malformed))]


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>"), ("<a>", "|"), ("<a>", "\\b"), ("##", "<b>")]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_checksums(
            format_conversations(to_json_records(make_turns_df(spark, [])))
        ).collect()
        == []
    )
