"""Tests for batch file discovery, parsing and validation. All malformed inputs are synthetic."""

import json
import os
import random
from decimal import Decimal

import pytest

from cartflow.plans import deliveries
from cartflow.schemas import LANDED_FILE_SCHEMA, MAX_TEXT_LENGTHS
from cartflow.sources import batches
from cartflow.sources.files import list_files, move_files, write_files
from tests.support import parse_timestamp, frame, land, values

FILE_COLUMNS = {"file_path": "string", "body": "string"}


def make_batch_files_df(spark, bodies):
    return frame(
        spark,
        FILE_COLUMNS,
        [
            (f"enriched_carts_{index:05}.json", body)
            for index, body in enumerate(bodies)
        ],
    )


def get_validation_results(spark, bodies) -> list[tuple]:
    return [
        row[1:]
        for row in values(deliveries.validate_files(make_batch_files_df(spark, bodies)))
    ]


def test_ignores_files_not_matching_batch_name_pattern(spark):
    expected = {
        "enriched_carts_.json": "accepted",
        "a/month=2025-04/enriched_carts_1.json": "accepted",
        "enriched_carts_1.json/data.json": "ignored",
        "enriched_carts_1.json.tmp": "ignored",
        "Enriched_Carts_1.JSON": "ignored",
        "old_enriched_carts_1.json": "ignored",
    }
    validated_df = deliveries.validate_files(
        frame(spark, FILE_COLUMNS, [(path, "[]") for path in expected])
    )
    assert dict(values(validated_df, "file_path", "verdict")) == expected


def test_body_is_malformed_unless_single_array_of_objects(spark):
    bodies = [
        "",
        " ",
        "null",
        "try again",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        '["{}"]',
        "[{}",
        "[{},]",
        "[{}]]",
    ]
    bodies += [
        "[{}] x",
        "[{}] [{}]",
        "[{}],[{}]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": tru, "b": 1}]',
        '[{"a": 01}]',
    ]
    bodies += [
        '[{}]],"x":[1',
        '[{}]],"end":true} junk',
        '[{}]],"values":[[{}],[{}]',
        '[{}],[{"mark":""}]]} junk',
    ]
    assert dict(zip(bodies, get_validation_results(spark, bodies))) == dict.fromkeys(
        bodies, ("malformed", None, None)
    )


def test_accepts_duplicate_key_in_unused_field_in_new_session(spark):
    assert get_validation_results(
        spark.newSession(), ['[{"cart_id": 1, "extra": {"a": 1, "a": 2}}]']
    ) == [("accepted", 1, 0)]


def test_validation_matches_json_module_on_fuzzed_files(spark):
    valid_json = json.dumps(
        [{"a": 'say "hi" \\', "b": [1.5, {"c": None}], "d": True}, {}, {"e": -10}],
        indent=1,
    )
    rng = random.Random(5)

    def mutate_json() -> str:
        position = rng.randrange(len(valid_json) + 1)
        return (
            valid_json[:position]
            + rng.choice(["", *'[]{},:" 1e\\'])
            + valid_json[position + rng.randrange(3) :]
        )

    def get_expected_result(body: str) -> tuple:
        try:
            parsed = json.loads(body)
        except ValueError:
            parsed = None
        is_batch = isinstance(parsed, list) and all(
            isinstance(record, dict) for record in parsed
        )
        return ("accepted", len(parsed), 0) if is_batch else ("malformed", None, None)

    bodies = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        mutate_json() for _ in range(3000)
    ]
    assert dict(zip(bodies, get_validation_results(spark, bodies))) == {
        body: get_expected_result(body) for body in bodies
    }


VALID_FIELD_CASES = [
    ("cart_id", "9223372036854775807", 2**63 - 1),
    ("cart_id", "null", None),
    ("product_count", "-3.0", -3),
    ("product_count", "1e3", 1000),
    ("product_count", "100.00", 100),
    ("product_count", "0.0", 0),
    ("cart_value", "1.005", Decimal("1.01")),
    ("cart_value", "-1.005", Decimal("-1.01")),
    ("cart_value", "9999999999999999.99", Decimal("9999999999999999.99")),
    ("user_age", "1e12", 1e12),
    ("user_age", "30", 30.0),
    ("abandoned", "false", False),
    ("user_name", r'" \"Zoë\"\n"', ' "Zoë"\n'),
    ("user_gender", json.dumps("🛒" * 20), "🛒" * 20),
    (
        "event_timestamp",
        '"2025-03-09T02:30:00.000001"',
        parse_timestamp("2025-03-09 02:30:00.000001"),
    ),
]
INVALID_FIELD_VALUES = {
    "cart_id": ['"1"', "9223372036854775808", "true", "[1]"],
    "product_count": [
        "1.5",
        "1e-30",
        "1.000000000000000000001",
        "2147483648",
        '{"value": 3}',
    ],
    "cart_value": ['"1.50"', "9999999999999999.995", "1e30", "false"],
    "user_age": ['"30"', "1e400"],
    "abandoned": ['"true"', "1"],
    "user_name": ["5", "{}"],
    "event_timestamp": [
        '"2025-02-30T10:00:00"',
        '"2025-03-01T10:00:00Z"',
        '"2025-03-01T10:00:00+01:00"',
        '"2025"',
        "17",
    ],
}


def test_casts_valid_values(spark):
    parsed_df = batches.parse_batches(
        make_batch_files_df(
            spark, [f'[{{"{name}": {text}}}]' for name, text, _ in VALID_FIELD_CASES]
        )
    )
    for (name, _, expected), row in zip(
        VALID_FIELD_CASES, parsed_df.orderBy("file_path").collect(), strict=True
    ):
        assert (row[name], row.faults) == (expected, [])


def test_reports_validation_errors_for_invalid_values(spark):
    cases = [
        (name, text, "bad_type")
        for name, texts in INVALID_FIELD_VALUES.items()
        for text in texts
    ]
    cases += [
        (name, json.dumps("x" * (max_length + 1)), "too_long")
        for name, max_length in MAX_TEXT_LENGTHS.items()
    ]
    parsed_df = batches.parse_batches(
        make_batch_files_df(
            spark, [f'[{{"{name}": {text}}}]' for name, text, _ in cases]
        )
    )
    for (name, text, error_type), row in zip(
        cases, parsed_df.orderBy("file_path").collect(), strict=True
    ):
        assert list(map(tuple, row.faults)) == [(name, error_type)], text


def test_uses_legacy_timestamp_field_only_as_fallback(spark):
    legacy_ts = "2025-01-01T00:00:00"
    event_ts = "2025-02-02T00:00:00"
    records = [
        {"timestamp": legacy_ts},
        {"timestamp": legacy_ts, "event_timestamp": None},
        {"timestamp": "junk", "event_timestamp": event_ts},
        {"timestamp": "junk"},
        {"Event_Timestamp": event_ts, "app": {"timestamp": legacy_ts}},
    ]
    parsed_df = batches.parse_batches(make_batch_files_df(spark, [json.dumps(records)]))
    assert values(
        parsed_df, "record_position", "event_timestamp", "faults.field_name"
    ) == [
        (1, parse_timestamp(legacy_ts), []),
        (2, parse_timestamp(legacy_ts), []),
        (3, parse_timestamp(event_ts), []),
        (4, None, ["event_timestamp"]),
        (5, None, []),
    ]


def test_schema_drift_counts_top_level_fields_case_sensitively(spark):
    first_ts = parse_timestamp("2025-04-01")
    second_ts = parse_timestamp("2025-05-01")
    files = [
        ("enriched_carts_1.json", first_ts, '[{"cart_id": 1, "timestamp": null}, {}]'),
        (
            "enriched_carts_2.json",
            second_ts,
            '[{"cart_id": "x", "Cart_Id": {"revenue": 1}}]',
        ),
        ("enriched_carts_3.json", second_ts, '[{"cut": 1'),
        ("data.json", second_ts, '[{"ignored": 1}]'),
    ]
    assert values(
        deliveries.detect_schema_drift(frame(spark, LANDED_FILE_SCHEMA, files))
    ) == [
        ("Cart_Id", "unmapped", 1, 0, 2, 1, second_ts, second_ts),
        ("cart_id", "declared", 2, 0, 1, 2, first_ts, second_ts),
        ("timestamp", "alias", 1, 1, 2, 1, first_ts, first_ts),
    ]


def test_reads_files_with_special_characters_in_path(spark, tmp_path):
    landing = tmp_path / "land [1] é"
    bodies = {
        "enriched_carts_1.json": "[]",
        "a b/100%/month=2025-04/ü+/enriched_carts_%20.json": '[{"user_name": "Zoë"}]',
        "x/enriched_carts_empty.json": "",
    }
    write_files(
        frame(spark, FILE_COLUMNS, [*bodies.items(), ("x/data.json.gz", "plain")]),
        str(landing),
    )
    assert dict(values(batches.read_batch_files(spark, str(landing)))) == bodies
    assert (landing / "x/data.json.gz").read_text() == "plain"


def test_filters_files_by_modification_time(spark, tmp_path):
    os.utime(land(tmp_path, "enriched_carts_old.json", []), (0, 86_400))
    land(tmp_path, "enriched_carts_new.json", [])
    land(tmp_path, "enriched_carts_new_and_empty.json", "")
    files_df = batches.read_batch_files(
        spark, str(tmp_path), modified_before=parse_timestamp("2000-01-01")
    )
    assert values(files_df, "file_path") == ["enriched_carts_old.json"]


@pytest.mark.parametrize("file_path", ["../outside.json", "/outside.json"])
def test_write_files_rejects_path_traversal(spark, tmp_path, file_path):
    with pytest.raises(Exception, match="leads out of its folder"):
        write_files(
            frame(spark, FILE_COLUMNS, [(file_path, "[]")]), str(tmp_path / "landing")
        )


def test_move_files_is_idempotent_and_does_not_overwrite(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    land(source, "a/f.json", "second")
    land(target, "a/f.json", "first")
    for _ in range(2):
        move_files(
            frame(spark, {"file_path": "string"}, [("a/f.json",)]),
            str(source),
            str(target),
        )
    assert values(list_files(spark, str(target)), "file_path", "size") == [
        ("a/f.json", 5),
        ("a/f.json.1", 6),
    ]
    assert list_files(spark, str(source)).isEmpty()


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files_df = spark.newSession().range(24, numPartitions=1)
    files_df = files_df.selectExpr(
        "string(id) AS file_path", "repeat('x', 1000000) || id || '😀' AS body"
    )
    oversized_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(files_df).mapInArrow

    def count_oversized_batches(arrow_batches):
        for batch in arrow_batches:
            oversized_count.add(int(batch.nbytes > 8_000_000))
            yield batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda arrow_batches: func(count_oversized_batches(arrow_batches)),
            schema,
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_in_arrow_spy)
    write_files(files_df, str(tmp_path))
    assert oversized_count.value == 0
    assert all(
        (tmp_path / str(n)).read_text(encoding="utf-8") == f"{'x' * 1000000}{n}😀"
        for n in range(24)
    )
