"""Tests for publishing JSON Lines. The malformed lines are synthetic test data."""

import json
import random
from contextlib import suppress
from decimal import Decimal

import pytest
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from ironquarry.functions.outsize_json import truncate_json
from ironquarry.operators import inference
from ironquarry.operators.uploads import accepted_records, read_jsonl
from ironquarry.plans import publish, upkeep
from ironquarry.plans.publish import (
    UploadRefused,
    publish_files,
    publish_inferred_files,
)
from ironquarry.plans.trials import create_scratch_dataset
from ironquarry.queries import publishing, publishing_sql
from ironquarry.reports.uploads import infer_upload_schema
from ironquarry.schemas import RECORD_SCHEMA, SchemaMismatchError
from ironquarry.sources.dataset import Dataset, read_published, write_published
from ironquarry.sources.jsonl import read_numbered_lines, read_output
from ironquarry.sources.tables import Tables
from tests.brute_force import BruteForceOracle, group_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_test_data_path,
    make_record,
    rows_of,
    run_sql,
    collect_column,
    make_word_quality_gate,
    write_tables,
)


@pytest.fixture
def dataset(tmp_path):
    return str(tmp_path / "dataset")


@pytest.fixture
def upload(tmp_path):
    """Provide a helper that writes JSON values or raw lines to a file and returns its path."""

    def write_upload(name, *lines):
        encoded = (
            line if isinstance(line, bytes) else json.dumps(line).encode()
            for line in lines
        )
        (tmp_path / name).write_bytes(b"\n".join(encoded))
        return str(tmp_path / name)

    return write_upload


def read_accepted_records(tables):
    return accepted_records(tables.read("upload_lines"))


def make_upload_lines(spark, *texts):
    return make_df(
        spark, [(1, "a.jsonl", n, text) for n, text in enumerate(texts)], "upload_lines"
    )


def test_publish_creates_dataset_then_appends(spark, dataset, upload):
    first = upload("first.jsonl", make_record(), b"", b'{"extra":\r1}\r')
    second = upload("new rows [2]+%41.jsonl", make_record(content="a\u2028b\x00\x85"))
    assert publish_files(spark, dataset, first) == 2
    assert publish_files(spark, dataset, [second, upload("empty.jsonl"), second]) == 2
    expected = [make_record(), dict.fromkeys(RECORD_SCHEMA.names)] + [
        make_record(content="a\u2028b\x00\x85")
    ] * 2
    assert_same_rows(read_published(spark, dataset), expected)


def test_empty_upload_creates_an_empty_dataset(spark, dataset, upload):
    assert publish_files(spark, dataset, upload("empty.jsonl")) == 0
    assert Dataset(spark, dataset).exists()


def test_invalid_paths_are_rejected_before_writing(spark, dataset, upload, tmp_path):
    valid_path = upload("good.jsonl", make_record())
    with pytest.raises(FileNotFoundError):
        publish_files(spark, dataset, [valid_path, str(tmp_path / "absent.txt")])
    for name in ("rows.txt", "rows.JSONL", "_rows.jsonl"):
        with pytest.raises(ValueError, match=name):
            publish_files(spark, dataset, [valid_path, upload(name, make_record())])
    with pytest.raises(ValueError):
        publish_files(spark, dataset, [])
    (tmp_path / "killed.jsonl" / "_temporary").mkdir(parents=True)
    with pytest.raises(ValueError, match="not finished"):
        publish_files(spark, dataset, str(tmp_path / "killed.jsonl"))
    assert not (tmp_path / "dataset").exists()


@pytest.mark.parametrize(
    "stray", ["_b.jsonl", "c.txt", "more/.d.jsonl", "_more/e.jsonl"]
)
def test_folder_with_hidden_or_non_jsonl_files_is_rejected(
    spark, dataset, upload, tmp_path, stray
):
    folder = tmp_path / "batch.jsonl"
    (folder / "more").mkdir(parents=True)
    for name in ("a.jsonl", "more/a.jsonl"):
        upload(f"batch.jsonl/{name}", make_record())
    assert publish_files(spark, dataset, str(folder)) == 2

    (folder / stray).parent.mkdir(exist_ok=True)
    upload(f"batch.jsonl/{stray}", make_record())
    with pytest.raises(ValueError, match="hidden name|does not end in"):
        publish_files(spark, dataset, str(folder))


@pytest.mark.parametrize(
    "bad", [b'{"num_tokens": "5"}', b'{"content": "cut', b'{"a": "\xff"}']
)
def test_one_invalid_line_rejects_entire_upload(spark, dataset, upload, bad):
    valid_path = upload("good.jsonl", make_record())
    publish_files(spark, dataset, valid_path)
    with pytest.raises(UploadRefused, match="bad.jsonl"):
        publish_files(
            spark, dataset, [valid_path, upload("bad.jsonl", make_record(), bad)]
        )
    with pytest.raises(UploadRefused, match="bad.jsonl"):
        publish.read_upload(
            spark, [valid_path, upload("bad.jsonl", make_record(), bad)]
        )
    assert_same_rows(read_published(spark, dataset), [make_record()])
    assert Dataset(spark, dataset).unused_folders() == []


def test_sequential_file_uploads_match_batch_publish(
    spark, dataset, upload, odd_folder
):
    for _, lines in group_rows(
        BruteForceOracle(odd_folder).table("upload_lines"), "upload_id"
    ):
        paths = [
            upload(
                file_key["file_name"],
                *(line["line_text"].encode() for line in file_lines),
            )
            for file_key, file_lines in group_rows(lines, "file_name")
        ]
        with suppress(ValueError):
            publish_files(spark, dataset, paths)
    assert_matches_sql(
        read_published(spark, dataset), odd_folder, publishing_sql.WRITE_PUBLISHED
    )


def test_line_must_be_exactly_one_valid_json_object(spark):
    suffixes = ["]", ",", ",1]", ",{}", "] [", " x", "}", "\x00", "\f", "// note"]
    nonstandard_lines = [
        "\ufeff{}",
        '{"a": "\t"}',
        '{"a": 01}',
        '{"a": "\\q"}',
        "{a: 1}",
    ]
    lines = make_upload_lines(
        spark, *("{}" + suffix for suffix in suffixes), *nonstandard_lines
    )
    assert set(collect_column(read_jsonl(lines), "status")) == {"not_object"}


def test_unpaired_surrogates_are_rejected_only_in_schema_field_values(spark):
    nested_array = "[" * 1_100 + "]" * 1_100
    status_by_line = {
        r'{"content": "a", "x": "\ud800"}': "ok",
        r'{"content": "a", "\uDC00": [{"\ud800\ud800": 1}]}': "ok",
        r'{"content": "a", "branch": "\\ud800 \ud83d\ude00"}': "ok",
        rf'{{"content": "a", "\ud800": {nested_array}, "\ud801": "\ud802"}}': "ok",
        '{"content": "a", "' + r"\ud800" * 3_000 + '": 1}': "ok",
        r'{"content": "a\ud800"}': "wrong_type",
        r'{"content": "\\\ude00\ud83d"}': "wrong_type",
        r'{"licenses": ["mit", "\udfff"]}': "wrong_type",
        rf'{{"branch": "\ud800", "x": {nested_array}}}': "wrong_type",
        r'{"x": "\u00\ud800"}': "not_object",
        r'{"x": "\ud8zz"}': "not_object",
    }
    rows = rows_of(
        read_jsonl(make_upload_lines(spark, *status_by_line)).orderBy("line_no")
    )
    expected = [
        (status, "a" if status == "ok" else None) for status in status_by_line.values()
    ]
    assert [(row["status"], row["content"]) for row in rows] == expected


def test_lines_below_and_above_parser_limits_are_accepted(spark):
    extra_fields = [f'"x": {"[" * n}{"]" * n}' for n in (499, 998, 999, 1_000)]
    extra_fields += [f'"x": {"1" * n}.{"1" * n}e-{"0" * n}' for n in (249, 333, 334)]
    extra_fields += [f'"{"k" * n}": 1' for n in (49_900, 50_001)]
    lines = make_upload_lines(
        spark, *(f'{{"content": "a", {field}}}' for field in extra_fields)
    )
    assert collect_column(read_jsonl(lines), "content") == ["a"] * len(extra_fields)
    assert collect_column(accepted_records(lines), "content") == ["a"] * len(
        extra_fields
    )


def test_very_long_text_is_not_truncated(spark, upload):
    content = "x" * 21_000_000
    (row,) = rows_of(
        read_jsonl(make_upload_lines(spark, json.dumps({"content": content})))
    )
    assert row["status"] == "ok" and row["content"] == content
    (row,) = rows_of(read_output(spark, upload("long.jsonl", {"content": content})))
    assert row["content"] == content


def test_numeric_types_are_inferred_from_literal_syntax(spark):
    types = {
        "-0": "integer",
        "9223372036854775808": "integer",
        "-9223372036854775809": "integer",
        "1" + "0" * 400: "integer",
        "1.0": "float",
        "1E2": "float",
        "1e30": "float",
        "10000000000000000000.0": "float",
    }
    for expected_types in (
        types,
        types | {"1" * 2_000: "integer", "1e" + "0" * 2_000: "float"},
    ):
        line = (
            "{"
            + ", ".join(f'"{literal}": {literal}' for literal in expected_types)
            + "}"
        )
        inferred_fields = rows_of(infer_upload_schema(make_upload_lines(spark, line)))
        assert {
            row["field_name"]: row["json_type"] for row in inferred_fields
        } == expected_types


def parse_strict_json_object(line):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    with suppress(ValueError):
        value = json.loads(line, object_pairs_hook=reject_duplicate_keys)
        return value if isinstance(value, dict) else None


def test_fallback_parser_matches_stdlib_json():
    def truncate_depth(value, depth):
        if isinstance(value, dict):
            return {
                key: truncate_depth(child, depth - 1)
                for key, child in value.items()
                if depth
            }
        if isinstance(value, list):
            return [truncate_depth(child, depth - 1) for child in value if depth]
        return value

    valid_json = r'{ "a" : [ 1 , [ { "b" : null } ] , { } ] , "b" : { "a" : -0.5e3 , "c" : "\n" } }'
    rng = random.Random(0)
    replacements = [*valid_json.split(), r'"\u0061"', "01", '"', "", "", "\t", "\f"]
    for _ in range(20_000):
        tokens = valid_json.split()
        for index in rng.sample(range(len(tokens) + 1), rng.randint(0, 2)):
            tokens[index : index + rng.randint(0, 3)] = [rng.choice(replacements)]
        line = " ".join(tokens)
        members = truncate_json(line)
        actual = members and {key: json.loads(text) for key, text in members.items()}
        assert actual == truncate_depth(parse_strict_json_object(line), 2), line


def test_line_numbers_are_correct_across_file_splits(spark, upload, settings):
    settings("spark.sql.files.maxPartitionBytes", "300")
    paths = [upload(name, *range(1, 501)) for name in ("a.jsonl", "b c+.jsonl")]
    lines = rows_of(read_numbered_lines(spark, paths))
    assert len(lines) == 1000
    assert all(line["line_no"] == int(line["line_text"]) for line in lines)
    assert {line["file_name"] for line in lines} == {f"file:{path}" for path in paths}


@pytest.mark.parametrize(
    "job",
    [
        lambda tables, root: publish.publish_new_only(
            root, read_accepted_records(tables)
        ),
        lambda tables, root: publish.upsert_published(
            root, read_accepted_records(tables)
        ),
        lambda tables, root: upkeep.compact_published(tables.spark, root),
        lambda tables, root: upkeep.recount_published(
            tables.spark, root, make_word_quality_gate()
        ),
    ],
    ids=["new_only", "upsert", "compact", "recount"],
)
def test_job_is_idempotent(spark, odd_folder, job):
    tables = Tables(spark, odd_folder)
    root = create_scratch_dataset(tables)
    job(tables, root)
    first_run_rows = rows_of(read_published(spark, root))
    job(tables, root)
    assert_same_rows(read_published(spark, root), first_run_rows)


def test_ordered_incremental_upserts_match_single_upsert(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    root = create_scratch_dataset(tables)
    records = read_accepted_records(tables)
    for predicate in ("upload_id < 2", "upload_id BETWEEN 2 AND 6", "upload_id > 6"):
        publish.upsert_published(root, records.where(predicate))
    assert_matches_sql(
        read_published(spark, root), odd_folder, publishing_sql.UPSERT_PUBLISHED
    )


def test_upsert_rewrites_only_folders_with_updated_rows(spark, dataset, upload):
    for path in ("a.cbl", "b.cbl", "c.cbl"):
        write_published(
            make_df(spark, [make_record(file_path=path), make_record()]), dataset
        )
    first, _, third = Dataset(spark, dataset).manifest().folders

    updated = make_record(file_path="b.cbl", content="newer")
    records = publish.read_upload(spark, upload("newer.jsonl", updated))
    assert publish.upsert_published(dataset, records) == 6
    assert list(Dataset(spark, dataset).manifest().folders)[:-1] == [first, third]
    unchanged = [
        make_record(file_path="a.cbl"),
        make_record(file_path="c.cbl"),
        *[make_record()] * 3,
    ]
    assert_same_rows(read_published(spark, dataset), [updated, *unchanged])


def to_json_value(value, data_type):
    """Convert a stored Spark value back to the JSON value it represents."""
    if value is None or not isinstance(
        data_type, VariantType | ArrayType | MapType | StructType
    ):
        return value
    if isinstance(data_type, VariantType):
        return value.toPython()
    if isinstance(data_type, ArrayType):
        return [to_json_value(child, data_type.elementType) for child in value]
    if isinstance(data_type, MapType):
        return {
            key: to_json_value(child, data_type.valueType)
            for key, child in value.items()
        }
    members = {}
    for field, field_value in zip(data_type, value):
        child, role = to_json_value(field_value, field.dataType), field.metadata.get(
            "json_role"
        )
        if role is None:
            members[field.metadata.get("json_key", field.name)] = child
        elif child:
            members |= json.loads(child) if role == "_line" else child
    return members


def canonical(value):
    """Normalize a JSON value: drop null fields, sort keys and convert whole numbers to int."""
    if isinstance(value, dict):
        return {
            key: canonical(value[key])
            for key in sorted(value)
            if value[key] is not None
        }
    if isinstance(value, list):
        return list(map(canonical, value))
    if isinstance(value, float | Decimal):
        return int(value) if value == int(value) else float(value)
    return value


def assert_published_matches(published_df, expected):
    actual = [
        canonical(to_json_value(row, published_df.schema))
        for row in published_df.collect()
    ]
    assert sorted(map(repr, actual)) == sorted(
        repr(canonical(record)) for record in expected
    )


def test_inferred_schema_preserves_heterogeneous_values(spark, dataset, upload):
    records = [
        {
            "n": 1,
            "x": 1,
            "mixed": 5,
            "tags": [],
            "at": {"a.b": True},
            "none": None,
            "void": {},
        },
        {
            "n": 2,
            "x": 2.5,
            "mixed": ["a"],
            "tags": [{"OBJECT<`": 1}],
            "N": "big",
            "": 0,
        },
        {"mixed": "5", "huge": 12345678901234567890123, "near": 2**53 + 1},
        {"huge": 1, "near": 0.5, "deep": json.loads("[" * 40 + "1" + "]" * 40)},
        {"n": 3, "beyond": 10**40 + 1},
        {"n": 4, "k" * 50_001: "0" * 50},
    ]
    assert publish_inferred_files(spark, dataset, upload("shapes.jsonl", *records)) == 6
    published_df = read_published(spark, dataset)
    assert_published_matches(published_df, records)
    types = {"N": "string", "n_2": "bigint", "x": "double", "huge": "decimal(38,0)"}
    assert (types | {"mixed": "variant", "near": "variant"}).items() <= set(
        published_df.dtypes
    )


def test_high_cardinality_keys_are_stored_in_maps(spark, dataset, upload, monkeypatch):
    monkeypatch.setattr(inference, "MAX_COLUMNS", 2)
    records = [
        {"id": n, "symbols": {f"s{n}": {"at": n}}, f"own{n}": [n]} for n in range(300)
    ]
    for _ in range(2):
        publish_inferred_files(spark, dataset, upload("maps.jsonl", *records))
    published_df = read_published(spark, dataset)
    map_type = "map<string,variant>"
    assert published_df.dtypes == [
        ("id", "bigint"),
        ("symbols", map_type),
        ("_other", map_type),
    ]
    assert_published_matches(published_df, records * 2)


def test_unrepresentable_value_does_not_affect_other_columns(spark, dataset, upload):
    unrepresentable = [
        "1" * 39,
        "[1, -1e999]",
        r'"\ud800"',
        "[" * 1_100 + "]" * 1_100,
        "1" * 2_000,
    ]
    lines = [
        f'{{"content": "1e999 \\" {"2" * 40}", "x": {value}, "n": -7}}'
        for value in unrepresentable
    ]
    publish_inferred_files(spark, dataset, upload("a.jsonl", *map(str.encode, lines)))
    expected = [
        {"content": f'1e999 " {"2" * 40}', "n": -7, "_line": line} for line in lines
    ]
    assert_same_rows(read_published(spark, dataset).drop("x"), expected)
    with pytest.raises(UploadRefused):
        publish_inferred_files(
            spark, dataset, upload("b.jsonl", b'{"x": 0' + b"1" * 39 + b"}")
        )


def test_excess_struct_keys_are_stored_in_overflow_field(
    spark, dataset, upload, monkeypatch
):
    monkeypatch.setattr(inference, "MAX_COLUMNS", 4)

    def make_fields(prefix, count):
        return {f"{prefix}{n}": n for n in range(count)}

    records = [
        {"at": make_fields("a", 40), "all": [{"in": make_fields("a", 40)}], "once": 1},
        {
            "at": make_fields("b", 40),
            "all": [{"in": make_fields("b", 40)}, None, {"in": None}],
        },
        {"at": make_fields("c", 300) | {"a1": 5}, "all": None, **make_fields("top", 9)},
    ]
    for record in records:
        publish_inferred_files(spark, dataset, upload("a.jsonl", record))
    published_df = read_published(spark, dataset)
    assert_published_matches(published_df, records)
    assert len(published_df.schema["at"].dataType) == inference.MAX_NESTED_FIELDS + 1
    incompatible_record = {"at": make_fields("0", 99) | {"a1": ""}}
    with pytest.raises(SchemaMismatchError, match=r"at\.a1"):
        publish_inferred_files(spark, dataset, upload("a.jsonl", incompatible_record))


def test_inferred_schema_evolves_without_data_loss(spark, dataset, upload):
    publish_inferred_files(
        spark, dataset, upload("a.jsonl", {"n": 1, "x": 0.5, "at": {"a": 1}})
    )
    publish_inferred_files(
        spark, dataset, upload("b.jsonl", {"x": 2, "at": {"b": "c"}, "X": True})
    )
    for incompatible_record in (
        {"n": 1.5},
        {"n": "1"},
        {"at": [1]},
        {"at": {"a": {"deeper": 1}}},
    ):
        with pytest.raises(SchemaMismatchError):
            publish_inferred_files(
                spark, dataset, upload("c.jsonl", incompatible_record)
            )
    with pytest.raises(UploadRefused):
        publish_inferred_files(spark, dataset, upload("d.jsonl", {"n": 2}, [1]))
    assert_same_rows(
        read_published(spark, dataset),
        [
            {"n": 1, "x": 0.5, "at": {"a": 1, "b": None}, "X_2": None},
            {"n": None, "x": 2.0, "at": {"a": None, "b": "c"}, "X_2": True},
        ],
    )


def test_publish_with_inferred_schema_skips_invalid_uploads(spark, tmp_path):
    lines = [
        (1, "a.jsonl", 1, '{"n": 1}'),
        (1, "a.jsonl", 2, " "),
        (2, "a.jsonl", 1, '{"n": 2, "lost": 1}'),
        (2, "a.jsonl", 2, "{"),
        (3, "a.txt", 1, '{"n": 3}'),
        (4, "a.jsonl", 1, "{}"),
    ]
    folder = write_tables(tmp_path, upload_lines=lines)
    assert_same_rows(
        publishing.publish_inferred_schema(spark, folder), [{"n": 1}, {"n": None}]
    )


@pytest.mark.parametrize(
    "query, table",
    [
        (publishing.publish_inferred_schema, "upload_lines"),
        (publishing.publish_freeform_uploads, "freeform_lines"),
    ],
)
def test_publish_with_inferred_schema_preserves_sample_upload_values(
    spark, query, table
):
    folder = get_test_data_path("sf0.01")
    expected = []
    for _, lines in group_rows(BruteForceOracle(folder).table(table), "upload_id"):
        records = [
            parse_strict_json_object(line["line_text"])
            for line in lines
            if line["line_text"].strip()
        ]
        if None not in records and all(
            line["file_name"].endswith(".jsonl") for line in lines
        ):
            expected += records
    assert expected
    published_df = query(spark, folder)
    assert_published_matches(published_df, expected)
    assert len(published_df.toArrow()) == len(expected)


def test_publish_with_inferred_schema_handles_edge_case_uploads(spark, odd_folder):
    rejected_sql = (
        f"FROM ({publishing_sql.REJECTED_UPLOAD_LINES}) WHERE reason <> 'wrong_type'"
    )
    lines = run_sql(
        odd_folder, f"FROM upload_lines ANTI JOIN ({rejected_sql}) USING (upload_id)"
    )
    expected_count = sum(bool(line.strip()) for line in lines["line_text"].to_pylist())
    assert (
        publishing.publish_inferred_schema(spark, odd_folder).count() == expected_count
    )
