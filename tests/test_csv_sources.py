import csv
import io
import random
from itertools import cycle

import pytest
from py4j.protocol import Py4JJavaError

from leadsieve.errors import (
    InputError,
    MalformedRecordError,
    MissingColumnError,
    MissingInputError,
)
from leadsieve.settings import WHOLE_FILE_BYTES
from leadsieve.sources import records as record_source
from leadsieve.sources import split_records as split_source
from leadsieve.sources.crm import SINGLE_LINE_EXPORTS, read_raw
from leadsieve.sources.csv_files import (
    FILE_ORDER,
    read_header,
    read_text_columns,
    write_csv,
)
from leadsieve.sources.records import read_records
from leadsieve.sources.schemas import LEADS, ORDERS, TASKS
from leadsieve.sources.split_records import split_records
from leadsieve.sources.tables import create_local_table, write_table
from tests.spoiled_data import EDGE_CASE_STRINGS
from tests.support import (
    get_executed_plan,
    read_report,
    collect_sorted_rows,
    session_options,
)


def generate_random_strings(count: int) -> list[str]:
    """Generate synthetic strings that include CSV special characters."""
    rng = random.Random(5)
    return [
        "".join(rng.choices('ab ,""\n\r\\#\té', k=rng.randrange(1, 7)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("rejects", [None, "_rejects"])
def test_arbitrary_strings_round_trip(spark, tmp_path, rejects):
    texts = [
        text for text in (*EDGE_CASE_STRINGS, *generate_random_strings(3_000)) if text
    ]
    records = list(zip(texts, reversed(texts)))
    write_csv(create_local_table(spark, records, "a string, b string"), str(tmp_path))
    header = read_header(spark, str(tmp_path))
    rejects_path = rejects and str(tmp_path / rejects)
    result_df = read_text_columns(
        spark, str(tmp_path), header, rejects_path=rejects_path
    )
    assert [row[:2] for row in result_df.orderBy(FILE_ORDER).collect()] == records


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        ('a,b\n1\n2,"y\n3,z"', [("1", None), ("2", "y\n3,z")]),
        ('a,b\n"Big" Co,x\n', [('"Big" Co', "x")]),
        ("\na,b\n1,x\n", [("1", "x")]),
        ("a,b\r1,x\r2,y\r", [("1", "x"), ("2", "y")]),
    ],
    ids=[
        "short and long records",
        "text after a quote",
        "blank first line",
        "carriage returns",
    ],
)
def test_irregular_files_parse_identically_under_any_size_config(
    spark, either_size, tmp_path, content, rows
):
    (tmp_path / "untidy.csv").write_bytes(content.encode())
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "4"}):
        assert (
            collect_sorted_rows(
                read_text_columns(
                    spark, str(tmp_path), read_header(spark, str(tmp_path))
                ),
                "a",
                "b",
            )
            == rows
        )


@pytest.mark.parametrize("single_line", [False, True])
@pytest.mark.parametrize(
    ("broken", "last", "verdict"),
    [
        ('2,"y', "4,w", "open_quote"),
        ('2,"y', '4,"w"', "open_quote"),
        ('"2,y', "4,w", "open_quote"),
        ("2,y,", "4,w", "extra_fields"),
    ],
    ids=["never closed", "closed by a later field", "first field", "too many fields"],
)
def test_malformed_record_is_reported_without_losing_valid_records(
    spark, tmp_path, single_line, broken, last, verdict
):
    # The malformed input is synthetic.
    path = tmp_path / "leads.csv"
    rejects_path = tmp_path / "rejects"
    path.write_text(f'a,b\n1," x, ""y"""\n{broken}\n3\n{last}')
    with pytest.raises(
        MalformedRecordError,
        match=rf"1\. The first is record 3 of leads.csv \({verdict}\)",
    ):
        read_text_columns(spark, str(path), ["a", "b"], single_line)
    rows = (
        read_text_columns(spark, str(path), ["a", "b"], single_line, str(rejects_path))
        .orderBy(FILE_ORDER)
        .collect()
    )
    assert [row[:2] for row in rows] == [("1", ' x, "y"'), ("3", None), ("4", "w")]
    assert read_report(rejects_path) == [
        {"file_name": "leads.csv", "line_no": "3", "verdict": verdict, "line": broken}
    ]


@pytest.mark.parametrize(
    ("last", "declared", "is_split"),
    [
        (("z", "z"), False, True),
        (("z", "two\nlines"), False, False),
        ((), False, False),
        ((), True, True),
    ],
    ids=["proven", "line break", "blank line", "declared"],
)
def test_file_of_single_line_records_is_read_in_parallel_preserving_order(
    spark, tmp_path, last, declared, is_split
):
    rows = [*((str(i), f'"{i}", a') for i in range(3000)), last]
    with (tmp_path / "one.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("a", "b"), *rows])
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        result_df = read_text_columns(spark, str(tmp_path), ["a", "b"], declared)
        assert (
            result_df.rdd.getNumPartitions() > 8
            if is_split
            else result_df.rdd.getNumPartitions() == 1
        )
        assert [row[:2] for row in result_df.orderBy(FILE_ORDER).collect()] == list(
            filter(None, rows)
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_file_is_read_in_parallel(spark, tmp_path, line_end):
    texts = (
        ["plain"] * 400
        + generate_random_strings(300)
        + ['looks,like\n\n"a",record\r\n' * 200]
        + ["plain"] * 400
    )
    with (tmp_path / "50% + more.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([("a", "b"), *enumerate(texts), (), (0,)])
    unsplit_rows = (
        read_text_columns(spark, str(tmp_path), ["a", "b"])
        .orderBy(FILE_ORDER)
        .collect()
    )
    with session_options(
        spark,
        {"spark.sql.files.maxPartitionBytes": "3000", WHOLE_FILE_BYTES.key: "3000"},
    ):
        result_df = read_text_columns(spark, str(tmp_path), ["a", "b"])
        assert result_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert [row[:2] for row in result_df.orderBy(FILE_ORDER).collect()] == [
            row[:2] for row in unsplit_rows
        ]
    assert len(unsplit_rows) == len(texts) + 1


def test_irregular_quotes_are_handled_the_same_in_large_and_small_files(
    spark, tmp_path
):
    # The malformed input is synthetic.
    (tmp_path / "inches.csv").write_text(
        'a,b\n1,5" screen\n2,6" screen\n3,"two\nlines"\n'
    )
    (tmp_path / "open.csv").write_text('a,b\n1,"x\n2,y\n')
    with session_options(spark, {WHOLE_FILE_BYTES.key: "0"}):
        result_df = read_text_columns(spark, str(tmp_path / "inches.csv"), ["a", "b"])
        assert collect_sorted_rows(result_df, "a", "b") == [
            ("1", '5" screen'),
            ("2", '6" screen'),
            ("3", "two\nlines"),
        ]
        with pytest.raises(MalformedRecordError, match="record 2 of open.csv"):
            read_text_columns(spark, str(tmp_path / "open.csv"), ["a", "b"])


def test_large_multiline_task_export_is_partitioned_and_keeps_duplicates(
    spark, tmp_path
):
    (tmp_path / TASKS.export_file).write_text(
        ",".join(TASKS.columns) + '\nt,"two\nlines"' + "\nNA,NA" * 3000
    )
    with session_options(
        spark,
        {"spark.sql.files.maxPartitionBytes": "5000", WHOLE_FILE_BYTES.key: "5000"},
    ):
        tasks_df = read_raw(spark, str(tmp_path), TASKS)
        assert tasks_df.selectExpr("spark_partition_id()").distinct().count() > 2
        assert collect_sorted_rows(tasks_df, "id", "subject") == [
            ("NA", None)
        ] * 3000 + [("t", "two\nlines")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_file_with_unescaped_quotes_is_partitioned(
    spark, tmp_path, monkeypatch, line_end
):
    # The field values are synthetic.
    rng = random.Random(3)
    multiline_fields = [
        '"two\nlines"',
        '"\n"',
        '"a\n""b""\n,"',
        '"long' + '\n""' * 20 + '"',
    ]
    fields = [
        "",
        "a",
        '""',
        '" x, ""y"""',
        '"Big" Co',
        'a 5" screen',
        *multiline_fields,
    ]
    lines = [
        "a,b,c",
        *(",".join(rng.choices(fields, k=3)) for _ in range(400)),
        *['1,6" nail,2'] * 900,
    ]
    (tmp_path / "tasks.csv").write_bytes(line_end.join(lines).encode())
    unsplit_rows = (
        read_text_columns(spark, str(tmp_path), list("abc"))
        .orderBy(FILE_ORDER)
        .collect()
    )
    monkeypatch.setattr(
        "leadsieve.sources.split_records.LINES_PER_STRETCH", 7, raising=False
    )
    with session_options(
        spark,
        {"spark.sql.files.maxPartitionBytes": "2000", WHOLE_FILE_BYTES.key: "2000"},
    ):
        result_df = read_text_columns(spark, str(tmp_path), list("abc"))
        assert result_df.selectExpr("spark_partition_id()").distinct().count() > 2
        assert [row[:3] for row in result_df.orderBy(FILE_ORDER).collect()] == [
            row[:3] for row in unsplit_rows
        ]
    assert len(unsplit_rows) == 1_300


def test_large_file_is_scanned_three_times_after_line_numbering(
    spark, tmp_path, monkeypatch
):
    scan_count = spark.sparkContext.accumulator(0)
    original_numbered = split_source.numbered

    def count_scans(batches):
        for batch in batches:
            scan_count.add(batch["line_no"].to_pylist().count(1))
            yield batch

    def spy_numbered(*args):
        lines_df = original_numbered(*args)
        return lines_df.mapInArrow(count_scans, lines_df.schema)

    monkeypatch.setattr(split_source, "numbered", spy_numbered)
    (tmp_path / "tasks.csv").write_text('a,b\n1,"two\nlines"' + "\n2,x" * 500)
    with session_options(spark, {WHOLE_FILE_BYTES.key: "0"}):
        rows = collect_sorted_rows(
            read_text_columns(spark, str(tmp_path), ["a", "b"]), "a", "b"
        )
    assert rows == [("1", "two\nlines"), *[("2", "x")] * 500]
    assert scan_count.value == 3


def test_split_records_handles_per_file_line_endings_and_keeps_empty_short_and_duplicate_records(
    spark, either_size, tmp_path
):
    # The records are synthetic. The longest one spans entire blocks of lines that contain no quote.
    long_field = "\n".join(["x,y,z", "", " "] * 200)
    (tmp_path / "crlf.csv").write_bytes(
        b'a,"b\r\nc"\r\n1,"p\r\nq"\r\n\r\n,\r\n2\r\n2\r\n'
    )
    (tmp_path / "lf.csv").write_bytes(
        f'a,"b\nc"\n3,"p\r\nq"\n4,"{long_field}"\n5,"r\ns"'.encode()
    )
    (tmp_path / "no rows.csv").write_bytes(b'a,"b\nc"\n')
    with session_options(
        spark, {"spark.sql.files.maxPartitionBytes": "300", WHOLE_FILE_BYTES.key: "0"}
    ):
        result_df = split_records(spark, str(tmp_path), ["a", "b\nc"])
        # A SQL lambda would bypass codegen and be interpreted for every line.
        assert "lambdafunction" not in get_executed_plan(result_df)
        records = collect_sorted_rows(result_df)
    assert [record[1:] for record in records] == [
        (3, '1,"p\nq"'),
        (6, ","),
        (7, "2"),
        (8, "2"),
        (3, '3,"p\r\nq"'),
        (5, f'4,"{long_field}"'),
        (605, '5,"r\ns"'),
    ]


@pytest.mark.parametrize(
    ("header", "last"),
    [
        ("b,a", "3,x"),
        ("a,b", "3,x,y"),
        ("a,b", " "),
        ("a,b", "3,x\r4,y"),
        ("a,b", '3,"x\ny",z'),
        ("a,b", '3,"x\ny'),
    ],
    ids=[
        "other header",
        "extra field",
        "white space",
        "bare CR",
        "extra field after a line break",
        "never closed",
    ],
)
def test_any_irregular_record_prevents_file_splitting(spark, tmp_path, header, last):
    # The malformed input is synthetic.
    (tmp_path / "tasks.csv").write_bytes(
        "\n".join([header, '1,"two\nlines"', *["2,x"] * 300, last]).encode()
    )
    with session_options(spark, {WHOLE_FILE_BYTES.key: "0"}):
        assert split_records(spark, str(tmp_path), ["a", "b"]) is None


def test_session_config_enables_single_line_mode_for_all_exports(spark, tmp_path):
    (tmp_path / LEADS.export_file).write_text(",".join(LEADS.columns) + "\n\nx" * 5000)
    with session_options(
        spark,
        {"spark.sql.files.maxPartitionBytes": "5000", SINGLE_LINE_EXPORTS: "true"},
    ):
        assert read_raw(spark, str(tmp_path), LEADS).rdd.getNumPartitions() > 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_split_and_unsplit_reads_return_same_rows(spark, tmp_path, line_end):
    rng, fields = random.Random(2), [
        "",
        " ",
        "a",
        '""',
        '" x, ""y"""',
        '"Big" Co',
        'a 5" screen',
        "\\",
        "#",
        "\té ",
    ]
    lines = [
        "\ufeffa,b,c",
        *(",".join(rng.choices(fields, k=rng.randint(2, 3))) for _ in range(500)),
    ]
    for name, extra_lines in (
        ("split.csv", []),
        ("whole.csv", [f'"two{line_end}lines"']),
    ):
        (tmp_path / name).write_bytes(line_end.join(lines + extra_lines).encode())
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        split, unsplit = (
            read_text_columns(spark, f"{tmp_path}/{name}.csv", list("abc"))
            for name in ("split", "whole")
        )
        assert split.rdd.getNumPartitions() > unsplit.rdd.getNumPartitions() == 1
        split, unsplit = (
            [row[:3] for row in df.orderBy(FILE_ORDER).collect()]
            for df in (split, unsplit)
        )
        assert len(split) == 500 and split == unsplit[:-1]
        records = collect_sorted_rows(
            read_records(spark, str(tmp_path)), "line_no", "line"
        )
    assert len(records) == 1005 and records[:-1:2] == records[1::2]


@pytest.mark.parametrize(
    "ends",
    [["\n", "\r\n"], ["\r\n", "\n"], ["\n", "\r", "\r\n\r\n"], ["\r", "\n", "\r\n"]],
    ids=repr,
)
def test_mixed_line_endings_do_not_merge_records_or_leak_into_fields(
    spark, tmp_path, ends
):
    expected_by_line = {
        "1,x": ("1", "x"),
        '2,", ""z"""': ("2", ', "z"'),
        "3": ("3", None),
        "4,": ("4", None),
        '5,6"': ("5", '6"'),
    }
    lines = ["a,b", *list(expected_by_line) * len(ends), '7,"two\nlines"']
    (tmp_path / "mixed.csv").write_bytes(
        "".join(map(str.__add__, lines, cycle(ends))).encode()
    )
    actual = (
        read_text_columns(spark, str(tmp_path), read_header(spark, str(tmp_path)))
        .orderBy(FILE_ORDER)
        .collect()
    )
    assert [row[:2] for row in actual] == [
        *list(expected_by_line.values()) * len(ends),
        ("7", "two\nlines"),
    ]
    assert collect_sorted_rows(
        read_records(spark, str(tmp_path)), "line_no", "line"
    ) == list(enumerate([None, *lines]))


def test_multiline_file_in_bundle_does_not_prevent_splitting_other_files(
    spark, tmp_path, monkeypatch
):
    scans = []
    original_numbered = record_source.numbered
    monkeypatch.setattr(
        record_source, "numbered", lambda df: scans.append(df) or original_numbered(df)
    )
    (tmp_path / "notes.csv").write_text("a,b\n" + '1,"two\nlines"\n' * 300)
    (tmp_path / "tasks.csv").write_text("a,b\n" + '1,"one line"\n' * 300)
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_records(spark, str(tmp_path)).dropna().count() == 602
        split_counts_df = (
            scans[0]
            .select("file_name", "split")
            .distinct()
            .groupBy("file_name")
            .count()
        )
        assert collect_sorted_rows(split_counts_df) == [
            ("notes.csv", 1),
            ("tasks.csv", 4),
        ]


@pytest.mark.parametrize("write", [write_csv, write_table])
@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(InputError, match="not replaced"):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_export_columns_are_resolved_by_name_and_cast_to_schema_types(spark, tmp_path):
    with (tmp_path / ORDERS.export_file).open(
        "w", newline="", encoding="utf-8-sig"
    ) as file:
        writer = csv.DictWriter(file, [*reversed(ORDERS.columns), "extra"])
        writer.writeheader()
        writer.writerow({"id": "NA", "status": "NA", "total_amount": "12.0"})
        writer.writerow({"id": "b", "status": " x", "total_amount": "many"})
    orders_df = read_raw(spark, str(tmp_path), ORDERS)
    assert orders_df.columns == list(ORDERS.columns)
    assert collect_sorted_rows(orders_df, "id", "status", "total_amount") == [
        ("NA", None, 12),
        ("b", " x", None),
    ]


def test_exported_at_is_the_only_optional_column(spark, tmp_path):
    for entity in (TASKS, LEADS):
        (tmp_path / entity.export_file).write_text(
            ",".join(list(entity.columns)[:-1]) + "\n1\n"
        )
    assert collect_sorted_rows(
        read_raw(spark, str(tmp_path), TASKS), "id", "exported_at"
    ) == [("1", None)]
    with pytest.raises(MissingColumnError, match="converted_opportunity_id"):
        read_raw(spark, str(tmp_path), LEADS)
    with pytest.raises(MissingInputError, match="crm_orders"):
        read_raw(spark, str(tmp_path), ORDERS)


def test_header_mismatch_raises_instead_of_reading_by_position(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_text_columns(spark, str(tmp_path), ["a", "b"]).collect()
    with pytest.raises(MalformedRecordError, match="header of 2.csv"):
        read_text_columns(
            spark, str(tmp_path), ["a", "b"], rejects_path=str(tmp_path / "_rejects")
        )


def test_missing_header_raises(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    with pytest.raises(InputError, match="No header"):
        read_header(spark, str(tmp_path / "empty.csv"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_read_records_preserves_raw_text_for_any_line_ending(spark, tmp_path, line_end):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    texts = generate_random_strings(400)
    records = ["a,b", *(to_csv_record(pair) for pair in zip(texts, reversed(texts)))]
    records[100:100] = [
        to_csv_record(["longer than a split\n" * 60]),
        'a 5" screen,b',
        " ",
        '"Big" Co',
        "2024-01-01",
        '""',
    ]
    records += [
        ",".join([field] * width)
        for field in ("", "2024-01-01")
        for width in (2, 3, 256)
    ]
    lines_by_file = {
        "50% + more.csv": records,
        "cut off.CSV": ["a,b", '1,"never closed', *["next"] * 100],
        "empty.csv": [],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    (tmp_path / "notes.txt").write_text("not a table")
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = collect_sorted_rows(read_records(spark, str(tmp_path)))
    assert actual == [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate([None, *lines])
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, either_size, tmp_path):
    lines = ["" if i % 7 == 3 else f'{i},"' for i in range(500)]
    (tmp_path / "lines.csv").write_bytes("\r\n".join(lines).encode())
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = collect_sorted_rows(
            read_records(spark, str(tmp_path), single_line=True), "line_no", "line"
        )
    assert actual == list(enumerate([None, *lines]))
