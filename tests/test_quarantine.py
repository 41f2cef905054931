import pytest

from leadsieve.errors import InputError
from leadsieve.plans import uploads
from leadsieve.sources.records import write_records
from leadsieve.sources.tables import create_local_table
from tests.support import read_report, collect_sorted_rows

# Synthetic data with fictional names and deliberately malformed records.
CSV_FILES = {
    "leads.csv": 'id,name\r1,Ana\r2,"Ben\r3\r4,Cem,extra\r5, Dee \r',
    "more leads.csv": 'id,note\r\n6,"two\nlines"\r\n7,back\\slash\r\n',
    "tasks.csv": 'who_id,"status\n1,Done\n',
    "users.csv": "id,role\n",
    "accounts.csv": "",
}


@pytest.fixture
def upload(tmp_path):
    (tmp_path / "upload").mkdir()
    for name, content in CSV_FILES.items():
        (tmp_path / "upload" / name).write_bytes(content.encode())
    return tmp_path / "upload"


def test_every_record_is_either_kept_or_quarantined(spark, upload, tmp_path):
    validated_df = uploads.quarantine_upload_records(
        spark, str(upload), str(tmp_path), as_files=True
    )
    assert collect_sorted_rows(validated_df) == [
        ("leads.csv", 2, "lead", "1,Ana", 2, "ok"),
        ("leads.csv", 3, "lead", '2,"Ben', None, "open_quote"),
        ("leads.csv", 4, "lead", "3", 1, "short"),
        ("leads.csv", 5, "lead", "4,Cem,extra", 3, "extra_fields"),
        ("leads.csv", 6, "lead", "5, Dee ", 2, "ok"),
        ("more leads.csv", 2, "lead", '6,"two\nlines"', 2, "ok"),
        ("more leads.csv", 3, "lead", "7,back\\slash", 2, "ok"),
        ("tasks.csv", 2, "task", "1,Done", 2, "bad_header"),
    ]
    assert sorted(
        tuple(row.values()) for row in read_report(tmp_path / "quarantine")
    ) == [
        ("leads.csv", "3", "open_quote", '2,"Ben'),
        ("leads.csv", "5", "extra_fields", "4,Cem,extra"),
        ("tasks.csv", "2", "bad_header", "1,Done"),
    ]
    counts = {
        row["file_name"]: row["kept"] + row["quarantined"]
        for row in read_report(tmp_path / "records_per_file")
    }
    assert counts == dict(zip(CSV_FILES, ["32", "20", "01", "00", "00"]))
    assert {
        path.name: path.read_bytes()
        for path in (tmp_path / "repaired_files").glob("[!._]*")
    } == {
        "leads.csv": b"id,name\n1,Ana\n3\n5, Dee \n",
        "more leads.csv": b'id,note\n6,"two\nlines"\n7,back\\slash\n',
    }
    for bundle in ("repaired", "repaired_files"):
        summary_df = uploads.upload_intake_summary(spark, str(tmp_path / bundle))
        assert collect_sorted_rows(summary_df, "state", "row_count") == [
            ("usable", 2),
            ("usable", 3),
        ]


def test_repair_allows_scoring_files_with_malformed_records(spark, upload, tmp_path):
    scored_df = uploads.score_upload_bundle(
        spark, str(upload), str(tmp_path), repair=True
    )
    assert (
        collect_sorted_rows(scored_df, "lead_id") == list(zip("13567"))
        and len(read_report(tmp_path / "quarantine")) == 3
    )


def test_rerun_overwrites_outputs_but_never_the_input(spark, upload, tmp_path):
    uploads.quarantine_upload_records(spark, str(upload), str(tmp_path), as_files=True)
    file_path = str(upload / "more leads.csv")
    validated_df = uploads.quarantine_upload_records(
        spark, file_path, str(tmp_path), single_line=True, as_files=True
    )
    assert collect_sorted_rows(validated_df, "line_no", "verdict") == [
        (2, "open_quote"),
        (3, "short"),
        (4, "ok"),
    ]
    assert [path.name for path in (tmp_path / "repaired_files").glob("*.csv")] == [
        "more leads.csv"
    ]
    assert len(read_report(tmp_path / "quarantine")) == 1
    assert {
        path.name: path.read_bytes().decode() for path in upload.iterdir()
    } == CSV_FILES
    with pytest.raises(InputError, match="would replace the input"):
        uploads.quarantine_upload_records(
            spark, str(tmp_path / "repaired_files"), str(tmp_path)
        )


def test_write_records_preserves_line_order_and_rejects_unsafe_destinations(
    spark, tmp_path
):
    records_df = spark.range(5000).selectExpr(
        "string(id % 2) AS file_name", "id AS line_no", "string(id) AS line"
    )
    write_records(records_df.repartition(5), str(tmp_path))
    assert (tmp_path / "1").read_text().split() == list(map(str, range(1, 5000, 2)))
    with pytest.raises(InputError, match="name of a file"):
        write_records(
            create_local_table(
                spark, [("../a.csv", 1, "x")], records_df.schema.toDDL()
            ),
            str(tmp_path),
        )
    (tmp_path / "mine.csv").touch()
    with pytest.raises(InputError, match="not replaced"):
        write_records(records_df, str(tmp_path))
