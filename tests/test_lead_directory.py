import pyarrow.parquet as pq
import pytest
from pyspark.errors import NumberFormatException

from leadsieve.columns import FEATURES, RANKING_COLUMNS
from leadsieve.errors import InputError, MissingInputError
from leadsieve.functions.expressions import project
from leadsieve.operators import lead_directory, scorecards
from leadsieve.operators.lead_directory import LeadDirectory
from leadsieve.plans import lead_lists
from leadsieve.plans.lead_lists import (
    index_ranked_list,
    look_up_scored_leads,
    open_scored_leads,
)
from leadsieve.plans.uploads import score_upload_bundle
from leadsieve.sources.tables import create_local_table
from tests.support import (
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    session_options,
)

# The names and companies are synthetic test data.
LEADS_CSV = """id,name,company,tasks,Request
A1, Ana Öz ,Зорвэлка,9,"say ""hi"",\r\ntwice"
a1,a1,A1,7,
B2,Ben,ЗОРВЭЛКА\t,5,
B2,Ben, ,3,
 ,,Ana Öz Ltd,1,
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("directory")
    (folder / "leads.csv").write_bytes(LEADS_CSV.encode())
    score_upload_bundle(spark, str(folder), str(folder))
    index_ranked_list(spark, str(folder / "ranked_leads"), str(folder / "directory"))
    return folder


@pytest.mark.parametrize("stored", ["ranked_leads", "directory"])
def test_lookup_matches_ids_exactly_and_full_names_case_insensitively(
    spark, folder, monkeypatch, stored
):
    monkeypatch.delattr(scorecards, "rule_scores")
    requests = [
        "A1",
        "B2",
        "B2",
        "b2",
        " B2",
        "ANA ÖZ\xa0",
        "зорвэлка",
        " ",
        "it's ${x}",
    ]
    result_df = look_up_scored_leads(spark, str(folder / stored), requests)
    assert collect_sorted_rows(
        result_df.filter("match_no > 0"), "request", "match_no", "rank"
    ) == [
        ("A1", 1, 1),
        ("A1", 2, 2),
        ("ANA ÖZ\xa0", 1, 1),
        ("B2", 1, 3),
        ("B2", 2, 4),
        ("зорвэлка", 1, 1),
        ("зорвэлка", 2, 3),
    ]
    expected_unmatched = [
        (request, 0, *[None] * 18) for request in (" ", " B2", "b2", "it's ${x}")
    ]
    assert collect_sorted_rows(result_df.filter("match_no = 0")) == expected_unmatched


def test_full_record_lookup_preserves_stored_values(spark, folder):
    (row,) = look_up_scored_leads(
        spark, str(folder / "directory"), ["ana öz"], full_record=True
    ).collect()
    assert (row.request, row.name, row.input_Request, row.task_count) == (
        "ana öz",
        " Ana Öz ",
        'say "hi",\r\ntwice',
        9,
    )
    assert row.display_name.startswith(" Ana Öz  | Hot | ")
    assert look_up_scored_leads(spark, str(folder / "directory"), []).isEmpty()
    with pytest.raises(MissingInputError):
        look_up_scored_leads(spark, str(folder / "nothing"), ["A1"])


def test_open_scored_leads_returns_field_value_rows_by_id(spark, folder):
    fields = {
        row[1:3]: row.value
        for row in open_scored_leads(
            spark, str(folder / "directory"), ["B2", "?"]
        ).collect()
    }
    assert [
        fields[match_no, name] for match_no in (1, 2) for name in ("rank", "task_count")
    ] == ["3", "5", "4", "3"]
    assert (
        fields[1, "xai_summary"].startswith("This lead is ranked")
        and (1, "input_Request") not in fields
    )


def test_lookup_pushes_predicates_down_to_sorted_tables_with_bloom_filters(
    spark, tmp_path, monkeypatch
):
    scans = []
    original_with_any = lead_directory._with_any
    monkeypatch.setattr(
        lead_directory,
        "_with_any",
        lambda *args: scans.append(original_with_any(*args)) or scans[-1],
    )
    ranked_df = spark.range(9000).selectExpr("id AS rank", "md5(string(id)) AS lead_id")
    directory = LeadDirectory.of(ranked_df).save(str(tmp_path))
    assert collect_sorted_rows(
        directory.look_up(spark.sql("SELECT md5('77') AS request")), "rank"
    ) == [(77,)]
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        key_filters, rank_filters = (
            get_executed_plan(scan).partition("PushedFilters")[2] for scan in scans
        )
    assert "In(key, [id:28dd2c79" in key_filters and "EqualTo(rank,77)" in rank_filters
    keys = pq.read_table(tmp_path / "keys")["key"].to_pylist()
    key_metadata = run_sql(
        f"FROM parquet_metadata('{tmp_path}/keys/*.parquet') WHERE path_in_schema = 'key'",
        str(tmp_path),
    )
    assert keys == sorted(keys) and all(key_metadata["bloom_filter_length"].to_pylist())


def test_save_scans_input_once_and_preserves_nulls_and_duplicates(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows = [
        (3, "a", None),
        (1, None, None),
        (2, "a", "A"),
        (2, "a", "A"),
        (None, " ", "b"),
    ]
    ranked_df = create_local_table(
        spark, rows, "rank bigint, lead_id string, name string"
    ).coalesce(1)
    directory = LeadDirectory.of(
        ranked_df.mapInArrow(count_rows, ranked_df.schema)
    ).save(str(tmp_path))
    assert collect_sorted_rows(directory.leads) == collect_sorted_rows(ranked_df)
    assert collect_sorted_rows(directory.keys) == [
        *[("id:a", 2)] * 2,
        ("id:a", 3),
        *[("name:a", 2)] * 2,
        ("name:b", None),
    ]
    assert rows_read.value == len(rows)
    rank_metadata = run_sql(
        f"FROM parquet_metadata('{tmp_path}/leads/*.parquet') WHERE path_in_schema = 'rank'",
        str(tmp_path),
    )
    assert all(rank_metadata["bloom_filter_length"].to_pylist())
    assert LeadDirectory.of(ranked_df.limit(0)).save(str(tmp_path)).keys.isEmpty()


def test_new_directory_skips_spill_and_malformed_export_preserves_existing_directory(
    spark, tmp_path, monkeypatch
):
    export_path = tmp_path / "ranked.csv"
    directory_path = str(tmp_path / "directory")
    columns = (*FEATURES, *RANKING_COLUMNS)
    export_path.write_text(",".join(columns) + "\n" + ",".join("1" * len(columns)))
    with monkeypatch.context() as patch:
        patch.delattr(lead_lists, "spill")
        index_ranked_list(spark, str(export_path), directory_path)
    # Deliberately corrupt the last value so that it cannot be cast to a number.
    export_path.write_text(export_path.read_text() + "st")
    with pytest.raises(NumberFormatException):
        index_ranked_list(spark, str(export_path), directory_path)
    assert collect_sorted_rows(
        LeadDirectory.load(spark, directory_path).leads, "rank"
    ) == [(1,)]


def test_load_returns_none_after_partial_overwrite(spark, tmp_path):
    LeadDirectory.of(spark.sql("SELECT 1L AS rank, 'a' AS lead_id")).save(str(tmp_path))
    (tmp_path / "leads" / "notes.txt").write_text("keep me")
    with pytest.raises(InputError, match="not replaced"):
        LeadDirectory.of(spark.sql("SELECT 1L AS rank, 'b' AS lead_id")).save(
            str(tmp_path)
        )
    assert LeadDirectory.load(spark, str(tmp_path)) is None


def test_lookup_handles_skewed_company_key_and_many_requests(spark, either_size):
    ranked_df = project(
        spark.range(1, 6001),
        rank="id",
        lead_id="string(id)",
        company="IF(id % 3 = 0, 'Big', NULL)",
    )
    requests_df = create_local_table(
        spark, zip(["big", None, *map(str, range(1, 1501))]), "request string"
    )
    assert collect_sorted_rows(
        LeadDirectory.of(ranked_df).look_up(requests_df), "request", "match_no", "rank"
    ) == [
        (None, 0, None),
        *sorted((str(rank), 1, rank) for rank in range(1, 1501)),
        *(("big", match_no, 3 * match_no) for match_no in range(1, 2001)),
    ]
