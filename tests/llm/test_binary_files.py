from types import SimpleNamespace

import pytest

from leadsieve.errors import InputError
from leadsieve.llm import binary_files
from leadsieve.llm.warc import read_warc, write_warc
from leadsieve.sources.tables import create_local_table
from tests.support import collect_sorted_rows


def test_partition_file_write_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        binary_files.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )
    with pytest.raises(ConnectionError), binary_files.partition_file(
        tmp_path.as_uri(), ".bin"
    ) as (_, stream):
        stream.write(b"half")
        raise ConnectionError("made up for the test")
    assert binary_files.list_files(spark, str(tmp_path), "*").count() == 0
    for _ in range(2):
        with binary_files.partition_file(tmp_path.as_uri(), ".bin") as (name, stream):
            stream.write(b"whole")
    assert binary_files.list_files(spark, str(tmp_path), "*").count() == 1
    assert (name, (tmp_path / name).read_bytes()) == ("part-00000007.bin", b"whole")


def test_non_streamable_scheme_is_read_only(spark, tmp_path, monkeypatch):
    pages_df = create_local_table(
        spark, [(1, "u", "text")], "page_id bigint, url string, html string"
    )
    write_warc(pages_df, str(tmp_path / "first"))
    monkeypatch.delitem(binary_files.STREAMABLE_SCHEMES, "file")
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path / "first")), "page_id", "string(payload)"
    ) == [(1, "text")]
    with pytest.raises(InputError, match="can be written to"):
        write_warc(pages_df, str(tmp_path / "second"))
