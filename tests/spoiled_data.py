"""Generate a copy of the test tables with realistic data quality issues: nulls, edge-case values and key skew."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from leadsieve.sources.schemas import ENTITIES, FOREIGN_KEYS

# Synthetic strings that exercise edge cases in quoting, trimming, parsing and templating.
EDGE_CASE_STRINGS = (
    "",
    " ",
    "\t\xa0",
    "NULL",
    "N/A",
    " Web ",
    "WEB",
    "ünïcødé 見積 🙂",
    'say "hi", twice',
    "back\\slash\\",
    "${x}",
    "it's",
    "two\nlines",
    "cr\r\nlf",
    "2024-02-29",
    "2024-02-29\n",
    "2023-02-29",
    "1999-12-31T23:59:59",
    "-1",
    "-0",
    "1e400",
    " 2.5e1 ",
    "TRUE",
    "y",
    "x" * 25_000,
)
EDGE_CASE_NUMBERS = (0, -1, 10**12)
SKEWED_COLUMNS = (*FOREIGN_KEYS, "company", "phone", "leadid")
PRESERVED_COLUMNS = ("id", "row_id", "exported_at")


def write_corrupted_copy(source_dir: Path, target_dir: Path) -> str:
    """Write the corrupted tables to ``target_dir``. Exact duplicate rows remain duplicates."""
    for name in (*(entity.table for entity in ENTITIES), "prospect_rows"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        hot_keys = {
            column: table[column].drop_null()[0].as_py()
            for column in table.column_names
            if column in SKEWED_COLUMNS
        }
        rows = [_corrupt_row(row, table.schema, hot_keys) for row in table.to_pylist()]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    pq.write_table(
        _corrupt_model(pq.read_table(source_dir / "model_terms.parquet")),
        target_dir / "model_terms.parquet",
    )
    shutil.copyfile(
        source_dir / "upload_lines.parquet", target_dir / "upload_lines.parquet"
    )
    return str(target_dir)


def _corrupt_row(row: dict, schema: pa.Schema, hot_keys: dict) -> dict:
    rng = random.Random(repr(row))
    for field in schema:
        draw = rng.random()
        if field.name in PRESERVED_COLUMNS:
            continue
        if draw < 0.08:
            row[field.name] = None
        elif draw < 0.13:
            row[field.name] = rng.choice(
                EDGE_CASE_NUMBERS if field.type == pa.int64() else EDGE_CASE_STRINGS
            )
        elif draw < 0.47 and field.name in hot_keys:
            row[field.name] = hot_keys[field.name]
    return row


def _corrupt_model(terms: pa.Table) -> pa.Table:
    """Inject centered indicators, zero spreads, duplicate terms and a feature with no matching column."""
    rng = random.Random(0)
    rows = terms.to_pylist()
    for row in rows:
        if row["category"] and rng.random() < 0.5:
            row |= {"center": rng.random(), "spread": rng.choice([0.0, 0.4])}
    duplicate_terms = [
        row | {"term": f"{row['term']}_again"}
        for row in rows
        if row["feature"] in ("status", "task_count")
    ]
    missing_feature_term = rows[0] | {
        "term": "num__budget",
        "feature": "budget",
        "category": None,
        "fill_value": 2.0,
    }
    return pa.Table.from_pylist(
        [*rows, *duplicate_terms, missing_feature_term], terms.schema
    )
