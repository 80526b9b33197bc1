"""Load validation and stage row counts: counts against a brute force, schema rejection, the appended run log."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scholarmail.operators.staging import authors_without_country, build_stages
from scholarmail.plans import queries
from scholarmail.plans.jobs import STAGES, load_and_stage, record_stage_counts
from scholarmail.schemas import TABLE_NAMES
from scholarmail.sources.tables import SchemaMismatch, Tables, table_path


def _copy_inputs(folder: str) -> str:
    copy = tempfile.mkdtemp(prefix="inputs-")
    for name in TABLE_NAMES:
        src = table_path(folder, name)
        dst = table_path(copy, name)
        if os.path.isdir(src):
            shutil.copytree(src, dst)
        else:
            shutil.copyfile(src, dst)
    return copy


def _brute_counts(folder: str, name: str) -> tuple[int, int]:
    frame = pq.read_table(table_path(folder, name)).to_pandas()
    # pandas compares NULL equal to NULL when it looks for repeated rows.
    return len(frame), int(frame.astype(str).where(frame.notna(), None).duplicated(keep="first").sum())


def test_load_validation_counts_every_table(spark, odd):
    staged = os.path.join(tempfile.mkdtemp(prefix="staged-"), "staged")
    got = {r.table_name: (r.n_rows, r.n_repeated_rows) for r in load_and_stage(spark, odd, staged).collect()}
    assert set(got) == set(TABLE_NAMES) and len(got) == 12
    for name in TABLE_NAMES:
        assert got[name] == _brute_counts(odd, name), name
        assert os.path.exists(table_path(staged, name))
    # The odd tables carry repeated rows, so the check is not trivially zero.
    assert any(repeated > 0 for _, repeated in got.values())


def test_load_validation_rejects_a_changed_type_and_writes_nothing(spark, odd):
    inputs = _copy_inputs(odd)
    path = table_path(inputs, "domain_validation")
    table = pq.read_table(path)
    pos = table.schema.get_field_index("n_emails")
    changed = table.set_column(pos, "n_emails", table.column("n_emails").cast(pa.string()))
    if os.path.isdir(path):
        shutil.rmtree(path)
    pq.write_table(changed, path)
    staged = os.path.join(tempfile.mkdtemp(prefix="staged-"), "staged")
    with pytest.raises(SchemaMismatch, match="n_emails"):
        load_and_stage(spark, inputs, staged)
    assert not os.path.exists(staged)


def test_stage_row_counts_equal_the_stage_queries_and_are_logged(spark, sf001):
    log = os.path.join(tempfile.mkdtemp(prefix="stage-log-"), "log")
    got = {r.stage: r.n_rows for r in record_stage_counts(spark, sf001, log).collect()}
    assert list(got) == list(STAGES)
    for stage in STAGES:
        if stage == "authors_without_country":
            st = build_stages(Tables(spark, sf001))
            expected = authors_without_country(st.positions, st.countries).count()
            # Brute force: authors whose (ut, author_seq) has no country row.
            brute = st.positions.join(st.countries, ["ut", "author_seq"], "left_anti").count()
            assert expected == brute
        else:
            expected = getattr(queries, stage)(spark, sf001).count()
        assert got[stage] == expected, stage
    record_stage_counts(spark, sf001, log)
    logged = spark.read.parquet(os.path.join(log, "run_log"))
    assert logged.count() == 2 * len(STAGES)
    assert logged.select("stage").distinct().count() == len(STAGES)
