"""Incremental jobs produce the same tables as a full rebuild and can be rerun after an interruption."""

import shutil

import pytest

from tests.support import (
    assert_same_rows,
    records,
    collect_sorted_rows,
    run_named_query,
)
from tillhouse.plans import silver
from tillhouse.queries import history


@pytest.fixture
def folder(datasets) -> str:
    return datasets["awkward"]


@pytest.mark.parametrize("query", [history.advance_marks])
def test_all_customers_are_treated_as_new_without_watermark(
    spark, datasets, tmp_path, query
):
    no_watermark_dir = shutil.copytree(datasets["awkward"], str(tmp_path / "unmarked"))
    shutil.copy(f"{datasets['empty']}/source_marks.parquet", no_watermark_dir)
    assert_same_rows(
        collect_sorted_rows(query(spark, no_watermark_dir)),
        run_named_query(no_watermark_dir, query.__name__),
    )
