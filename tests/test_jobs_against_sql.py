"""Compare every built-in job that produces exact results with its DuckDB reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from quayside.queries.catalog import get_builtin_jobs
from tests.awkward import write_edge_case_tables
from tests.helpers import assert_equals_sql

JOBS = get_builtin_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"),
            f"{name.upper()}_SQL",
            None,
        )
    )
}

# Columns that hold wall-clock times, on-disk sizes or scratch paths. These are covered by other tests.
COLUMNS_NOT_IN_SQL = {
    "load_report": ("elapsed_seconds",),
    "free_purged_storage": ("freed_bytes",),
    "write_reject_log": ("lb_chemin_fichier",),
    "replay_orphan_sales": ("dt_insertion",),
}


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", edge_case_dir)
    # The edge-case prices span fourteen orders of magnitude, so two floating-point fits may not
    # agree to nine digits. The model tests validate that case against exact fractions instead.
    return dict.fromkeys(SQL_BY_JOB, edge_case_dir) | {
        "fit_price_check": data_root / "sf0.01"
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future per selected job. Jobs run concurrently because no single job saturates the cores."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda n: JOBS[n](spark, str(data_dirs[n])).toArrow(), name)
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(name, results, data_dirs):
    result = results[name].result()
    assert result.num_rows > 0
    assert_equals_sql(
        result, SQL_BY_JOB[name], data_dirs[name], COLUMNS_NOT_IN_SQL.get(name, ())
    )


def test_every_job_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in docs_text] == []


def test_only_estimation_and_sampling_jobs_lack_reference_sql():
    assert set(JOBS) - set(SQL_BY_JOB) == {
        "approx_distinct_profile",
        "approx_known_key_screen",
        "approx_value_quantiles",
        "forecast_load_volume",
        "sample_rejects_for_review",
        "score_suspect_sales",
        "suggest_product_subcategory",
    }
