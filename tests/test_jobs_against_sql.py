"""Check that each job with a DuckDB reference query matches its result and has a scalable plan."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmill.queries.index import JOBS
from tests.support import (
    CLUSTER_SETTINGS,
    assert_matches_sql,
    assert_scalable,
    force_join_salting,
)

DATASETS = ("sample_dir", "awkward_dir", "empty_dir")


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


SQL_BY_JOB = {
    name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected comparisons concurrently, because each is too small to keep the cores busy."""
    cluster_session = spark.newSession()
    for key, value in CLUSTER_SETTINGS.items():
        cluster_session.conf.set(key, value)

    def check_job(session, name: str, data_dir: str) -> None:
        result = JOBS[name](session, data_dir)
        assert_scalable(result)
        assert_matches_sql(result, SQL_BY_JOB[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        force_join_salting(patch)
        yield {
            (case["name"], case["dataset"]): pool.submit(
                check_job,
                cluster_session if case["dataset"] == "awkward_dir" else spark,
                case["name"],
                request.getfixturevalue(case["dataset"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_only_expected_jobs_lack_reference_sql():
    approximate_jobs = {
        name for name in JOBS if name.startswith(("approx_", "predict_", "estimate_"))
    }
    ml_jobs = {
        "recommend_films",
        "cluster_rating_shapes",
        "learn_film_matcher",
        "suggest_key_aliases",
    }
    other_jobs = {"map_values", "pivot_counts", "load_catalog_dimensions"}
    assert JOBS.keys() - SQL_BY_JOB.keys() == approximate_jobs | ml_jobs | other_jobs


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, name, dataset):
    if (name, dataset) == ("cast_strict", "awkward_dir"):
        assert comparisons[name, dataset].exception().counts == {"vote_average": 1}
    else:
        comparisons[name, dataset].result()
