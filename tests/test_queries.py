"""Tests that every query matches its reference SQL (if any), handles empty tables and avoids cross joins."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemill.queries.catalog import QUERIES, get_reference_sql
from tests.support import (
    SCALE_OUT_CONF,
    assert_matches_sql,
    configured,
    data_dir,
    executed_plans,
)

CASES = [
    (dataset, name)
    for dataset in ("sample", "odd")
    for name in QUERIES
    if get_reference_sql(name)
]
CASES += [("empty", name) for name in QUERIES]

# Row counts for reports that have no reference SQL and return rows even on empty input.
EXPECTED_ROW_COUNTS = {
    "summary_approx": 1,
    "als_report_job": 1,
    "retrain_and_promote": 1,
    "model_select": 4,
    "als_cross_validate": 5,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, empty_dir):
    """Run the selected cases concurrently, since query planning dominates runtime on tables this small."""
    dataset_dirs = {"sample": data_dir("sf0.001"), "odd": odd_dir, "empty": empty_dir}

    def check_query(dataset, name):
        session = spark.newSession()
        with configured(session, SCALE_OUT_CONF if dataset == "odd" else {}):
            result = QUERIES[name](session, dataset_dirs[dataset])
            if get_reference_sql(name):
                assert_matches_sql(
                    result, dataset_dirs[dataset], get_reference_sql(name)
                )
            else:
                assert len(result.collect()) == EXPECTED_ROW_COUNTS.get(name, 0)

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with executed_plans(), ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(check_query, *case) for case in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()
