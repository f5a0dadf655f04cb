"""Test every built-in job against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallydock.queries.catalog import QUERIES, Query
from tallydock.session import configured
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_TABLE_CONF, assert_matches_sql, data_dir

SPARK_CONF_BY_SCENARIO = {
    "sample": {},
    "awkward": {
        "spark.sql.ansi.enabled": False,
        "spark.sql.session.timeZone": "America/St_Johns",
    },
    "awkward-as-if-large": LARGE_TABLE_CONF,
    "empty": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_SCENARIO)
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future per job for one scenario. Jobs run concurrently since each uses few cores."""
    input_dir = (
        data_dir("sf0.01")
        if request.param == "sample"
        else tmp_path_factory.mktemp("tables")
    )
    if request.param == "empty":
        write_empty_tables(input_dir)
    elif request.param != "sample":
        write_edge_case_tables(
            input_dir, seed=list(SPARK_CONF_BY_SCENARIO).index(request.param)
        )

    def run_and_verify(query: Query) -> None:
        result_df = query.run(spark, str(input_dir))
        if query.sql:
            assert_matches_sql(result_df, query.sql, str(input_dir))
        else:
            assert result_df.collect() or request.param == "empty"

    with configured(spark, SPARK_CONF_BY_SCENARIO[request.param]):
        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(run_and_verify, query) for name, query in QUERIES.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_job_produces_expected_output(outcomes, name):
    outcomes[name].result()
