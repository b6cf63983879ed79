"""Compare each query with its reference SQL, if it has any, on sample, edge-case and empty logs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millpond.operators.skew import MAX_GROUP_ROWS_SETTING
from millpond.queries.catalog import QUERIES, get_query_sql
from millpond.session import scoped_conf
from tests.awkward_log import make_edge_case_log
from tests.support import assert_same_rows, run_sql, write_log

# Force the edge-case log through the large-data code paths: split groups into blocks and disable broadcast joins.
LARGE_LOG_CONF = {
    MAX_GROUP_ROWS_SETTING: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def logs(spark, data_root, tmp_path_factory):
    return {
        "sample": f"{data_root}/sf0.01",
        "awkward": write_log(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_log()
        ),
        "empty": write_log(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, logs):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""

    def run_query(log, name):
        session = spark.newSession()
        with scoped_conf(session, LARGE_LOG_CONF if log == "awkward" else {}):
            return QUERIES[name](session, logs[log]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["log"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
@pytest.mark.parametrize("log", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, logs, log, name):
    assert_same_rows(
        results.pop((log, name)).result(), run_sql(logs[log], get_query_sql(name))
    )
