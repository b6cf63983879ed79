from collections import defaultdict

import pytest

from millpond.plans.chain import build_chain, largest_stage_per_route, group_by_region
from millpond.plans.runs import get_rejected_runs, compute_stage_budgets
from millpond.plans.settings import InvalidSettings, JobSettings
from tests.awkward_log import make_edge_case_log
from tests.support import frame


def test_default_settings_have_zero_capacity_and_one_region():
    settings = JobSettings()
    assert (settings.topic, settings.rps, settings.capacities) == (
        "test",
        None,
        (0, 0, 0, 0, 0),
    )
    assert len(group_by_region(settings.stages)) == 1


@pytest.mark.parametrize(
    ("statesize", "stateratio", "units"),
    [
        (10, "10,20,30,20,20", [1, 2, 3, 2, 2]),
        (4, "20,20,20,20,20", [0, 0, 0, 0, 0]),
        (100, " 29 ,0.5,0,100,250,ignored", [28, 0, 0, 100, 250]),
        (2**62, "20,0,20,20,20", [2**31 - 1, 0, 2**31 - 1, 2**31 - 1, 2**31 - 1]),
    ],
)
def test_state_budget_is_split_and_truncated(statesize, stateratio, units):
    assert JobSettings(statesize=statesize, stateratio=stateratio).capacities == tuple(
        1024 * n for n in units
    )


@pytest.mark.parametrize(
    "given",
    [
        {"stateratio": "20,20,20,20"},
        {"stateratio": "a,b,c,d,e"},
        {"stateratio": "20,-20,20,20,20"},
        {"stateratio": "20,nan,20,20,20"},
        {"statesize": -1},
        {"statesize": "10"},
        {"parallelism": 0},
        {"rps": 0},
    ],
)
def test_invalid_settings_are_rejected(given):
    with pytest.raises(InvalidSettings):
        JobSettings(**given)


@pytest.mark.parametrize(
    ("sg", "sizes"), [(0, [5]), (1, [2, 3]), (2, [2, 2, 1]), (3, [5]), (-1, [5])]
)
def test_region_mode_determines_stage_grouping(sg, sizes):
    assert [
        len(stages) for stages in group_by_region(JobSettings(sg=sg).stages)
    ] == sizes


def test_selects_largest_stage_per_route():
    assert [
        stage.name for stage in largest_stage_per_route(build_chain([1, 2, 4, 3, 9]))
    ] == ["stateful5", "stateful3"]


def test_logged_run_validation_matches_job_settings(spark):
    runs_df = frame(spark, "bench_runs", make_edge_case_log()["bench_runs"])
    rejected_ids = {
        run.run_id
        for run in get_rejected_runs(runs_df).filter("reason is not null").collect()
    }
    capacities = defaultdict(tuple)
    for budget in compute_stage_budgets(runs_df).orderBy("stage").collect():
        capacities[budget.run_id] += (budget.capacity,)

    assert 0 < len(rejected_ids) < len(capacities)
    for run in runs_df.collect():
        overrides = {
            name: run[name]
            for name in ("statesize", "stateratio", "parallelism")
            if run[name] is not None
        }
        if run.run_id in rejected_ids:
            with pytest.raises(InvalidSettings):
                JobSettings(**overrides)
        else:
            assert JobSettings(**overrides).capacities == capacities[run.run_id]
