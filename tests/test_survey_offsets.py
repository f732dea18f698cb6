"""Survey offsets must not depend on how the fixes are partitioned, and extra iterations must be cheap."""

import pytest

from firnflow.models import survey_offsets
from firnflow.operators.cleaning import Cleaning
from tests.builders import make_df
from tests.compare import collect_rows
from tests.networks import generate_flow_network
from tests.test_estimates import FILE_OFFSETS
from tests.traffic import measure_shuffle_bytes


@pytest.fixture(scope="module")
def verdicts(spark):
    """Cleaning verdicts for a network with per-file offsets and a control stake repeated in every file."""
    fixes = generate_flow_network(seed=9, n_stakes=400, shifts=FILE_OFFSETS)[0]
    control_fixes = [
        fix._replace(fix_id=-1 - n, stake_id="base", x=n % 7 / 100, y=0.0)
        for n, fix in enumerate(fixes[::5])
    ]
    return (
        Cleaning(make_df(spark, "fixes", fixes + control_fixes + control_fixes[::3]))
        .verdicts(["source_file"])
        .checkpoint()
    )


def test_extra_iterations_do_not_reshuffle_fixes(spark, verdicts):
    def measure_adjustment_shuffle(max_iterations):
        return measure_shuffle_bytes(
            spark,
            lambda: survey_offsets.adjust_surveys(
                verdicts, max_iterations
            ).files.collect(),
        )

    assert measure_adjustment_shuffle(
        survey_offsets.MAX_TURNS
    ) < 1.2 * measure_adjustment_shuffle(1)


def test_splitting_control_stake_across_blocks_preserves_results(verdicts, monkeypatch):
    baseline = survey_offsets.adjust_surveys(verdicts)
    monkeypatch.setattr(
        "firnflow.scale.blocks.MAX_BLOCK_ROWS", verdicts.count() // 3 + 1
    )
    monkeypatch.setattr(survey_offsets, "MAX_ROWS_TOGETHER", 100)
    for expected_df, actual_df in zip(
        baseline, survey_offsets.adjust_surveys(verdicts)
    ):
        assert sorted(collect_rows(actual_df)) == sorted(collect_rows(expected_df))


def test_adjustment_does_not_shuffle_fixes_when_broadcast_is_disabled(
    spark, verdicts, monkeypatch
):
    monkeypatch.setattr("firnflow.scale.workspace.BROADCAST_BYTES", 0)
    adjusted_df = survey_offsets.adjust_surveys(verdicts, max_turns=1).fixes
    assert measure_shuffle_bytes(spark, adjusted_df.toArrow) < 4 * verdicts.count()
