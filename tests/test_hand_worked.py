"""Query tests on small stake networks with hand-computed expected results."""

import math

import pytest

from firnflow.queries.catalog import QUERIES
from tests.builders import Fix, Note, day, make_fixes, write_tables
from tests.compare import assert_same_rows

F22 = "stakes2223a.xlsx"
F23 = "stakes2324a.xlsx"
F24 = "stakes2425a.xlsx"
UNNAMED = "field.xlsx"
C22 = "2022-2023"
C23 = "2023-2024"
C24 = "2024-2025"


def mean_median_and_rmse(a, b):
    return (a + b) / 2, (a + b) / 2, math.sqrt((a**2 + b**2) / 2)


# EH1 misses a campaign and has a duplicate row, EH2 has an outlier and is lost, EJ4's fix is dated after its campaign.
_CAMPAIGN_FIXES = make_fixes(
    {
        "EH1": [(-730, 0, 0, None, F22), (0, 73, 0, 5, F24), (0, 76, 4, None, F24)],
        "EH2": [(-730, 0, 0, None, F22), (-365, 3650, 0, None, F23)],
        "EJ3": [(0, 0, 0, None, UNNAMED)],
        "EJ4": [(300, 0, 0, None, F24)],
    }
)
CAMPAIGN_INPUTS = {
    "fixes": [*_CAMPAIGN_FIXES, _CAMPAIGN_FIXES[2]],
    "visit_notes": [
        Note(1, "EH2", None, "estaca perdida", F24),
        *[Note(2, "EH2", day(1), "ESTACA PERDIDA", F24)] * 2,
        Note(3, "EH2", day(0), "Estaca perdida", UNNAMED),
        Note(4, "EJ4", None, "estaca nueva", F24),
        Note(5, "EH1", None, "estaca  perdida", F24),
    ],
}
CAMPAIGN_RESULTS = {
    "campaign_summary": [
        (
            stake,
            campaign,
            n,
            {0: "NO_DATA", 1: "ONE_MEASUREMENT", 3: "MULTIPLE_MEASUREMENTS"}[n],
        )
        for stake, counts in {
            "EH1": (1, 0, 3),
            "EH2": (1, 1, 0),
            "EJ3": (0, 0, 0),
            "EJ4": (0, 0, 1),
        }.items()
        for campaign, n in zip((C22, C23, C24), counts)
    ],
    "campaign_gaps": [("EH1", C23, C23, 1)],
    "network_turnover": [
        (C22, 2, 2, 0, 0, 0, 0),
        (C23, 1, 0, 1, 0, 0, 0),
        (C24, 2, 1, 0, 1, 1, 1),
    ],
    "stake_survival": [
        ("hurd", 2, 2, 1, 0.5),
        ("hurd", 3, 1, 0, 0.5),
        ("johnson", 1, 1, 0, 1.0),
    ],
    "first_lost_reports": [("EH2", 2, 20241, day(1), F24, "ESTACA PERDIDA", 3)],
    "last_positions": [
        ("EH1", 3, day(0), 76.0, 4.0, None, F24, 4, 20241, False),
        ("EH2", 5, day(-365), 3650.0, 0.0, None, F23, 2, 20231, True),
        ("EJ3", 6, day(0), 0.0, 0.0, None, UNNAMED, 1, None, False),
        ("EJ4", 7, day(300), 0.0, 0.0, None, F24, 1, 20241, False),
    ],
    "raw_trajectories": [
        ("EH1", 1, 1, day(-730), None, None, False),
        ("EH1", 2, 2, day(0), 730, 73.0, False),
        ("EH1", 3, 3, day(0), 0, 5.0, False),
        ("EH1", 4, 3, day(0), 0, 0.0, False),
        ("EH2", 1, 4, day(-730), None, None, False),
        ("EH2", 2, 5, day(-365), 365, 3650.0, True),
        ("EJ3", 1, 6, day(0), None, None, False),
        ("EJ4", 1, 7, day(300), None, None, False),
    ],
    "file_quality": [
        (F22, 2, 2, 2, 0, 0, 2, day(-730), day(-730)),
        (F23, 1, 1, 0, 0, 1, 1, day(-365), day(-365)),
        (F24, 4, 2, 2, 2, 0, 3, day(0), day(300)),
        (UNNAMED, 1, 1, 1, 0, 0, 1, day(0), day(0)),
    ],
    "same_day_spread": [("EH1", day(0), 2, 2.5, 2.5)],
    "campaign_date_mismatches": [(7, "EJ4", day(300), F24, C24, 27)],
}

# EH1 moves 0.3 m/day and its forecast is off by (3, 4) m. EH2 moves 0.1 m/day, has zero error and a height outlier.
MOTION_INPUTS = {
    "fixes": make_fixes(
        {
            "EH1": [(0, 0, 0, 150), (10, 1, 0, 149), (30, 9, 0, 147)],
            "EH2": [(0, 106, 0, 250), (10, 107, 0, 900), (30, 109, 0, 250)],
            "EH3": [(0, 59)],
            "EJ4": [(0, 1000), (40, 1002)],
        }
    ),
    "holdout_fixes": [Fix(1, "EH1", day(40), 15, 4), Fix(2, "EH2", day(40), 110)],
    "forecast_requests": [
        (1, "EH1", None, day(40)),
        (2, "EH1", day(15), day(40)),
        (3, "unknown", None, day(40)),
    ],
}
MOTION_RESULTS = {
    "forecast_as_of": [
        (1, 3, 10, 2, 3.0, 0.0, 12.0, 0.0),
        (2, 2, 30, 1, *[None] * 4),
        (3, None, None, 0, *[None] * 4),
    ],
    "validation_breakdown": [
        (glacier, status, 2, -1.5, -2.0, 2.5, 12.5**0.5)
        for glacier in ("hurd", "all")
        for status in ("predicted", "all")
    ],
    "worst_forecasts": [("hurd", 1, "EH1", 5.0, 1.0), ("hurd", 2, "EH2", 0.0, 0.0)],
    "forecast_model_comparison": [
        ("whole_history", 2, *mean_median_and_rmse(5, 0)),
        ("last_segment", 2, *mean_median_and_rmse(math.hypot(2, 4), 0)),
        ("segment_mean", 2, *mean_median_and_rmse(math.hypot(3.5, 4), 0)),
        ("stationary", 2, *mean_median_and_rmse(math.hypot(6, 4), 1)),
    ],
    "speed_limit_sweep": [
        (0.25, 8, 0, 1, 1, 0.0, 0.0),
        *((limit, 9, 0, 0, 2, 2.5, 12.5**0.5) for limit in (0.5, 1.0, 2.0, 5.0, 10.0)),
    ],
    "velocity_fallback": [
        ("EH1", "hurd", "GLOBAL", 0.3, 0.0),
        ("EH2", "hurd", "GLOBAL", 0.1, 0.0),
        ("EH3", "hurd", "GLACIER", 0.2, 0.0),
        ("EJ4", "johnson", "LAST", 0.05, 0.0),
    ],
    "glacier_speed_by_season": [
        ("hurd", 2024, "summer", 4, 2, 73.0, 36.5),
        ("johnson", 2024, "summer", 1, 1, 18.25, 18.25),
    ],
    "yearly_positions": [("EJ4", 2025, 1001.55, 0.0, None, None)],
    "height_change_by_band": [("hurd", 100, 2, 1, -36.5)],
    "height_jumps": [(5, "EH2", day(10), 900.0, 250.0, 650.0)],
    "velocity_grid": [(0, 0, 2, 0.2, 0.0, 73.0)],
    "neighbour_velocity": [
        ("EH3", 2, "EH1", 50.0, 0.2, 0.0),
        ("EJ4", 0, None, None, None, None),
    ],
    "strain_rates": [("EH1", "EH2", 100.0, -0.73)],
}

# EH1 accelerates, EH2's first fix has swapped axes, EH3 has one mislabelled EH1 fix and is later replaced by EH4.
ANOMALY_INPUTS = {
    "fixes": make_fixes(
        {
            "EH1": [(0, 0), (10, 1), (20, 2), (30, 3), (40, 4), (50, 9)],
            "EH2": [(0, 5000, 0), (10, 0, 5000), (20, 0, 5001), (30, 0, 5002)],
            "EH3": [(0, 900), (10, 1.5), (20, 901)],
            "EH4": [
                (days, x, 0, None, name)
                for name in ("b.xlsx", "a.xlsx")
                for days, x in ((30, 2000), (50, 2007))
            ],
        }
    ),
    "visit_notes": [Note(1, "EH4", day(30), "ESTACA NUEVA, sustituye a EH3")],
}
ANOMALY_RESULTS = {
    "speed_changes": [("EH1", day(40), day(50), 0.5, 0.1)],
    "rolling_backtest": [
        (2024, "short", 1, 0.0, 0.0, 0.0),
        (2025, "short", 2, *mean_median_and_rmse(0, 4)),
    ],
    "suspect_first_fixes": [("EH2", 7, day(0), 1, 3, 0.0, 0.1)],
    "swapped_axis_fixes": [
        (8 + n, "EH2", day(days), 7, math.hypot(5000, 5000 + n) / days, n / days)
        for n, days in enumerate((10, 20, 30))
    ],
    "mislabelled_fixes": [(12, "EH3", day(10), "EH1", 2, 0.5)],
    "copied_files": [("b.xlsx", "a.xlsx", 2)],
    "spot_velocity": [
        ("EH1", 1, "EH1", day(0), day(50), 5, 0.18, 0.0),
        ("EH2", 1, "EH2", day(0), day(0), 0, None, None),
        ("EH3", 2, "EH4", day(0), day(50), 2, 0.2, 0.0),
    ],
}

# Two stakes have grid cell indexes that require a long, and the third has one that overflows a long.
EXTREME_COORDINATE_INPUTS = {
    "fixes": make_fixes(
        {
            stake: [
                (days, 250 * cell_index, days, 100 * cell_index / 256)
                for days in range(3)
            ]
            for stake, cell_index in {
                "EH1": 2.0**60,
                "EH2": 2.0**62,
                "EH3": 1e150,
            }.items()
        }
    )
}
EXTREME_COORDINATE_RESULTS = {
    "velocity_grid": [(cell, 0, 1, 0.0, 1.0, 365.0) for cell in (2**60, 2**62, None)],
    "height_change_by_band": [
        ("hurd", band, 2, 1, 0.0) for band in (100 * 2**52, 100 * 2**54, None)
    ],
    "trace_flowlines": [
        (cell, 0, 1, 250.0 * cell, 490.0, True) for cell in (2**60, 2**62)
    ],
}

NETWORKS = {
    "campaigns": (CAMPAIGN_INPUTS, CAMPAIGN_RESULTS),
    "motion": (MOTION_INPUTS, MOTION_RESULTS),
    "mishaps": (ANOMALY_INPUTS, ANOMALY_RESULTS),
    "far out": (EXTREME_COORDINATE_INPUTS, EXTREME_COORDINATE_RESULTS),
}
CASES = [
    (network, name) for network, (_, results) in NETWORKS.items() for name in results
]


@pytest.mark.parametrize(("network", "name"), CASES)
def test_query_matches_hand_computed_result(spark, tmp_path, network, name):
    tables, expected = NETWORKS[network]
    assert_same_rows(
        QUERIES[name](spark, write_tables(tmp_path, **tables)), expected[name]
    )
