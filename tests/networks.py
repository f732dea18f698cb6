"""Random stake network generators. All IDs, comments and malformed cells are synthetic."""

import datetime as dt
import math
import random

from tests.builders import NOON, Fix, Note, Revision, SheetRow, day

EDGE_CASE_IDS = [
    "",
    " EH1",
    "EH1 ",
    "eh1",
    'EJ"7",b',
    "EH\nline",
    "EJ\r\nwindows",
    "#EH",
]
EDGE_CASE_IDS += ["EH\\", "EH\uff5e", "EH\U0001f9ca", "null"]
FILE_NAME_TEMPLATES = [
    *["stakes{}{}.xlsx"] * 5,
    "v2_STAKES{}{}_x.xlsx",
    "Stakes{}final{}",
    "stakes_{}{}.xlsx",
    "stakes{}9{}",
]
COMMENTS = [
    None,
    "",
    "Estaca perdida",
    "x\nESTACA PERDIDA",
    "estaca  perdida",
    "ESTACA NUEVA",
]
COMMENTS += ["estaca nueva y estaca perdida"]
DATE_CELLS = [None, " ", "03/01/24", "3-1-2024", "3-1-24", "01-01-50", "\t01/01-49\xa0"]
DATE_CELLS += ["31-02-2024", "1-1-0000", "1-1-0001"]
NUMBER_CELLS = [
    None,
    "\u2003",
    "12.5",
    "12.5",
    " -3. ",
    "+.5E2\n",
    "1,5",
    "NaN",
    "1e999",
    "7d",
    "0x10",
    "\u0663",
]


def _random_timestamp(date, rng):
    midnight = dt.datetime.combine(date, dt.time(), dt.timezone.utc)
    return midnight + dt.timedelta(
        days=rng.choice([-1, 0, 2, 30, 31, 500]), hours=rng.choice([0, 1, 23])
    )


def generate_edge_case_network(seed):
    """Generate all typed input tables for a small network near the origin, with many ties, duplicates and invalid values."""
    rng = random.Random(seed)
    ids = [
        *EDGE_CASE_IDS,
        *(f"{rng.choice(['EH', 'EJ', 'EX'])}{number}" for number in range(10, 110)),
    ]
    fixes, holdout, notes = [], [], []
    for stake_id in ids:
        x = rng.uniform(-700, 700)
        y = rng.uniform(-700, 700)
        z = rng.uniform(-50, 250)
        vx, vy = rng.choice(
            [(0, 0), *((rng.gauss(0.02, 0.05), rng.gauss(0, 0.05)) for _ in range(9))]
        )
        first_year = rng.choice([2018, 2018, 2019, 2022, 2024])
        for year in (
            year
            for year in range(first_year, rng.choice([2024, 2026, 2026, 2026]))
            if year != 2020
        ):
            for phase, phase_start in (
                ("a", dt.date(year, 12, 28)),
                ("b", dt.date(year + 1, 2, 20)),
            ):
                date = phase_start + dt.timedelta(
                    days=rng.randrange(6) + rng.choice([0] * 25 + [-365, 365])
                )
                source_file = rng.choice(FILE_NAME_TEMPLATES).format(
                    f"{year % 100}{year % 100 + 1}", phase
                )
                table = holdout if year == 2025 else fixes
                for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 2, 3])):
                    days = (date - day(0)).days
                    x_error = rng.choice(
                        [0] * 14 + [rng.gauss(0, 1), rng.gauss(0, 60), 900, 90_000]
                    )
                    position = round(x + vx * days + x_error, 3), round(
                        y + vy * days, 3
                    )
                    recent_fixes = [
                        other
                        for other in fixes[-200:]
                        if abs((other.fix_date - date).days) <= 8
                    ]
                    if recent_fixes and rng.random() < 0.04:
                        position = rng.choice(recent_fixes)[3:5]
                    elif rng.random() < 0.03:
                        position = position[::-1]
                    height = rng.choice([None, 9000.0, *[round(z - days / 300, 3)] * 8])
                    fix_id = rng.randrange(-(10**12), 10**12)
                    table.append(
                        Fix(
                            fix_id,
                            stake_id,
                            date,
                            *position,
                            height,
                            source_file,
                            _random_timestamp(date, rng),
                        )
                    )
                if rng.random() < 0.3:
                    replacement_comment = (
                        f"Estaca Nueva, SUSTITUYE A {rng.choice(ids)}."
                    )
                    comment = rng.choice(COMMENTS + [replacement_comment] * 5)
                    notes.append(
                        Note(
                            len(notes),
                            stake_id,
                            rng.choice([None, date]),
                            comment,
                            source_file,
                            _random_timestamp(date, rng),
                        )
                    )

    original_fixes = [fix for fix in fixes if fix.source_file == "stakes1819a.xlsx"]
    for copy_name, copied_fixes in (
        ("Copia de stakes1819a.xlsx", original_fixes),
        ("casi stakes1819a.xlsx", original_fixes[3:]),
    ):
        fixes += [
            fix._replace(fix_id=len(fixes) + n, source_file=copy_name)
            for n, fix in enumerate(copied_fixes)
        ]
    fixes.append(Fix(1, "EHalone", day(80), 5000.0))
    holdout.append(Fix(1, "EHunknown", day(400), 1.0))
    notes.append(
        Note(len(notes), "EHunknown", None, "ESTACA PERDIDA", "stakes2021a.xlsx")
    )

    revisions = []
    for number in range(120):
        target_fix = rng.choice(fixes[:150])
        source_fix = rng.choice(fixes)
        kind = rng.choice(["upsert", "upsert", "delete", "DELETE", None])
        revision = Revision(
            number,
            rng.choice([target_fix.fix_id, number % 9 + 2]),
            kind,
            *source_fix[1:7],
            _random_timestamp(day(0), rng),
        )
        revisions.append(revision._replace(x=None) if rng.random() < 0.1 else revision)
    revisions.append(Revision(120, 1, "delete"))

    cutoffs = [None, day(-5000), *(fix.fix_date for fix in rng.sample(fixes, 10))]
    requested_ids = [*ids, None, "EHnone"]
    requests = [
        (
            n,
            rng.choice(requested_ids),
            rng.choice(cutoffs),
            day(rng.randrange(-900, 900)),
        )
        for n in range(300)
    ]
    sheet_rows = [
        SheetRow(
            number,
            rng.choice(fixes).source_file,
            rng.choice(
                ["Stakes Hurd", "Stakes Johnsons", "Stakes Hurd", "stakes hurd"]
            ),
            5 + number,
            rng.choice([None, "\xa0", *ids[:20]]),
            rng.choice(DATE_CELLS),
            *(rng.choice(NUMBER_CELLS) for _ in "xyz"),
            rng.choice(COMMENTS),
            NOON,
        )
        for number in range(1500)
    ]

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 15)
        return rng.sample(rows, len(rows))

    return {
        "fixes": add_duplicates_and_shuffle(fixes),
        "holdout_fixes": add_duplicates_and_shuffle(holdout),
        "visit_notes": add_duplicates_and_shuffle(notes),
        "fix_revisions": add_duplicates_and_shuffle(revisions),
        "sheet_rows": add_duplicates_and_shuffle(sheet_rows),
        "forecast_requests": requests,
    }


def generate_skewed_network(seed, days=12, fixes_per_day=200):
    """Generate stakes with many fixes per day, in patterns that cannot be cleaned from each day's first rows alone."""
    rng = random.Random(seed)
    offset_fns = {
        "steady": lambda day_index, row_index: rng.gauss(0, 0.05),
        "wrong first fix": lambda day_index, row_index: (
            9000 if (day_index, row_index) == (0, 0) or rng.random() < 0.01 else 0
        ),
        "bad mornings": lambda day_index, row_index: (
            900 if day_index and row_index < 150 else 0
        ),
        "bad days": lambda day_index, row_index: 500 if day_index % 3 == 1 else 0,
        "scattered": lambda day_index, row_index: rng.uniform(-900, 900),
        "at the limit": lambda day_index, row_index: 5 * day_index
        + (0.001 if day_index and row_index < 140 else 0),
    }
    fixes = []
    for stake_id, offset_fn in offset_fns.items():
        for day_index in range(days):
            for row_index in range(fixes_per_day):
                source_file = rng.choice(
                    [
                        "stakes2324b.xlsx",
                        "stakes2425a.xlsx",
                        "stakes2425b.xlsx",
                        "campo.xlsx",
                    ]
                )
                height = rng.choice([None, rng.random()])
                fixes.append(
                    Fix(
                        len(fixes),
                        stake_id,
                        day(day_index),
                        float(offset_fn(day_index, row_index)),
                        0.0,
                        height,
                        source_file,
                    )
                )
    fixes += rng.choices(fixes, k=200) + [fixes[0]] * 300 + [fixes[fixes_per_day]] * 3
    fixes += [
        Fix(-number, "ordinary", day(number), float(number)) for number in range(1, 5)
    ]
    return rng.sample(fixes, len(fixes))


def velocity_at(x, y):
    """Evaluate a smooth velocity field at (x, y), in metres per day."""
    return 0.03 + 0.015 * math.sin(y / 500), 0.01 * math.cos(x / 700)


def generate_flow_network(seed, n_stakes=600, shifts=None):
    """Generate history and holdout fixes that follow ``velocity_at``, with a summer speed-up, noise and rare outliers.

    Low-elevation stakes go missing more often. Also returns each fix's true position, keyed by ``fix_id``.
    """
    rng = random.Random(seed)
    fixes, holdout, true_positions = [], [], {}
    for number in range(n_stakes):
        x = rng.uniform(-1500, 1500)
        y = rng.uniform(-1500, 1500)
        z = rng.uniform(100, 700)
        vx, vy = velocity_at(x, y)
        for year in range(rng.choice([2016, 2016, 2019, 2021]), 2026):
            for phase, phase_start in (
                ("a", dt.date(year, 12, 10)),
                ("b", dt.date(year + 1, 2, 15)),
            ):
                date = phase_start + dt.timedelta(days=rng.randrange(25))
                days = (date - dt.date(2025, 1, 20)).days
                effective_days = days + 0.25 * 365.25 / math.tau * math.sin(
                    math.tau * days / 365.25
                )
                source_file = (
                    f"stakes{year % 100}{year % 100 + 1}{phase}_s{number % 10}.xlsx"
                )
                shift_x, shift_y = (shifts or {}).get(source_file, (0, 0))
                true_x, true_y = true_positions[len(true_positions)] = (
                    x + vx * effective_days,
                    y + vy * effective_days,
                )
                observed_x = (
                    true_x
                    + shift_x
                    + rng.gauss(0, 0.04)
                    + (50 if rng.random() < 0.01 else 0)
                )
                fix = Fix(
                    len(true_positions) - 1,
                    f"EH{number}",
                    date,
                    observed_x,
                    true_y + shift_y + rng.gauss(0, 0.04),
                    z,
                    source_file,
                )
                (holdout if year == 2025 else fixes).append(fix)
            if rng.random() < (0.2 if z < 300 else 0.02):
                break
    return fixes, holdout, true_positions
