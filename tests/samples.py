"""Input tables for the tests. All households, places and files are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone

NAN, INF = math.nan, math.inf
FEED_START = datetime(2024, 3, 1, tzinfo=timezone.utc)
PERSON_HEADER = "hid,person_num,blockgroup_id,block_id,persons,workers,hh_inc"


def feed_timestamp(days: float) -> datetime:
    """Return the timestamp `days` days after the start of the update feed."""
    return FEED_START + timedelta(days=days)


def village() -> dict[str, list[tuple]]:
    """Build a small dataset with three zones in the region and one outside.

    The skims are asymmetric, and one block is split across two zones.
    """
    zones = (10, 20, 30, 40)
    road = [(0, 10, 31, 1), (12, 0, 30, 1), (8, 25, 5, 1), (1, 1, 1, 1)]
    transit = [(0, 30, 0, 1), (45, 0, 20, 1), (None, 28, 0, 1), (1, 1, 1, 1)]
    households = [
        (1, 1001, 1, 0, 50000),
        (2, 1002, 2, 1, 34999),
        (3, 1002, 3, 2, 35000),
        (4, 2001, 4, 3, 75000),
        (5, 2001, 5, 4, 125000),
        (6, 2001, 7, 2, -500),
        (7, 3001, 2, 2, 60000),
        (8, 9001, 1, 1, 20000),
    ]

    def unpivot(matrix):
        return [(o, d, t) for o, row in zip(zones, matrix) for d, t in zip(zones, row)]

    return {
        "zones": [
            (10, "METRO", "Ash", 0.5),
            (20, "METRO", "Ash", 0.004),
            (30, "METRO", "Oak", 2),
            (40, "OTHER", "Yew", 4),
        ],
        "employment": list(zip(zones, (100, 300, 600, 1000))),
        "group_quarters": list(zip(zones, (0, 50, 0, 0))),
        "road_skims": [
            (o, d, "base", peak, t and t + offset)
            for o, d, t in unpivot(road)
            for peak, offset in (("AM", -1), ("PM", 1))
        ],
        "transit_skims": [
            (o, d, "base", peak, t and t / 2, t and t / 2)
            for o, d, t in unpivot(transit)
            for peak in ("AM", "PM")
        ],
        "block_lookup": [(1001, 10), (1002, 10), (2001, 20), (3001, 40)],
        "block_crosswalk": [
            (1001, 10, 1),
            (1002, 10, 0.5),
            (1002, 20, 0.5),
            (2001, 20, 1),
            (3001, 40, 1),
        ],
        "block_groups": [
            (1, 25, 1, 2, 3, 4, 5),
            (2, 25, 10, 20, 30, 40, 50),
            (3, 33, 1, 1, 1, 1, 1),
        ],
        "person_records": [
            (hid, person_num, block // 1000, block, persons, workers, income)
            for hid, block, persons, workers, income in households
            for person_num in range(1, persons + 1)
        ],
    }


def awkward(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a random dataset of edge cases.

    It mixes nulls, NaN, infinities, negative values, zero IDs, duplicates and unusual names.
    Factors and times are exactly representable in binary floating point, so results do not
    depend on summation order.
    """
    rng = random.Random(seed)
    zones = list(range(-2, 28))
    blocks = list(range(90))

    def with_noise(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def subsample(items, fraction=0.9):
        return [item for item in items if rng.random() < fraction]

    def with_duplicates(rows):
        rows = rows + subsample(rows, 0.05)
        return rng.sample(rows, len(rows))

    def random_minutes(max_minutes):
        return with_noise(
            rng.randint(1, max_minutes * 2) / 2, None, NAN, 0, -99, INF, 10, 30
        )

    def make_skim_rows(scenarios, make_values):
        return [
            (origin, destination, scenario, peak, *make_values())
            for scenario in scenarios
            for origin in [*zones[1:], 99]
            for destination in subsample([*zones[1:], 99], 0.9 if origin == 5 else 0.3)
            for peak in subsample(("AM", "PM", "am"), 0.8)
        ]

    def make_household():
        block = with_noise(7 if rng.random() < 0.33 else rng.choice(blocks), None, 999)
        persons = rng.randint(1, 7)
        workers = rng.randint(0, min(persons, 4))
        income = round(math.exp(rng.gauss(10.4 + 0.35 * workers, 0.6)))
        return (
            with_noise(block and block // 6, None, 500),
            block,
            with_noise(persons, None, 0, -1),
            with_noise(workers, None, 9, -1),
            with_noise(income, None, NAN, -5, 0, 35000, 9999999, INF, -INF),
        )

    def make_person_records(hid):
        household = make_household()
        reported = min(rng.randint(0, 4), rng.randint(1, 3 + abs(household[3] or 0)))
        reported = with_noise(reported, -1) if rng.random() < 0.7 else None
        return [
            (
                hid,
                n,
                *with_noise(household, make_household()),
                40,
                with_noise(n < 3, None),
                "own",
                reported,
            )
            for n in subsample(
                [
                    *range(1, max(household[2] or 1, 1) + 1),
                    *subsample([-3, 0, 700], 0.02),
                ],
                0.95,
            )
        ]

    def make_update(update_id):
        changed_at = feed_timestamp(rng.randint(-2, 12) / 2)
        received_at = changed_at + timedelta(hours=with_noise(1, 24, 25, 200, -3))
        hid = 3 if rng.random() < 0.33 else rng.randint(-9, 930)
        return (
            update_id,
            hid,
            changed_at,
            received_at,
            rng.random() < 0.2,
            *make_household(),
        )

    def make_person_file(file_id):
        def format_field(value):
            text = "" if value is None else str(value)
            edge_cases = (
                "NA",
                "",
                f"{text}.0",
                f" {text}",
                "1e3",
                "1,5",
                "-007",
                "٣",
                "9" * 19,
                "2.50",
            )
            return text if rng.random() < 0.95 else rng.choice(edge_cases)

        header = with_noise(
            PERSON_HEADER, PERSON_HEADER.upper(), PERSON_HEADER + ",hid", ""
        )
        lines = [
            ",".join(map(format_field, (2000 + n, n % 2 + 1, *make_household())))
            for n in range(12)
        ]
        text = rng.choice(("\n", "\r\n")).join(
            [header, *(with_noise(x, "", " ") for x in lines)]
        )
        return (
            file_id,
            f"growth/{file_id}.csv",
            feed_timestamp(file_id),
            with_noise(text, "", text + "\r"),
        )

    def random_factor():
        return with_noise(rng.choice((1, 1, 0.5, 0.25, 0.75)), None, NAN, 0, -0.25, 1.5)

    def random_count():
        return with_noise(rng.randint(1, 900), None, 0)

    return {
        "zones": [
            (
                zone,
                (
                    "METRO"
                    if zone < 19
                    else rng.choice((None, "metro", "", "Côte/Nord", "HILLS"))
                ),
                with_noise(f"Town {zone // 5}", None, "", "Town 1 ", "Ålö"),
                with_noise(rng.randint(1, 40) / 64, None, NAN, 0, INF),
                with_noise("", 'a "quoted", comma\r\n7,7\\'),
            )
            for zone in zones
        ],
        "employment": [
            (z, random_count(), random_count(), with_noise(random_count(), -4), 0)
            for z in subsample([*zones, 99])
        ],
        "group_quarters": [
            (zone, with_noise(0, None, 80)) for zone in subsample([*zones, 98], 0.95)
        ],
        "road_skims": make_skim_rows(
            ("base", "Base", "tolls/é"), lambda: [random_minutes(45)]
        ),
        "transit_skims": make_skim_rows(
            ("base", ""), lambda: [random_minutes(25), random_minutes(12)]
        ),
        "block_lookup": [
            (b, with_noise(zones[b % 27 + 3], None, 97))
            for b in {7, *subsample(blocks)}
        ],
        "block_crosswalk": with_duplicates(
            [
                (
                    block,
                    with_noise(zones[(block + part) % 27 + 3], None, 96),
                    random_factor(),
                )
                for block in {0, 7, *subsample(blocks)}
                for part in range(3 if block == 7 else rng.choice((1, 1, 2, 3)))
            ]
        ),
        "block_groups": [
            (
                group,
                with_noise(25, 33, None),
                *(with_noise(rng.randint(0, 60), None, NAN, 0, 0) for _ in range(5)),
            )
            for group in subsample(range(15))
        ],
        "person_records": with_duplicates(
            [row for hid in range(-5, 900) for row in make_person_records(hid)]
        ),
        "household_updates": with_duplicates(
            [make_update(update_id) for update_id in range(300)]
        ),
        "person_files": with_duplicates(
            [make_person_file(file_id) for file_id in range(30)]
        ),
        "model_specs": [
            ("alone", 4, "const", 1.5, None),
            ("huge", -1, "intercept", 0.0, None),
            ("huge", 0, "hh_inc", 0.001, None),
            ("undefined", 1, "intercept", 0.1, None),
            ("undefined", 2, "hh_inc", 0.0, None),
            ("twice", 1, "k", 0.2, None),
            ("twice", 3, "b", 0.1, "workers"),
            ("twice", 2, "a", 0.1, "workers"),
            ("mapped", 1, "intercept", 0.2, "intercept"),
            ("mapped", 2, "workers", 0.1, None),
            ("faulty", 1, "intercept", INF, None),
            ("faulty", 2, "Workers", 0.1, None),
        ],
    }
