"""Generate random tables from low-cardinality values so ties, conflicts, duplicates and invalid rows are common.

All names, documents and cards are synthetic, and much of the text is deliberately malformed.
"""

from datetime import date, datetime, timedelta
from random import Random

FIRST_DAY = date(2024, 3, 8)
AIRPORTS = ["AAA", "BBB", "CCC", "DDD"]
NAMES = [
    "Ása Þór",
    "ása þór",
    " Ása  Þór",
    "Ása Þór",
    "Bo",
    "Bo, Li",
    "",
    "～",
    "\U00010348",
    "ð" * 76,
]
DURATIONS = ["0:45", "1:00", "1:15", "2:30", "06:00", "26:15"]
BAD_DURATIONS = [
    "0:00",
    "-0:00",
    "-1:30",
    "2:75",
    " 4:20",
    "1:00\n",
    "100:00",
    "١:٠٠",
    "tbd",
    "",
]
BAD_DATES = [
    "2024-02-30",
    "2024-3-9",
    " 2024-03-09",
    "2024-03-09\n",
    "2024-03-09T00",
    "0000-00-00",
    "+2024-03-09",
    "",
]
BAD_NUMBERS = ["", "x", "1.0", "1e2", "\t1", "1\n", "- 1", "１", "9223372036854775808"]
POSITIONS = [
    "captain",
    " Captain ",
    "first officer",
    "FIRST OFFICER",
    *["cabin crew"] * 9,
    "mechanic",
    " ",
    "",
]


class _MessyRandom(Random):
    def maybe(self, value, null_probability=0.05):
        return None if self.random() < null_probability else value

    def pick(self, common_values, edge_cases=()):
        return self.maybe(
            self.choice(
                edge_cases if edge_cases and self.random() < 0.1 else common_values
            )
        )

    def ids(self, count):
        """Return unique IDs in random order, sampled from ranges with negative values and a gap far beyond 32 bits."""
        return self.sample(
            [*range(-5, count), *range(2**40, 2**40 + count // 4)], count
        )

    def day(self):
        return FIRST_DAY + timedelta(self.choice([0, 1, 2, 2, 2, 3, 9, 10, 24, -10]))

    def moment(self):
        start = (
            datetime(2024, 3, 10, 1)
            if self.random() < 0.7
            else datetime(2024, 2, 24, 23)
        )
        return start + timedelta(
            minutes=15 * self.randrange(10), microseconds=self.choice([0, 0, 0, 1])
        )

    def redelivered(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _MessyRandom(seed)
    pick, maybe_null = rng.pick, rng.maybe

    flight_numbers = [f"N{index}" for index in range(24)]
    schedules = [
        (
            number,
            *(pick(AIRPORTS[:2] if index < 12 else AIRPORTS, ["aaa"]) for _ in "od"),
            pick(range(0, 1440, 75)),
        )
        for index, number in enumerate(flight_numbers)
    ]
    weekdays = sorted(
        {
            (rng.choice([*flight_numbers[4:], "gone"]), rng.randrange(11))
            for _ in range(70)
        }
    )

    seats = []
    for aircraft_id, first_seat_id, seat_count in (
        ("small", -9, 12),
        ("long", 27, 76),
        ("far", 2**41 - 5, 12),
    ):
        for offset in range(seat_count):
            if rng.random() > 0.04:
                seat_row = offset // (70 if aircraft_id == "long" and seed % 2 else 6)
                seats.append(
                    (
                        first_seat_id + offset,
                        maybe_null(aircraft_id, 0.02),
                        maybe_null(seat_row, 0.02),
                        pick("wmaamw"[offset % 6], "A "),
                    )
                )
    seat_ids = [seat[0] for seat in seats]
    aircraft_ids = ["small", "small", "long", "far"]
    skewed_seat_ids = [*seat_ids, *seat_ids[:18] * 4]

    def generate_flight_details():
        return (
            pick(flight_numbers, ["n1", "gone"]),
            pick(aircraft_ids, ["gone"]),
            pick(DURATIONS, BAD_DURATIONS),
        )

    flight_codes = rng.ids(140)
    flights = [
        (code, maybe_null(rng.day()), *generate_flight_details())
        for code in flight_codes
    ]
    skewed_flight_codes = [*flight_codes[:16] * 12, *flight_codes]

    def generate_purchase():
        return maybe_null(rng.moment()), pick(["Card"], ["card", ""]), pick(NAMES)

    purchases = [generate_purchase() for _ in range(130)]
    legs = [
        (pick(skewed_flight_codes, [999]), *rng.choice(purchases)) for _ in range(200)
    ]
    shuttle_codes = [
        flight[0] for flight in flights if flight[2] in flight_numbers[:12]
    ]
    legs += [
        (rng.choice(shuttle_codes), datetime(2024, 2, 1, 0, leg // 2), "Card", "Bo")
        for leg in range(100)
    ]
    legs += rng.choices(legs, k=30)
    booking_numbers = rng.ids(len(legs))
    bookings = [
        (number, *leg)
        for number, leg in zip(booking_numbers, rng.sample(legs, len(legs)))
    ]

    person_ids = [
        *(f"P{index}" for index in range(260)),
        *["SHARED"] * 25,
        "",
        "p1",
        "～",
        "\U00010348",
    ]
    next_booking_number = max(booking_numbers) + 1
    passengers = rng.redelivered(
        [
            (
                pick(NAMES),
                pick(person_ids, ["a|b"]),
                pick(skewed_seat_ids, [999]),
                pick([1, -2]),
                booking_number,
            )
            for booking_number in (
                pick(booking_numbers[90:], [next_booking_number]) for _ in range(480)
            )
        ]
    )

    employee_ids = rng.ids(26)
    salaries = [-70_000, 0, 5, 5, 65_536, 400_000, 2**31 - 1]
    employees = [
        (
            employee_id,
            "Ása",
            f"Name {employee_id}",
            rng.choice(salaries),
            pick(POSITIONS),
        )
        for employee_id in employee_ids
    ]
    assignments = sorted(
        {
            (
                rng.choice([*skewed_flight_codes, 999]),
                rng.choice([*employee_ids[2:], 999]),
            )
            for _ in range(330)
        }
    )
    crews = [
        (crew_id, *assignment)
        for crew_id, assignment in zip(rng.ids(len(assignments)), assignments)
    ]

    def generate_manifest_record():
        if rng.random() < 0.06:
            return rng.choice(
                [
                    f"Bo,P1,{rng.choice(BAD_NUMBERS)},1",
                    "Bo,P1,1",
                    "Bo, Li,P1,1,1",
                    "\t",
                    "Bo,P1,1,",
                ]
            )
        seat = rng.choice(["{}", " {} ", "{:+}", "{:04}"]).format(
            rng.choice(skewed_seat_ids)
        )
        records = [
            f"Ása, P{rng.randrange(9)},{seat},7",
            f",,{seat},-9223372036854775808",
            " ",
            "",
        ]
        return rng.choice(records[: rng.randint(2, 4)])

    booking_requests = []
    for request_id in rng.ids(300):
        booking_time, *payment_details = rng.choice(purchases[:25])
        manifest = maybe_null(
            "|".join(generate_manifest_record() for _ in range(rng.randrange(4)))
        )
        booking_requests.append(
            (
                request_id,
                pick(skewed_flight_codes, [999]),
                booking_time,
                pick(skewed_flight_codes),
                *payment_details,
                manifest,
            )
        )

    skewed_flights = [
        flight
        for flight in flights
        for _ in range(12 if flight[0] in flight_codes[:8] else 1)
    ]
    seat_requests = [
        (
            request_id,
            pick([flight[2]], ["n1"]),
            flight[1],
            pick([0, 1, 1, None], [-1, 2]),
            rng.moment(),
        )
        for request_id, flight in zip(rng.ids(300), rng.choices(skewed_flights, k=300))
    ]

    insert_times = [
        datetime(2024, 3, 1),
        datetime(2024, 3, 9),
        datetime(2024, 3, 9, 0, 0, 0, 1),
    ]
    flight_inserts = [
        (
            row_id,
            rng.randrange(-3, 90),
            rng.choice(insert_times),
            pick([str(rng.day())], BAD_DATES),
            *generate_flight_details(),
        )
        for row_id in rng.ids(200)
    ]

    def generate_staff_insert(row_id):
        statement_id = rng.randrange(-3, 170)
        if rng.random() < 0.25:
            names = (pick(["", "ð" * 35, "\U00010348" * 35], ["ð" * 36]) for _ in "fl")
            explicit_id = maybe_null(rng.randrange(20, 40), 0.5)
            return (
                row_id,
                statement_id,
                "employees",
                explicit_id,
                *names,
                pick(salaries),
                pick(POSITIONS, ["x" * 46]),
                None,
                None,
            )
        target_table = "flight_crews" if rng.random() < 0.97 else "Flight_crews"
        employee_id = pick(employee_ids[:8], [30, 31, max(employee_ids) + 1])
        explicit_id = maybe_null(rng.randrange(len(crews) - 10, len(crews) + 40), 0.65)
        return (
            row_id,
            statement_id,
            target_table,
            employee_id,
            None,
            None,
            None,
            None,
            explicit_id,
            pick(flight_codes[10:70], [999]),
        )

    return {
        "flight_schedules": schedules,
        "schedule_weekdays": weekdays,
        "flights": flights,
        "aircraft_seats": seats,
        "bookings": bookings,
        "passengers": passengers,
        "employees": employees,
        "flight_crews": crews,
        "booking_requests": rng.redelivered(booking_requests),
        "seat_requests": rng.redelivered(seat_requests),
        "flight_inserts": rng.redelivered(flight_inserts),
        "staff_inserts": rng.redelivered(
            [generate_staff_insert(row_id) for row_id in rng.ids(400)]
        ),
        "late_flights": rng.redelivered(
            [(999, insert_times[0], "2024-03-09", "N0", "small", "1:00")]
            + [
                (
                    code,
                    rng.choice(insert_times),
                    pick([str(rng.day())], BAD_DATES),
                    *generate_flight_details(),
                )
                for code in [*flight_codes[:6], *range(1000, 1012)]
            ]
        ),
    }
