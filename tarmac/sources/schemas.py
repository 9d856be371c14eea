"""Schemas and constraints for the eight stored tables and five inboxes.

Parquet does not enforce constraints, so the load jobs and audits check them using these definitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table's columns, Spark data types and constraints.

    ``widths`` holds maximum string lengths in Unicode code points. ``parents`` maps each foreign key column to the
    table it references, where the column has the same name.
    """

    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


STORED_TABLES = {
    "flight_schedules": Table(
        columns={
            "flight_number": "string",
            "originating_airport": "string",
            "destination_airport": "string",
            "departure_minute": "int",
        },
        key="flight_number",
        widths={"flight_number": 5, "originating_airport": 3, "destination_airport": 3},
    ),
    "schedule_weekdays": Table(
        columns={"flight_number": "string", "weekday": "int"},
        parents={"flight_number": "flight_schedules"},
    ),
    "flights": Table(
        columns={
            "flight_code": "bigint",
            "flight_date": "date",
            "flight_number": "string",
            "aircraft_id": "string",
            "flight_time": "string",
        },
        key="flight_code",
        widths={"flight_number": 5},
        parents={"flight_number": "flight_schedules", "aircraft_id": "aircraft_seats"},
    ),
    "aircraft_seats": Table(
        columns={
            "seat_id": "bigint",
            "aircraft_id": "string",
            "seat_row": "int",
            "seat_placement": "string",
        },
        key="seat_id",
        widths={"seat_placement": 15},
    ),
    "bookings": Table(
        columns={
            "booking_number": "bigint",
            "flight_code": "bigint",
            "time_of_booking": "timestamp_ntz",
            "card_issued_by": "string",
            "cardholders_name": "string",
        },
        key="booking_number",
        widths={"card_issued_by": 35, "cardholders_name": 55},
        parents={"flight_code": "flights"},
    ),
    "passengers": Table(
        columns={
            "person_name": "string",
            "person_id": "string",
            "seat_id": "bigint",
            "price_id": "bigint",
            "booking_number": "bigint",
        },
        widths={"person_name": 75, "person_id": 35},
        parents={"seat_id": "aircraft_seats", "booking_number": "bookings"},
    ),
    "employees": Table(
        columns={
            "employee_id": "bigint",
            "first_name": "string",
            "last_name": "string",
            "salary": "int",
            "position": "string",
        },
        key="employee_id",
        required=("first_name", "last_name", "salary"),
        widths={"first_name": 35, "last_name": 35, "position": 45},
    ),
    "flight_crews": Table(
        columns={
            "flight_crew_id": "bigint",
            "flight_code": "bigint",
            "employee_id": "bigint",
        },
        key="flight_crew_id",
        required=("flight_code", "employee_id"),
        parents={"flight_code": "flights", "employee_id": "employees"},
        unique=("flight_code", "employee_id"),
    ),
}

# An inbox can deliver a row more than once. Rows with the same key are exact duplicates.
INBOXES = {
    "booking_requests": Table(
        columns={
            "request_id": "bigint",
            "flight_code": "bigint",
            "time_of_booking": "timestamp_ntz",
            "return_code": "bigint",
            "card_issued_by": "string",
            "cardholders_name": "string",
            "manifest": "string",
        },
        key="request_id",
    ),
    "seat_requests": Table(
        columns={
            "request_id": "bigint",
            "flight_number": "string",
            "flight_date": "date",
            "query_mode": "int",
            "requested_at": "timestamp_ntz",
        },
        key="request_id",
    ),
    "flight_inserts": Table(
        columns={
            "row_id": "bigint",
            "statement_id": "bigint",
            "submitted_at": "timestamp_ntz",
            "flight_date": "string",
            "flight_number": "string",
            "aircraft_id": "string",
            "flight_time": "string",
        },
        key="row_id",
    ),
    "staff_inserts": Table(
        columns={
            "row_id": "bigint",
            "statement_id": "bigint",
            "target_table": "string",
            "employee_id": "bigint",
            "first_name": "string",
            "last_name": "string",
            "salary": "int",
            "position": "string",
            "flight_crew_id": "bigint",
            "flight_code": "bigint",
        },
        key="row_id",
    ),
    "late_flights": Table(
        columns={
            "flight_code": "bigint",
            "submitted_at": "timestamp_ntz",
            "flight_date": "string",
            "flight_number": "string",
            "aircraft_id": "string",
            "flight_time": "string",
        },
        key="flight_code",
    ),
}

TABLES = STORED_TABLES | INBOXES
