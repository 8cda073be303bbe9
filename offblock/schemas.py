"""Schema definitions for the flight, airline and airport datasets."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is in code points; ``parent`` is the dataset a foreign key references."""

    name: str
    type: str
    width: int | None = None
    required: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Dataset:
    """A table's schema and primary key."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def parents(self) -> dict[str, str]:
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def columns_of(self, data_type: str) -> list[str]:
        """Return the names of the columns with the given data type."""
        return [field.name for field in self.fields if field.type == data_type]


AIRLINES = Dataset(
    "airlines",
    key=("iata_code",),
    fields=(
        Field("iata_code", "string", 10, required=True),
        Field("airline", "string", 255, required=True),
    ),
)

AIRPORTS = Dataset(
    "airports",
    key=("iata_code",),
    fields=(
        Field("iata_code", "string", 10, required=True),
        Field("airport", "string", 255, required=True),
        Field("city", "string", 255, required=True),
        Field("state", "string", 10, required=True),
        Field("country", "string", 100),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
)

FLIGHTS = Dataset(
    "flights",
    key=("year", "month", "day", "airline", "flight_number", "origin_airport"),
    fields=(
        Field("year", "bigint", required=True),
        Field("month", "bigint", required=True),
        Field("day", "bigint", required=True),
        Field("day_of_week", "bigint"),
        Field("airline", "string", 10, required=True, parent="airlines"),
        Field("flight_number", "bigint"),
        Field("tail_number", "string", 20),
        Field("origin_airport", "string", 10, required=True, parent="airports"),
        Field("destination_airport", "string", 10, required=True, parent="airports"),
        Field("scheduled_departure", "bigint"),
        Field("departure_time", "bigint"),
        Field("departure_delay", "double"),
        Field("scheduled_arrival", "bigint"),
        Field("arrival_time", "bigint"),
        Field("arrival_delay", "double"),
        Field("scheduled_time", "double"),
        Field("elapsed_time", "double"),
        Field("air_time", "double"),
        Field("distance", "double"),
        Field("wheels_off", "bigint"),
        Field("taxi_out", "double"),
        Field("wheels_on", "bigint"),
        Field("taxi_in", "double"),
        Field("diverted", "bigint"),
        Field("cancelled", "bigint"),
        Field("cancellation_reason", "string", 5),
        Field("air_system_delay", "double"),
        Field("security_delay", "double"),
        Field("airline_delay", "double"),
        Field("late_aircraft_delay", "double"),
        Field("weather_delay", "double"),
    ),
)

DATASETS = {dataset.name: dataset for dataset in (AIRLINES, AIRPORTS, FLIGHTS)}

ROUTE_COLUMNS = ("origin_airport", "destination_airport")
FLIGHT_MONTH_COLUMNS = ("year", "month")
FLIGHT_DAY_COLUMNS = (*FLIGHT_MONTH_COLUMNS, "day")

# Arrival delay in minutes, broken down by cause.
DELAY_CAUSE_COLUMNS = (
    "air_system_delay",
    "airline_delay",
    "weather_delay",
    "late_aircraft_delay",
    "security_delay",
)

# Times of day in hhmm format.
CLOCK_TIME_COLUMNS = (
    "scheduled_departure",
    "departure_time",
    "scheduled_arrival",
    "arrival_time",
    "wheels_off",
    "wheels_on",
)


class ValidationError(ValueError):
    """Raised when the input fails validation, before any table is modified."""


def get_dataset(name: str) -> Dataset:
    """Return the dataset definition for ``flights``, ``airlines`` or ``airports``."""
    if name not in DATASETS:
        raise ValueError(
            f"unknown dataset {name!r}; expected one of {sorted(DATASETS)}"
        )
    return DATASETS[name]
