"""Declared schemas of the market tables.

Every reader checks the stored schema against these declarations before any
analysis runs, so a renamed or retyped column fails loudly at load time instead of
silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


INT, LONG, STR, DBL, BOOL, TS = (
    T.IntegerType(),
    T.LongType(),
    T.StringType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)

DOMESTIC_MARKET = _fields(
    ("year", INT),
    ("quarter", INT),
    ("month", INT),
    ("class", STR),
    ("airline_id", LONG),
    ("unique_carrier", STR),
    ("unique_carrier_name", STR),
    ("origin_airport_id", LONG),
    ("origin", STR),
    ("origin_city_name", STR),
    ("dest_airport_id", LONG),
    ("dest", STR),
    ("dest_city_name", STR),
    ("passengers", LONG),
    ("freight", LONG),
    ("mail", LONG),
    ("distance", INT),
    ("batch_id", LONG),
    ("loaded_at", TS),
)

AIRPORTS = _fields(
    ("airport_id", LONG),
    ("code", STR),
    ("city_name", STR),
    ("region_code", STR),
    ("is_hub", BOOL),
    ("latitude", DBL),
    ("longitude", DBL),
)

CARRIERS = _fields(
    ("airline_id", LONG),
    ("unique_carrier", STR),
    ("carrier_name", STR),
    ("carrier_group", INT),
    ("first_year", INT),
    ("last_year", INT),
)

MERGER_PROPOSALS = _fields(
    ("proposal_id", LONG),
    ("acquirer_name", STR),
    ("target_name", STR),
    ("start_year", INT),
    ("start_quarter", INT),
    ("end_year", INT),
    ("end_quarter", INT),
    ("service_class", STR),
    ("hhi_level", INT),
    ("delta_level", INT),
    ("filed_at", TS),
)

LOAD_BATCHES = _fields(
    ("batch_id", LONG),
    ("airline_id", LONG),
    ("year", INT),
    ("month", INT),
    ("loaded_at", TS),
    ("file_name", STR),
    ("declared_rows", LONG),
    ("declared_passengers", LONG),
)

FARE_SURVEY = _fields(
    ("sample_id", LONG),
    ("year", INT),
    ("quarter", INT),
    ("airline_id", LONG),
    ("origin_airport_id", LONG),
    ("dest_airport_id", LONG),
    ("fare_cents", LONG),
    ("passengers", LONG),
)

SCHEMAS: dict[str, T.StructType] = {
    "domestic_market": DOMESTIC_MARKET,
    "airports": AIRPORTS,
    "carriers": CARRIERS,
    "merger_proposals": MERGER_PROPOSALS,
    "load_batches": LOAD_BATCHES,
    "fare_survey": FARE_SURVEY,
}


class SchemaMismatch(ValueError):
    """The stored schema of a table differs from its declaration."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless every declared column is present with its type.

    Extra stored columns are allowed and dropped by the reader; nullability is not
    compared because Parquet writers differ in how they record it.
    """
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
