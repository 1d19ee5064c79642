"""Explicit schemas for the source and warehouse tables.

Schema inference is avoided because it reads the input twice, drops all-null columns, and
converts a state code like '12' to a number.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


ARRIVAL_RECORDS_SCHEMA = schema_of(
    cicid=LONG,
    source_file=TEXT,
    admnum=LONG,
    i94yr=DOUBLE,
    i94mon=DOUBLE,
    i94res=DOUBLE,
    i94port=TEXT,
    arrdate=DOUBLE,
    i94mode=DOUBLE,
    i94addr=TEXT,
    depdate=DOUBLE,
    i94bir=DOUBLE,
    i94visa=DOUBLE,
    dtadfile=TEXT,
    occup=TEXT,
    gender=TEXT,
    airline=TEXT,
    visatype=TEXT,
)

DELIVERIES_SCHEMA = schema_of(source_file=TEXT)

CITIES_SCHEMA = schema_of(
    city=TEXT,
    state_name=TEXT,
    male_population=INT,
    female_population=INT,
    total_population=INT,
    foreign_born=INT,
    state_code=TEXT,
    race=TEXT,
    race_count=INT,
)

READINGS_SCHEMA = schema_of(
    dt=DATE,
    average_temperature=DOUBLE,
    uncertainty=DOUBLE,
    state_name=TEXT,
    country=TEXT,
)

SOURCE_SCHEMAS = {
    "arrival_records": ARRIVAL_RECORDS_SCHEMA,
    "arrival_json_lines": schema_of(line_id=LONG, folder=TEXT, line_text=TEXT),
    "city_demographics": CITIES_SCHEMA,
    "city_csv_lines": schema_of(line_id=LONG, line_text=TEXT),
    "state_temperatures": READINGS_SCHEMA,
    "temperature_csv_lines": schema_of(line_id=LONG, line_text=TEXT),
    "entry_ports": schema_of(port_code=TEXT, city=TEXT, state_code=TEXT),
}

STATES_DIMENSION_SCHEMA = schema_of(
    state=TEXT,
    state_code=TEXT,
    total_male_population=LONG,
    total_female_population=LONG,
    total_population=LONG,
    total_foreign_born=LONG,
)

TEMPERATURE_DIMENSION_SCHEMA = schema_of(
    year=INT, month=INT, AverageTemperature=DOUBLE, State=TEXT, state_code=TEXT
)

FACT_SCHEMA = schema_of(
    arrival_year=DOUBLE,
    arrival_month=DOUBLE,
    state=TEXT,
    arrival_date=DATE,
    departure_date=DATE,
    age=DOUBLE,
    visa_categories=TEXT,
    gender=TEXT,
    person_id=LONG,
    stayed_days=INT,
)

# Decoding is lossy, so the raw values of the three decoded columns are also stored: later loads need them
# to match existing visits. first_file is populated only for visits loaded incrementally by delivery.
STORED_FACT_SCHEMA = StructType(
    [
        *FACT_SCHEMA,
        *schema_of(
            arrival_day=DOUBLE, departure_day=DOUBLE, visa_code=DOUBLE, first_file=TEXT
        ),
    ]
)
