"""CSV sources: the city census (semicolon-delimited), and global temperatures and ports (comma-delimited).

Fields are read as strings and cast afterwards, so an invalid number nulls only that field rather than
the whole row, and downstream validation can still distinguish empty fields from malformed ones.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.functions.dates import iso_date
from visitmart.functions.parsing import finite_number, whole_number
from visitmart.sources.schemas import TEXT, schema_of

# Read "" as an empty string rather than null, and validate each file's header against the first file's.
_HEADER_OPTIONS = {"header": "true", "nullValue": "\0", "enforceSchema": "false"}
# Fail fast in multi-line mode, where a malformed record would otherwise consume the records after it.
_MULTI_LINE_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


@dataclass(frozen=True)
class CsvFormat:
    """The format of a CSV source: its separator, column-to-header mapping and column parsers."""

    separator: str
    titles: Mapping[str, str]
    parsers: Mapping[str, Callable[[Column], Column]]

    @property
    def _dialect(self) -> dict[str, str]:
        return {
            "sep": self.separator,
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse string columns into their target types. Invalid values become null."""
        return raw_df.withColumns(
            {name: parse(F.col(name)) for name, parse in self.parsers.items()}
        )

    @property
    def header(self) -> str:
        """The header line for fields in the declared order."""
        return self.separator.join(self.titles.values())

    def read(
        self, spark: SparkSession, path: str, multi_line: bool = False
    ) -> DataFrame:
        """Read CSV files that share a header, allowing any column order and ignoring extra columns.

        By default each line is a record, so files are splittable and a malformed line affects only that row: missing
        fields are null and extra ones are ignored. With ``multi_line``, quoted fields may contain line breaks, each
        file is read by one task, and malformed records raise an error. Mismatched headers always raise an error.
        """
        options = (
            self._dialect
            | _HEADER_OPTIONS
            | (_MULTI_LINE_OPTIONS if multi_line else {})
        )
        header = spark.read.options(**options).csv(path).columns or list(
            self.titles.values()
        )
        missing_cols = [title for title in self.titles.values() if title not in header]
        if missing_cols:
            raise ValueError(f"{path} lacks the columns {missing_cols}")
        raw_df = (
            spark.read.schema(schema_of(**dict.fromkeys(header, TEXT)))
            .options(**options)
            .csv(path)
        )
        if multi_line:
            raw_df = raw_df.filter(self._ends_properly(header, path))
        return self.typed(
            raw_df.select(
                *(F.col(title).alias(name) for name, title in self.titles.items())
            )
        )

    def _ends_properly(self, header: list[str], path: str) -> Column:
        """Build a predicate that raises if a record's last field contains other records, and is true otherwise.

        An unclosed quote in the last field consumes the rest of the file while leaving the field count valid.
        """
        separator = re.escape(self.separator)
        last_col = header[-1].replace("`", "``")
        record_pattern = (
            rf"[\r\n](?:[^\r\n{separator}]*+{separator}){{{len(header) - 1}}}"
        )
        unclosed_quote_error = F.raise_error(
            f"{path} has a record whose last field opens a quote and never closes it"
        )
        return F.when(
            F.col(f"`{last_col}`").rlike(record_pattern), unclosed_quote_error
        ).otherwise(True)

    def split_lines(self, lines: DataFrame) -> DataFrame:
        """Parse ``line_text`` into string columns and add ``complete``, flagging rows with the expected field count."""
        ddl_schema = ", ".join(f"{name} string" for name in [*self.titles, "misfit"])
        options = {**self._dialect, "columnNameOfCorruptRecord": "misfit"}
        # The generator blocks predicate pushdown, so each line is parsed once rather than once per filter condition.
        fields = F.inline(F.array(F.from_csv("line_text", ddl_schema, options)))
        return (
            lines.select("*", fields)
            .withColumn("complete", F.col("misfit").isNull())
            .drop("misfit")
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write typed rows as CSV files with a header. The output folder must not already exist."""
        renamed_df = df.select(
            *(F.col(name).alias(title) for name, title in self.titles.items())
        )
        renamed_df.write.options(**self._dialect).csv(path, header=True)


CITY_CSV = CsvFormat(
    separator=";",
    titles={
        "city": "City",
        "state_name": "State",
        "male_population": "Male Population",
        "female_population": "Female Population",
        "total_population": "Total Population",
        "foreign_born": "Foreign-born",
        "state_code": "State Code",
        "race": "Race",
        "race_count": "Count",
    },
    parsers={
        "male_population": whole_number,
        "female_population": whole_number,
        "total_population": whole_number,
        "foreign_born": whole_number,
        "race_count": whole_number,
    },
)

TEMPERATURE_CSV = CsvFormat(
    separator=",",
    titles={
        "dt": "dt",
        "average_temperature": "AverageTemperature",
        "uncertainty": "AverageTemperatureUncertainty",
        "state_name": "State",
        "country": "Country",
    },
    parsers={
        "dt": iso_date,
        "average_temperature": finite_number,
        "uncertainty": finite_number,
    },
)

PORT_CSV = CsvFormat(
    separator=",",
    titles={"port_code": "Port Code", "city": "City", "state_code": "State Code"},
    parsers={},
)
