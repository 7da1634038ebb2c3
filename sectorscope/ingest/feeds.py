"""File format definitions for the two publishers. Update this module when a source format changes."""

import io
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from sectorscope.functions.amounts import parse_amount, to_decimal_point
from sectorscope.functions.file_names import register_dataset, tax_dataset, tax_period
from sectorscope.functions.periods import parse_date, parse_year
from sectorscope.sources.archives import open_first_member
from sectorscope.sources.delimited import DEFAULT_ENCODING, Opener
from sectorscope.warehouse import TableSpec
from sectorscope.warehouse.layout import STG_REPORT, STG_REVENUE, STG_TAX

Expression = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """Mapping from a required source header to a staging column.

    Without `parse`, the raw text is kept. Otherwise it passes through `clean` and then `parse`,
    which returns null for malformed values.
    """

    header: str
    column: str
    parse: Expression | None = None
    clean: Expression = lambda text: text


@dataclass(frozen=True)
class Dataset:
    """A source file type and its target staging table."""

    name: str
    staging: TableSpec
    fields: tuple[Field, ...]


@dataclass(frozen=True)
class Feed:
    """A publisher's datasets, with rules to derive the dataset and required extra columns from a file name."""

    name: str
    datasets: tuple[Dataset, ...]
    dataset_of: Expression
    name_columns: Callable[[Column], dict[str, Column]] = lambda file_name: {}
    opener: Opener = io.BytesIO
    encoding: str = DEFAULT_ENCODING

    @property
    def fields(self) -> list[Field]:
        """The deduplicated fields of all datasets."""
        return list(
            dict.fromkeys(
                field for dataset in self.datasets for field in dataset.fields
            )
        )

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]


# Headers match the spelling in the publishers' files exactly.
TAX = Dataset(
    "tax",
    STG_TAX,
    (
        Field("Registrikood", "registry_code"),
        Field("Nimi", "company_name"),
        Field("Kaive", "turnover", parse_amount, clean=to_decimal_point),
        Field("Maakond", "county"),
    ),
)
REVENUE = Dataset(
    "revenue",
    STG_REVENUE,
    (
        Field("report_id", "report_id"),
        Field("emtak", "activity_code"),
        Field("Jaotatud müügitulu", "revenue", parse_amount),
        Field("põhitegevusala", "main_activity"),
    ),
)
REPORTS = Dataset(
    "reports",
    STG_REPORT,
    (
        Field("report_id", "report_id"),
        Field("registrikood", "registry_code"),
        Field("aruandeaast", "report_year", parse_year),
        Field("period_end", "period_end", parse_date),
    ),
)

TAX_FEED = Feed("tax", (TAX,), tax_dataset, name_columns=tax_period)
REGISTER_FEED = Feed(
    "register", (REVENUE, REPORTS), register_dataset, opener=open_first_member
)
UNZIPPED_REGISTER_FEED = Feed(
    "register", (REVENUE, REPORTS), lambda name: register_dataset(name, ".csv")
)
