"""Input table schemas, schema validation and mappings to internal column names."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from doseledger.vocabulary import FISCAL_SUBJECTS

# Source types that can be cast to a declared type without changing meaning. An all-null column
# may be stored without a type ("void").
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": _INTEGER_TYPES | {"float", "decimal"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_columns(df: DataFrame, required: Mapping[str, str], name: str) -> DataFrame:
    """Return `df` unchanged, or raise a `SchemaError` listing every missing or mistyped column."""
    actual_types = {column.lower(): dtype.split("(")[0] for column, dtype in df.dtypes}
    errors = []
    for column, dtype in required.items():
        actual_type = actual_types.get(column.lower())
        if actual_type is None:
            errors.append(f"required column '{column}' is missing")
        elif actual_type not in {dtype, "void", *_COMPATIBLE_TYPES.get(dtype, ())}:
            errors.append(f"column '{column}' is {actual_type}, expected {dtype}")
    if errors:
        raise SchemaError(f"{name}: " + "; ".join(errors))
    return df


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, including any dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_column_names(
    labels: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map case-sensitive labels to unique column names, using the label itself where possible.

    Spark column names are case-insensitive, so when labels differ only in case, all but the first
    in code point order get a hash suffix. Empty and `reserved` labels also get a suffix.
    """
    used_names = {"", *(name.casefold() for name in reserved)}
    names = dict.fromkeys(labels)
    for label in sorted(names):
        suffix = "__" + hashlib.sha256(label.encode()).hexdigest()[:12]
        names[label] = label + suffix if label.casefold() in used_names else label
        used_names.add(names[label].casefold())
    return names


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(column)} {dtype}" for column, dtype in columns.items())


@dataclass(frozen=True, kw_only=True)
class TableSchema:
    """Input table schema. Extra columns are allowed, and missing optional columns read as null."""

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """All declared columns with their types."""
        return {**self.required, **self.optional}

    def check(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged if it matches this schema, otherwise raise `SchemaError`."""
        input_columns = {column.lower() for column in df.columns}
        present = {
            column: dtype
            for column, dtype in self.optional.items()
            if column in input_columns
        }
        return require_columns(df, {**self.required, **present}, self.name)

    def renamed(self, column: str) -> str:
        """Return the internal name of a source column."""
        return self.renames.get(column, column)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, cast and rename the declared columns, replacing NaN with null."""
        input_columns = {column.lower() for column in self.check(df).columns}
        select_exprs = []
        for column, dtype in self.columns.items():
            expr = f"CAST({column if column in input_columns else 'NULL'} AS {dtype})"
            if dtype == "double":
                expr = f"nanvl({expr}, NULL)"
            select_exprs.append(f"{expr} AS {self.renamed(column)}")
        return df.selectExpr(*select_exprs)


@dataclass(frozen=True, kw_only=True)
class FactSchema(TableSchema):
    """Fact table schema. The expected grain is one `measure` per `entity`, year and `details`.

    `code` is the column in `details` that identifies what was measured.
    """

    entity: str
    measure: str
    details: tuple[str, ...] = ()
    code: str | None = None


SPENDING = FactSchema(
    name="spending",
    required={
        "country": "string",
        "nameworken": "string",
        "whoregionc": "string",
        "gavi_income_status": "string",
        "year": "int",
        "type": "string",
        "value_transformed": "double",
    },
    optional={"updated_at": "timestamp"},
    renames={
        "country": "country_code",
        "nameworken": "country",
        "whoregionc": "region",
        "gavi_income_status": "gavi",
        "value_transformed": "amount",
    },
    entity="country",
    details=("type",),
    code="type",
    measure="value_transformed",
)

POPULATIONS = FactSchema(
    name="populations",
    required={
        "country_fk": "string",
        "year": "int",
        "pop_source_fk": "string",
        "gender_fk": "string",
        "pop_type_fk": "string",
        "value": "double",
    },
    renames={
        "country_fk": "country_code",
        "pop_source_fk": "source",
        "gender_fk": "gender",
        "pop_type_fk": "cohort",
        "value": "persons",
    },
    entity="country_fk",
    details=("pop_source_fk", "gender_fk", "pop_type_fk"),
    code="pop_type_fk",
    measure="value",
)

BOP = FactSchema(
    name="bop",
    required={"name": "string", "year": "int", "bop": "double"},
    renames={"name": "country"},
    entity="name",
    measure="bop",
)

FINANCE = FactSchema(
    name="finance",
    required={
        "country": "string",
        "year": "int",
        "indcode": "string",
        "value": "double",
    },
    renames={"country": "country_code"},
    entity="country",
    details=("indcode",),
    code="indcode",
    measure="value",
)

COVERAGE = FactSchema(
    name="coverage",
    required={
        "country": "string",
        "year": "int",
        "vaccinecode": "string",
        "coverage_category": "string",
        "percentage": "double",
        "targetnumber": "double",
    },
    optional={"district_id": "bigint", "updated_at": "timestamp"},
    renames={"country": "country_code"},
    entity="country",
    details=("vaccinecode", "coverage_category", "district_id"),
    code="vaccinecode",
    measure="percentage",
)

GNI_CURRENT = FactSchema(
    name="gni_current",
    required={"country_code": "string", "year": "int", "current_gni_usd": "double"},
    entity="country_code",
    measure="current_gni_usd",
)

GNI_CONSTANT = FactSchema(
    name="gni_constant",
    required={
        "country_code": "string",
        "year": "int",
        "constant_gni_2015_usd": "double",
    },
    entity="country_code",
    measure="constant_gni_2015_usd",
)

# Each edition of the economic export also has one string column per year: y2011, y2012, ...
MACRO_EXPORT = TableSchema(
    name="macro_export",
    required={
        "iso": "string",
        "subject_code": "string",
        "estimates_start_after": "string",
    },
)
MACRO_UPDATE = TableSchema(name="macro_update", required=MACRO_EXPORT.required)

MACRO_PANEL = TableSchema(
    name="macro_panel",
    required={
        "country_code": "string",
        "year": "int",
        **{subject.lower(): "double" for subject in FISCAL_SUBJECTS},
    },
)

INDICATOR_PANEL = TableSchema(
    name="indicator_panel",
    required={
        "country_code": "string",
        "year": "int",
        "lcu": "double",
        "usd": "double",
        "targetnumber": "double",
        "dtpcv1": "double",
        "zerodose": "double",
    },
)

API_PAGES = TableSchema(
    name="api_pages",
    required={
        "page_id": "bigint",
        "feed_id": "bigint",
        "run_no": "int",
        "source_table": "string",
        "year": "int",
        "skip_rows": "bigint",
        "top_rows": "int",
        "status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
)

SPENDING_REVISIONS = TableSchema(
    name="spending_revisions",
    required={
        "revision_id": "bigint",
        **SPENDING.required,
        "withdrawn": "boolean",
        "revised_at": "timestamp",
    },
    renames=SPENDING.renames,
)

LABEL_MAP = TableSchema(
    name="label_map", required={"raw_label": "string", "label": "string"}
)

# The five tables ingested from the paginated API.
LANDING_SCHEMAS = {
    schema.name: schema for schema in (SPENDING, POPULATIONS, BOP, FINANCE, COVERAGE)
}
