"""Table specifications: schemas and the constraints that Parquet cannot enforce."""

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame

from tableshift.functions.times import Periods, require_disjoint


class SchemaMismatch(ValueError):
    """Raised when a table does not match its declared schema."""


class Default(Enum):
    """Column defaults that are resolved at run time."""

    RUN_TIME = "run time"


@dataclass(frozen=True)
class Field:
    """A column with a Spark DDL type. For a foreign key, ``parent`` is the referenced table."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = True
    unique: bool = False
    codes: tuple[str, ...] = ()
    default: Default | str | bool | None = None
    parent: str | None = None
    secret: bool = False


@dataclass(frozen=True)
class Partitioning:
    """Range partitioning of a table on a timestamp column."""

    column: str
    periods: Periods

    def __post_init__(self):
        require_disjoint(self.periods)

    @property
    def labels(self) -> list[str]:
        """The period labels in chronological order."""
        return [period.label for period in self.periods]


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered fields, primary key and most common lookup columns (``read_by``)."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    read_by: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    exported_as: str | None = None

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def export_name(self) -> str:
        """The table name used in exports and reports."""
        return self.exported_as or self.name

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def with_periods(self, periods: Periods) -> "TableSpec":
        """Return a copy of this spec with the given partition ranges."""
        return replace(
            self, partitioning=replace(self.partitioning, periods=tuple(periods))
        )

    def fields_except(self, *columns: str) -> tuple[Field, ...]:
        """Return the fields in order, excluding the given columns."""
        return tuple(field for field in self.fields if field.name not in columns)


def enforce_schema(df: DataFrame, spec: TableSpec, *, exact: bool = False) -> DataFrame:
    """Select the declared columns in order, raising if any is missing or has the wrong type.

    With ``exact``, undeclared columns also raise, since a rewrite would silently drop them.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.type}"
        for field in spec.fields
        if actual_types.get(field.name) != field.type
    ]
    if exact:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in spec.columns
        ]
    if errors:
        raise SchemaMismatch(f"{spec.name}: {'; '.join(errors)}")
    return df if df.columns == spec.columns else df.select(*spec.columns)
