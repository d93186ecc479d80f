"""Table schemas stored as JSON field lists of `{"name", "type", "mode"}`."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from adweir.errors import ConfigError

SPARK_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "NUMERIC": DecimalType(38, 9),
    "TIMESTAMP": TimestampNTZType(),
}

# Maps each ad record field to its column name in typed tables (partner database, stored history).
COLUMN_OF_FIELD = {
    "SiteTag": "site_tag",
    "Type": "ad_type",
    "Products": "products",
    "LastUpdatedTime": "last_updated_time",
    "SourceSystem": "source_system",
    "Impressions": "impressions",
    "Revenue": "revenue",
    "Salesperson": "salesperson",
    "SalespersonId": "salesperson_id",
    "Clicks": "click_count",
    "Date": "report_date",
}


@dataclass(frozen=True)
class Field:
    """One column of a field list. `type` is a key of `SPARK_TYPES`."""

    name: str
    type: str
    required: bool = False


@dataclass(frozen=True)
class FieldList:
    """An ordered list of typed fields."""

    fields: tuple[Field, ...]

    @classmethod
    def load(cls, path: str | Traversable) -> FieldList:
        """Read a field list, failing fast if it is missing or uses an unknown type."""
        entries = read_json_config(path, "field list")
        if not isinstance(entries, list) or not entries:
            raise ConfigError(f"field list {path} must be a non-empty JSON array")
        fields = tuple(_parse_field(entry) for entry in entries)
        if len({field.name.lower() for field in fields}) < len(fields):
            raise ConfigError(f"field list {path} repeats a name")
        return cls(fields)

    @classmethod
    def bundled(cls, name: str) -> FieldList:
        """Read one of the field lists in `adweir/schemas`."""
        return cls.load(resources.files("adweir") / "schemas" / f"{name}.json")

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(f.name, SPARK_TYPES[f.type], not f.required) for f in self]
        )

    def without(self, *names: str) -> FieldList:
        return FieldList(tuple(field for field in self if field.name not in names))

    def require_unlike(self, columns: Iterable[str]) -> None:
        """Raise if a field name collides with `columns`. Spark ignores case in column names."""
        if collisions := {name.lower() for name in self.names} & {
            name.lower() for name in columns
        }:
            raise ConfigError(
                f"the field names {sorted(collisions)} are taken by the job's columns"
            )


def read_json_config(path: str | Traversable, description: str) -> object:
    """Read a JSON configuration file from the driver's local file system."""
    try:
        return json.loads(
            (Path(path) if isinstance(path, str) else path).read_text("utf-8")
        )
    except (OSError, ValueError) as error:
        raise ConfigError(f"cannot read {description} {path}: {error}") from error


def _parse_field(entry: object) -> Field:
    if not isinstance(entry, dict) or not entry.get("name"):
        raise ConfigError(f"a field needs a name: {entry!r}")
    name = entry["name"]
    type_name = str(entry.get("type")).upper()
    mode = str(entry.get("mode") or "NULLABLE").upper()
    if type_name not in SPARK_TYPES:
        raise ConfigError(f"field {name} has unknown type {entry.get('type')!r}")
    if mode not in ("NULLABLE", "REQUIRED"):
        raise ConfigError(f"field {name} has unknown mode {entry['mode']!r}")
    return Field(name, type_name, required=mode == "REQUIRED")
