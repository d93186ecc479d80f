"""De-identification templates: rules for whole columns, and detectors for free text.

Templates are JSON files found by name. They refer to keys by name too, so they hold no secret.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.functions import crypto
from adweir.functions.detectors import BUILT_IN_DETECTORS, Detector
from adweir.schema import read_json_config

# Any transformation that replaces sensitive values while preserving the rows and columns.
Deidentifier = Callable[[DataFrame], DataFrame]
Rule = Callable[[Column], Column]


@dataclass(frozen=True)
class InspectionTemplate:
    """Detectors applied in order, each to the redacted output of the previous one."""

    detectors: tuple[Detector, ...]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> InspectionTemplate:
        """Read `{"detectors": [...]}`: built-in names, or objects with `name` and `pattern`."""
        entries = _read_template(name, folder).get("detectors")
        if not entries:
            raise ConfigError(f"inspection template {name} lists no detectors")
        return cls(tuple(_build_detector(entry) for entry in entries))

    def redact(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace every finding in `columns` with its detector's name in square brackets."""
        for detector in self.detectors:
            rows = rows.withColumns(
                {name: detector.redact(F.col(name)) for name in columns}
            )
        return rows

    def count_findings(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace `column` with `detector` and `findings`, one row per matching detector."""
        detectors_by_col = {
            f"_findings_{index}": detector
            for index, detector in enumerate(self.detectors)
        }
        text = F.col(column)
        for count_col, detector in detectors_by_col.items():
            rows = rows.withColumns(
                {count_col: detector.count(text), column: detector.redact(text)}
            )
        finding_structs = [
            F.struct(
                F.lit(detector.name).alias("detector"),
                F.col(count_col).alias("findings"),
            )
            for count_col, detector in detectors_by_col.items()
        ]
        findings_df = rows.select("*", F.inline(F.array(*finding_structs))).drop(
            column, *detectors_by_col
        )
        return findings_df.filter(F.col("findings") > 0)


@dataclass(frozen=True)
class Template:
    """A `Deidentifier` that applies one rule to each listed column."""

    name: str
    rules: Mapping[str, Rule] = field(repr=False)
    inspections: Mapping[str, InspectionTemplate] = field(default_factory=dict)

    @classmethod
    def load(
        cls, name: str, keys: Mapping[str, str], folder: str | None = None
    ) -> Template:
        """Read `{"columns": {column: rule}}` from `folder`, or from the bundled templates.

        A rule is `{"rule": "token" | "encrypt", "key": key name}`, `{"rule": "mask"}`,
        `{"rule": "replace", "with": text}` or `{"rule": "inspect", "template": name}`.
        """
        columns = _read_template(name, folder).get("columns")
        if not columns:
            raise ConfigError(f"template {name} lists no columns")
        rules, inspections = {}, {}
        for column, spec in columns.items():
            if spec.get("rule") == "inspect":
                inspections[column] = InspectionTemplate.load(
                    spec.get("template"), folder
                )
            else:
                rules[column] = _build_rule(spec, keys)
        return cls(name, rules, inspections)

    def inspecting(
        self, columns: Sequence[str], inspection: InspectionTemplate
    ) -> Template:
        """Return a copy that applies `inspection` to any of `columns` without an existing rule."""
        default_inspections = dict.fromkeys(
            (name for name in columns if name not in self.rules), inspection
        )
        return replace(self, inspections=default_inspections | dict(self.inspections))

    def __call__(self, rows: DataFrame) -> DataFrame:
        dtypes = dict(rows.dtypes)
        invalid_columns = [
            name
            for name in (*self.rules, *self.inspections)
            if dtypes.get(name) != "string"
        ]
        if invalid_columns:
            raise ConfigError(
                f"template {self.name} names unknown or non-text columns {invalid_columns}"
            )
        rows = rows.withColumns(
            {name: rule(F.col(name)) for name, rule in self.rules.items()}
        )
        for name, inspection in self.inspections.items():
            rows = inspection.redact(rows, [name])
        return rows


def tokenize_clear_values(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Tokenize plaintext values, skipping existing tokens so the operation is idempotent."""

    def tokenize_if_needed(text: Column) -> Column:
        return F.when(crypto.is_token(text), text).otherwise(crypto.token(text, key))

    return rows.withColumns({name: tokenize_if_needed(F.col(name)) for name in columns})


def reencrypt(
    rows: DataFrame, columns: Sequence[str], old_key: str, new_key: str
) -> DataFrame:
    """Re-encrypt columns with a new key. The plaintext exists only inside the expression."""
    if old_key == new_key:
        raise ConfigError("the new key must differ from the old one")
    return rows.withColumns(
        {
            name: crypto.encrypt(crypto.decrypt(F.col(name), old_key), new_key)
            for name in columns
        }
    )


def _read_template(name: str, folder: str | None) -> dict:
    template_dir = Path(folder) if folder else resources.files("adweir") / "templates"
    template = read_json_config(template_dir / f"{name}.json", "template")
    if not isinstance(template, dict):
        raise ConfigError(f"template {name} must be a JSON object")
    return template


def _build_rule(spec: Mapping[str, str], keys: Mapping[str, str]) -> Rule:
    rule_type = spec.get("rule")
    if rule_type in ("token", "encrypt"):
        if not keys.get(spec.get("key")):
            raise ConfigError(f"no key named {spec.get('key')!r} was given")
        return partial(
            crypto.token if rule_type == "token" else crypto.encrypt,
            key=keys[spec["key"]],
        )
    if rule_type == "mask":
        return crypto.mask
    if rule_type == "replace":
        return lambda text: crypto.preserve_blank(
            text, F.lit(spec.get("with", "[REDACTED]"))
        )
    raise ConfigError(f"unknown rule {rule_type!r}")


def _build_detector(entry: str | Mapping) -> Detector:
    if isinstance(entry, str) and entry in BUILT_IN_DETECTORS:
        return BUILT_IN_DETECTORS[entry]
    if isinstance(entry, Mapping) and entry.get("name") and entry.get("pattern"):
        return Detector(entry["name"], entry["pattern"], bool(entry.get("luhn")))
    raise ConfigError(f"unknown detector {entry!r}")
