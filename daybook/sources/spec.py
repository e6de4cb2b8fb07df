"""Table specs: the types, defaults, length limits and keys that Parquet does not store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A column spec. Lengths are in code points; fixed-width text is padded to ``max_length``."""

    name: str
    type: str
    required: bool = False
    default: object = None
    max_length: int | None = None
    fixed_width: bool = False

    def literal(self, value: object) -> Column:
        """Cast a constant or column to this field's type and alias it to the field's name."""
        return F.lit(value).cast(self.type).alias(self.name)


@dataclass(frozen=True)
class TableSpec:
    """A table spec: its name, ordered columns and key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        """All column names, in table order."""
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def derive(self, name: str, *extra_fields: Field, **overrides: object) -> TableSpec:
        """Return a renamed copy with ``extra_fields`` appended and ``overrides`` applied."""
        return replace(self, name=name, fields=self.fields + extra_fields, **overrides)

    def project(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, in table order, and cast them to their types.

        Columns missing from ``df`` are filled with their defaults. Raises ``ValueError`` if a
        missing column is required and has no default.
        """
        defaults = {}
        for field in self.fields:
            if field.name in df.columns:
                continue
            if field.required and field.default is None:
                raise ValueError(f"{self.name} requires the column {field.name}")
            defaults[field.name] = F.lit(field.default)
        casts = (
            f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
            for field in self.fields
        )
        return df.withColumns(defaults).selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        nulls = (
            f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in self.fields
        )
        return spark.range(0).selectExpr(*nulls).limit(0)

    def inline_rows(
        self, spark: SparkSession, rows: Sequence[Mapping[str, object]]
    ) -> DataFrame:
        """Build a small DataFrame from literal rows, filling omitted columns with defaults."""
        structs = [
            F.struct(
                *(
                    field.literal(row.get(field.name, field.default))
                    for field in self.fields
                )
            )
            for row in rows
        ]
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
