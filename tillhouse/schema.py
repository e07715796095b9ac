"""Declarative table schemas that drive loads, merges and constraint checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Bounds:
    """An inclusive range of allowed values; ``high`` is None if there is no upper bound."""

    low: int
    high: int | None = None

    def condition(self, expr: str) -> str:
        """Return a SQL predicate that is true when ``expr`` is in range, and null when ``expr`` is null."""
        if self.high is None:
            return f"({expr} >= {self.low})"
        return f"({expr} BETWEEN {self.low} AND {self.high})"


@dataclass(frozen=True)
class Field:
    """A column definition: ``source`` is the raw column it is loaded from, ``parent`` the table it references."""

    name: str
    type: str = "string"
    required: bool = False
    bounds: Bounds | None = None
    source: str | None = None
    parent: Table | None = None


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table definition. The first field is the primary key; ``business_key`` identifies a row in the source."""

    name: str
    fields: tuple[Field, ...]
    business_key: tuple[str, ...]

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def sources(self) -> dict[str, str]:
        """A mapping from column name to source column, for the columns that have one."""
        return {field.name: field.source for field in self.fields if field.source}

    @property
    def source_key(self) -> tuple[str, ...]:
        """The source columns of the business key."""
        return tuple(self.sources[column] for column in self.business_key)

    @property
    def needed_sources(self) -> list[str]:
        """The source columns required to load the table, including those of its parents' business keys."""
        parent_key_sources = (
            source
            for foreign_key in self.links
            for source in foreign_key.parent.source_key
        )
        return list(dict.fromkeys((*self.sources.values(), *parent_key_sources)))

    @property
    def links(self) -> list[Link]:
        return [
            Link(self, field.name, field.parent)
            for field in self.fields
            if field.parent
        ]


class Link(NamedTuple):
    """A foreign key: ``column`` in ``child`` references the primary key of ``parent``."""

    child: Table
    column: str
    parent: Table


Tables = Mapping[Table, DataFrame]
