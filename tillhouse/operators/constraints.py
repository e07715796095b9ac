"""NOT NULL, CHECK, UNIQUE and FOREIGN KEY constraints as jobs, since Parquet enforces none of them.

Each function checks all the tables it is given in one query. Keys are counted before they are shuffled or
joined, so a key that fills a third of a table costs no more than any other.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.text import any_null
from tillhouse.operators.frames import build_aggregate_report, union_all
from tillhouse.schema import Link, Table, Tables
from tillhouse.session import run_concurrently


class ConstraintViolation(Exception):
    """Tables break their constraints. ``failures`` has one row for each broken rule."""

    def __init__(self, failures: list[Row]) -> None:
        super().__init__(
            "broken constraints: " + "; ".join(str(row.asDict()) for row in failures)
        )
        self.failures = failures


def get_row_rules(table: Table) -> Iterable[tuple[str, str, str]]:
    """The kind, the column and the SQL condition for a violation, of each rule on single rows."""
    for field in table.fields:
        if field.required:
            yield "not_null", field.name, f"{field.name} IS NULL"
        if field.bounds:
            yield "range", field.name, f"NOT {field.bounds.condition(field.name)}"


def count_row_violations(
    tables: Tables, kinds: Sequence[str] = ("not_null", "range")
) -> DataFrame:
    """Per required or bounded column, the number of rows that break the rule. A null is within any range."""
    reports = []
    for table in tables:
        lines = [
            {
                "table_name": f"'{table.name}'",
                "column_name": f"'{column}'",
                "rule": f"'{kind}'",
                "violations": f"count_if({broken})",
            }
            for kind, column, broken in get_row_rules(table)
            if kind in kinds
        ]
        if lines:
            reports.append(build_aggregate_report(tables[table], lines))
    return union_all(reports)


def _find_violating_rows(tables: Tables) -> DataFrame:
    """A row without columns for each row that breaks a rule of :func:`row_rules`.

    The conditions reach the Parquet reader, whose statistics clear a sound row group without reading its values.
    """
    broken = {
        table: " OR ".join(condition for _, _, condition in get_row_rules(table))
        for table in tables
    }
    return union_all(
        tables[table].filter(broken[table] or "false").select() for table in tables
    )


def _decode_rule_index(index: str, texts: Iterable[str], name: str) -> Column:
    """The text that a numbered rule stands for. Only the number travels through shuffles."""
    return F.expr(f"array({', '.join(map(repr, texts))})[{index}] AS {name}")


def _pad_missing_rules(findings: DataFrame, index: str, count: int) -> DataFrame:
    """Add a row of nulls for each numbered rule, so that rules without findings survive a grouping."""
    rules = findings.sparkSession.range(0, count, 1, 1).selectExpr(
        f"int(id) AS {index}"
    )
    return union_all([findings, rules], pad=True)


def _get_key_columns(table: Table, kind: str) -> list[str]:
    return [table.primary_key] if kind == "primary" else list(table.business_key)


def _find_duplicate_keys(
    tables: Tables, kinds: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """For each key value that several rows hold: their ``count``, and the ``rule``, numbered by table and kind."""

    def key_values(index: int, table: Table, kind: str) -> DataFrame:
        key = _get_key_columns(table, kind)
        rows = tables[table] if nulls_match else tables[table].filter(~any_null(*key))
        # Named by place and type, the key columns of different tables stack without casts.
        types = {
            field.name: field.dataType.typeName() for field in tables[table].schema
        }
        slots = (
            f"{column} AS {types[column]}_{place}" for place, column in enumerate(key)
        )
        return rows.selectExpr(f"{index} AS rule", *slots)

    keys = union_all(
        (key_values(index, *rule) for index, rule in enumerate(product(tables, kinds))),
        pad=True,
    )
    return (
        keys.groupBy(*keys.columns).count().filter("count > 1").select("rule", "count")
    )


def count_duplicate_keys(
    tables: Tables,
    kinds: Sequence[str] = ("primary", "business"),
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Per table and kind of key, the key values that several rows hold and the rows beyond one per value.

    As under a UNIQUE constraint, keys with a null in them are ignored, unless ``nulls_match``.
    """
    rules = list(product(tables, kinds))
    repeats = _find_duplicate_keys(tables, kinds, nulls_match)
    return (
        _pad_missing_rules(repeats, "rule", len(rules))
        .groupBy("rule")
        .agg(
            F.expr("count(count) AS duplicate_keys"),
            F.expr("coalesce(sum(count - 1), 0) AS surplus_rows"),
        )
        .select(
            _decode_rule_index(
                "rule", (table.name for table, _ in rules), "table_name"
            ),
            _decode_rule_index("rule", (kind for _, kind in rules), "key_kind"),
            "duplicate_keys",
            "surplus_rows",
        )
    )


class ForeignKeys:
    """Several foreign keys, examined together. In its frames ``link`` is a position in ``links``.

    The rows that are pointed at are those of ``parents``, if that is given.
    """

    def __init__(
        self, tables: Tables, links: Sequence[Link], parents: Tables | None = None
    ) -> None:
        self._tables = tables
        self._parents = parents or tables
        self._links = links

    def usage(self) -> DataFrame:
        """``link``, ``key_value`` and the ``count`` of child rows that hold that value, null included."""
        values = self._values(
            (self._tables[link.child], link.column) for link in self._links
        )
        return values.groupBy("link", "key_value").count()

    def members(self) -> DataFrame:
        """``link`` and ``key_value`` for every row of each parent table."""
        return self._values(
            (self._parents[link.parent], link.parent.primary_key)
            for link in self._links
        )

    def unmatched(self) -> DataFrame:
        """The rows of :meth:`usage` whose value is null or absent from the parent."""
        return self.usage().join(self.members(), ["link", "key_value"], "anti")

    def unused(self) -> DataFrame:
        """``table_name`` and ``member_key`` of each parent row that no child row points at."""
        unused = self.members().join(self.usage(), ["link", "key_value"], "anti")
        parents = _decode_rule_index(
            "link", (link.parent.name for link in self._links), "table_name"
        )
        return unused.select(parents, F.col("key_value").alias("member_key"))

    def violations(self) -> DataFrame:
        """Per link: rows with an absent value, the distinct absent values, and rows with a null."""
        return (
            _pad_missing_rules(self.unmatched(), "link", len(self._links))
            .groupBy("link")
            .agg(
                F.expr(
                    "coalesce(sum(count) FILTER (WHERE key_value IS NOT NULL), 0) AS violations"
                ),
                F.expr("count(key_value) AS missing_keys"),
                F.expr(
                    "coalesce(sum(count) FILTER (WHERE key_value IS NULL), 0) AS null_rows"
                ),
            )
            .select(
                _decode_rule_index(
                    "link", (link.child.name for link in self._links), "table_name"
                ),
                self.column_name(),
                "violations",
                "missing_keys",
                "null_rows",
            )
        )

    def column_name(self) -> Column:
        """The name of the child's column, for the ``link`` of a row."""
        return _decode_rule_index(
            "link", (link.column for link in self._links), "column_name"
        )

    @staticmethod
    def _values(columns: Iterable[tuple[DataFrame, str]]) -> DataFrame:
        return union_all(
            rows.selectExpr(f"{index} AS link", f"bigint({column}) AS key_value")
            for index, (rows, column) in enumerate(columns)
        )


def enforce(
    tables: Tables,
    within: Tables | None = None,
    keys: Sequence[str] = ("primary", "business"),
) -> None:
    """Raise :class:`ConstraintViolation` unless the tables, which must include all parents, meet every rule.

    With ``within``, the tables are just the rows being written, and ``within`` is the whole of which they will be
    part, parents included. Its other rows are then not judged; they only count for uniqueness and references.
    ``keys`` are the kinds of key that must be unique. Offences are only counted, and sorted by rule if there are any.
    """

    def row_failures() -> list[Row]:
        return (
            count_row_violations(tables).filter("violations > 0").collect()
            if _find_violating_rows(tables).count()
            else []
        )

    def key_failures(rows: Tables, kinds: Sequence[str]) -> list[Row]:
        return (
            count_duplicate_keys(rows, kinds).filter("duplicate_keys > 0").collect()
            if _find_duplicate_keys(rows, kinds).count()
            else []
        )

    def key_failures_within(kind: str) -> list[Row]:
        columns = {table: _get_key_columns(table, kind) for table in tables}
        sharing = {
            table: within[table].join(tables[table].select(*key), key, "semi")
            for table, key in columns.items()
        }
        return key_failures(sharing, [kind])

    def link_failures(links: ForeignKeys) -> list[Row]:
        return (
            links.violations().filter("violations > 0").collect()
            if links.unmatched().dropna().count()
            else []
        )

    checks = (
        [partial(key_failures_within, kind) for kind in keys]
        if within
        else [partial(key_failures, tables, keys)]
    )
    if links := [link for table in tables for link in table.links]:
        checks.append(partial(link_failures, ForeignKeys(tables, links, within)))
    found = run_concurrently(
        next(iter(tables.values())).sparkSession, row_failures, *checks
    )
    if broken := [row for rows in found for row in rows]:
        raise ConstraintViolation(broken)
