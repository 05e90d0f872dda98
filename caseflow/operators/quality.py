"""Integrity rules of the case tables, run as data-quality jobs.

A relational database would enforce keys, required columns, lengths, UUID form and
references on every write. Parquet enforces none of them, so these jobs report the
violations instead. Each rule set is evaluated in one pass per table: every rule is a
``count_if`` inside one aggregate, and references are checked against keys reduced to
distinct values before the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.predicates import SYNC_LABELS, UUID_ANY_CASE, is_canonical_uuid

RULE_ORDER = ("required", "max_length", "uuid", "allowed")


@dataclass(frozen=True)
class ColumnRule:
    """One declared rule on one column."""

    table: str
    column: str
    rule: str            # required | max_length | uuid | allowed
    limit: int | None = None
    allowed: tuple[str, ...] = ()

    def fails(self) -> Column:
        """True for rows breaking the rule; never null."""
        value = F.col(self.column)
        if self.rule == "required":
            broken = value.isNull()
        elif self.rule == "max_length":
            broken = F.char_length(value) > self.limit
        elif self.rule == "uuid":
            broken = value.isNotNull() & ~value.rlike(UUID_ANY_CASE)
        elif self.rule == "allowed":
            broken = value.isNotNull() & ~value.isin(*self.allowed)
        else:
            raise ValueError(f"unknown rule {self.rule}")
        return F.coalesce(broken, F.lit(False))


def _rules(table: str, rule: str, columns: Sequence[str], **kw) -> list[ColumnRule]:
    return [ColumnRule(table, col, rule, **kw) for col in columns]


def _lengths(table: str, limits: dict[str, int]) -> list[ColumnRule]:
    return [ColumnRule(table, col, "max_length", limit=n) for col, n in limits.items()]


# The declared rules of the case tables: required columns, text lengths in characters,
# UUID-typed text columns, and the allowed sync status labels.
CASE_RULES: list[ColumnRule] = (
    _rules("cases", "required", ["id", "voc_no", "status", "created_at", "updated_at"])
    + _rules("case_details", "required",
             ["id", "voc_master_id", "contact_postal", "created_at", "updated_at"])
    + _rules("tracking_notes", "required",
             ["id", "voc_master_id", "status", "detail", "created_at", "updated_at",
              "created_by"])
    + _lengths("cases", {"voc_no": 15, "status": 50, "keycode": 6, "last_run_status": 20})
    + _lengths("case_details", {"first_name": 100, "last_name": 100, "citizen_id": 13,
                                "phone": 20, "email": 100, "contact_postal": 10,
                                "cc_code": 20})
    + _rules("cases", "uuid", ["id", "created_by", "updated_by", "main_voc_master_id",
                               "request_type", "topic", "issue", "sub_issue",
                               "import_batch_id"])
    + _rules("case_details", "uuid", ["id", "voc_master_id"])
    + _rules("tracking_notes", "uuid", ["id", "voc_master_id"])
    + [ColumnRule("cases", "last_run_status", "allowed", allowed=SYNC_LABELS)]
)


def column_rule_audit(tables: dict[str, DataFrame],
                      rules: Sequence[ColumnRule] = tuple(CASE_RULES)) -> DataFrame:
    """Rows failing each (table, column, rule), zero counts included.

    One aggregate per table computes all of its rules in a single scan; the per-table
    rows are then unpivoted into one row per rule.
    """
    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        table_rules = [r for r in rules if r.table == table]
        counts = tables[table].agg(*[F.count_if(r.fails()).alias(f"_r{i}")
                                     for i, r in enumerate(table_rules)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                     F.lit(r.rule).alias("rule"), F.col(f"_r{i}").alias("failures"))
            for i, r in enumerate(table_rules)]))
        parts.append(counts.select(stacked.alias("_s")).select("_s.*"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def row_rule_flags(cases: DataFrame, rules: Sequence[ColumnRule] | None = None) -> DataFrame:
    """Every case row with the names ('column:rule') of the rules it breaks.

    Names follow the table's column order, then the rule order required, max_length,
    uuid, allowed; a clean row gets an empty array.
    """
    rules = [r for r in (rules or CASE_RULES) if r.table == "cases"]
    position = {name: i for i, name in enumerate(cases.columns)}
    ordered = sorted(rules, key=lambda r: (position[r.column], RULE_ORDER.index(r.rule)))
    names = F.array(*[F.when(r.fails(), F.lit(f"{r.column}:{r.rule}")) for r in ordered])
    return cases.select("id", F.array_compact(names).alias("failed"))


def unique_key_audit(keys: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Key values stored in two or more rows, for each (table name, column, table).

    Nulls never collide; values compare exactly (case and blanks matter).
    """
    parts = []
    for table, column, df in keys:
        counts = (df.where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.count(F.lit(1)).alias("row_count"))
                  .where(F.col("row_count") >= 2))
        parts.append(counts.select(F.lit(table).alias("table_name"),
                                   F.lit(column).alias("column_name"),
                                   F.col(column).cast("string").alias("key_value"),
                                   "row_count"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


@dataclass(frozen=True)
class Link:
    """A reference from ``child.fk`` to ``parent.pk``."""

    child: str
    fk: str
    parent: str
    pk: str


def orphan_counts(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Orphan rows and distinct orphan keys of one link, as a one-row frame.

    The child is first reduced to (key, rows) so a hot key is one row before the
    anti-join against the distinct parent keys.
    """
    per_key = (child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_key"))
               .agg(F.count(F.lit(1)).alias("_rows")))
    parents = parent.select(F.col(pk).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    orphans = per_key.join(parents, on="_key", how="left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys"))


def orphan_audit(tables: dict[str, DataFrame], links: Sequence[Link]) -> DataFrame:
    parts = []
    for link in links:
        counts = orphan_counts(tables[link.child], link.fk, tables[link.parent], link.pk)
        parts.append(counts.select(F.lit(f"{link.child}.{link.fk}").alias("child"),
                                   F.lit(f"{link.parent}.{link.pk}").alias("parent"),
                                   "orphan_rows", "orphan_keys"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# The references between the case tables (none is enforced by the stored files).
CASE_LINKS = (
    Link("case_details", "voc_master_id", "cases", "id"),
    Link("tracking_notes", "voc_master_id", "cases", "id"),
    Link("cases", "main_voc_master_id", "cases", "id"),
    Link("send_results", "voc_master_id", "cases", "id"),
    Link("send_results", "msg_id", "work_items", "msg_id"),
)


def uuid_key_check(columns: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per text UUID key column: non-null values that are canonical, need case folding,
    or are malformed."""
    parts = []
    for table, column, df in columns:
        value = F.col(column)
        canonical = is_canonical_uuid(value)
        folded = ~canonical & value.rlike(UUID_ANY_CASE)
        counts = df.agg(F.count(value).alias("non_null"),
                        F.count_if(canonical).alias("canonical"),
                        F.count_if(folded).alias("folded"))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            "non_null", "canonical", "folded",
            (F.col("non_null") - F.col("canonical") - F.col("folded")).alias("malformed")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def deleted_parent_ids(cases: DataFrame) -> DataFrame:
    """Ids of soft-deleted cases (``is_deleted`` exactly true; null is not deleted)."""
    return cases.where(F.col("is_deleted") == F.lit(True)).select("id").distinct()


def cascade_delete(child: DataFrame, fk: str, deleted_ids: DataFrame) -> DataFrame:
    """Child rows that survive a cascading delete of ``deleted_ids`` (orphans kept)."""
    return child.join(deleted_ids.withColumnRenamed("id", fk), on=fk, how="left_anti")


def restrict_delete_blocked(parents: DataFrame, child: DataFrame, fk: str) -> DataFrame:
    """Parents whose delete a restrict rule blocks, with the number of referring rows."""
    refs = child.groupBy(F.col(fk).alias("id")).agg(F.count(F.lit(1)).alias("refs"))
    return parents.join(refs, on="id")


def set_null_on_delete(child: DataFrame, fk: str, deleted_ids: DataFrame) -> DataFrame:
    """Clear ``fk`` where it names a deleted parent; keep it otherwise (dangling kept)."""
    marks = deleted_ids.select(F.col("id").alias("_deleted_key"), F.lit(True).alias("_hit"))
    joined = child.join(marks, on=child[fk] == marks["_deleted_key"], how="left")
    cleared = F.when(F.col("_hit"), F.lit(None).cast("string")).otherwise(F.col(fk))
    return joined.withColumn(fk, cleared).drop("_deleted_key", "_hit")


def referential_delete(child: DataFrame, deleted_ids: DataFrame, fk: str,
                       on_delete: str) -> DataFrame:
    """Carry a bulk delete of parents (``deleted_ids`` with column ``id``) to a child table.

    ``cascade`` returns the surviving child rows, ``set_null`` the child rows with the
    key cleared where it named a deleted parent, and ``restrict`` the deleted parents
    that child rows still refer to (with the number of referring rows), i.e. the
    deletes the rule blocks.
    """
    if on_delete == "cascade":
        return cascade_delete(child, fk, deleted_ids)
    if on_delete == "set_null":
        return set_null_on_delete(child, fk, deleted_ids)
    if on_delete == "restrict":
        return restrict_delete_blocked(deleted_ids, child, fk)
    raise ValueError(f"unknown delete rule {on_delete!r}")


# DuckDB statements of the audits, used by the tests.
ORPHAN_AUDIT_SQL = """
SELECT 'case_details.voc_master_id' AS child, 'cases.id' AS parent,
       count(*) AS orphan_rows, count(DISTINCT voc_master_id) AS orphan_keys
FROM case_details WHERE voc_master_id IS NOT NULL AND voc_master_id NOT IN (SELECT id FROM cases)
UNION ALL
SELECT 'tracking_notes.voc_master_id', 'cases.id', count(*), count(DISTINCT voc_master_id)
FROM tracking_notes WHERE voc_master_id IS NOT NULL AND voc_master_id NOT IN (SELECT id FROM cases)
UNION ALL
SELECT 'cases.main_voc_master_id', 'cases.id', count(*), count(DISTINCT main_voc_master_id)
FROM cases WHERE main_voc_master_id IS NOT NULL AND main_voc_master_id NOT IN (SELECT id FROM cases)
UNION ALL
SELECT 'send_results.voc_master_id', 'cases.id', count(*), count(DISTINCT voc_master_id)
FROM send_results WHERE voc_master_id IS NOT NULL AND voc_master_id NOT IN (SELECT id FROM cases)
UNION ALL
SELECT 'send_results.msg_id', 'work_items.msg_id', count(*), count(DISTINCT msg_id)
FROM send_results WHERE msg_id IS NOT NULL AND msg_id NOT IN (SELECT msg_id FROM work_items)
"""

UNIQUE_KEY_AUDIT_SQL = """
SELECT 'cases' AS table_name, 'id' AS column_name, id AS key_value, count(*) AS row_count
FROM cases WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cases', 'voc_no', voc_no, count(*) FROM cases WHERE voc_no IS NOT NULL
  GROUP BY voc_no HAVING count(*) > 1
UNION ALL SELECT 'case_details', 'id', id, count(*) FROM case_details WHERE id IS NOT NULL
  GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'tracking_notes', 'id', id, count(*) FROM tracking_notes WHERE id IS NOT NULL
  GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'taxonomy_map', 'id', CAST(id AS VARCHAR), count(*) FROM taxonomy_map
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'status_map', 'id', CAST(id AS VARCHAR), count(*) FROM status_map
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'jobs', 'id', CAST(id AS VARCHAR), count(*) FROM jobs
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CASCADE_DELETE_DETAILS_SQL = """
SELECT id, voc_master_id, created_at FROM case_details
WHERE voc_master_id NOT IN (SELECT id FROM cases WHERE is_deleted) OR voc_master_id IS NULL
"""

RESTRICT_DELETE_REPORT_SQL = """
SELECT c.id, c.voc_no, count(*) AS notes
FROM cases c JOIN tracking_notes t ON t.voc_master_id = c.id
WHERE c.is_deleted GROUP BY c.id, c.voc_no
"""

SET_NULL_MAIN_CASE_SQL = """
SELECT id, CASE WHEN main_voc_master_id IN (SELECT id FROM cases WHERE is_deleted) THEN NULL
                ELSE main_voc_master_id END AS main_voc_master_id
FROM cases WHERE is_deleted IS NOT TRUE
"""

UUID_KEY_CHECK_SQL = """
WITH v AS (
  SELECT 'cases' AS t, 'id' AS c, id AS x FROM cases
  UNION ALL SELECT 'cases', 'main_voc_master_id', main_voc_master_id FROM cases
  UNION ALL SELECT 'case_details', 'voc_master_id', voc_master_id FROM case_details
  UNION ALL SELECT 'tracking_notes', 'voc_master_id', voc_master_id FROM tracking_notes
  UNION ALL SELECT 'send_results', 'voc_master_id', voc_master_id FROM send_results)
SELECT t AS table_name, c AS column_name, count(x) AS non_null,
  count(*) FILTER (WHERE regexp_full_match(x, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS canonical,
  count(*) FILTER (WHERE NOT regexp_full_match(x, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   AND regexp_full_match(lower(x), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS folded,
  count(*) FILTER (WHERE NOT regexp_full_match(lower(x), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
FROM v GROUP BY t, c
"""
