"""Declared shop schema and the data jobs that enforce it: validation, conforming and loading.

Spark's Parquet tables accept NOT NULL, keys and length limits without enforcing them, so
these rules run as aggregations over the data: key uniqueness is a per-key count, a
reference check is an anti-join against the parent's distinct keys, and NOT NULL and length
checks are row predicates counted in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    key: list[str]
    not_null: list[str] = field(default_factory=list)
    lengths: dict[str, int] = field(default_factory=dict)
    refs: dict[str, tuple[str, str]] = field(default_factory=dict)  # column -> (parent table, parent key)


# Declared keys, NOT NULL columns, text length limits and references of the shop schema.
SHOP_SCHEMA: dict[str, TableSpec] = {
    "shop_customers": TableSpec(["customer_id"], ["full_name", "registration_date"],
                                {"full_name": 255, "city": 120, "state": 2}),
    "products": TableSpec(["product_id"], ["product_name", "unit_price", "current_stock"],
                          {"product_name": 255, "category": 120}),
    "shop_orders": TableSpec(["order_id"], ["customer_id", "order_date", "status"], {"status": 30},
                             {"customer_id": ("shop_customers", "customer_id")}),
    "order_items": TableSpec(["order_id", "product_id"], ["quantity", "unit_price"], {},
                             {"order_id": ("shop_orders", "order_id"), "product_id": ("products", "product_id")}),
    "payments": TableSpec(["payment_id"], ["payment_method", "amount_paid", "payment_date"],
                          {"payment_method": 50}, {"order_id": ("shop_orders", "order_id")}),
}


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def key_is_null(spec: TableSpec) -> Column:
    return _any([F.col(k).isNull() for k in spec.key])


def null_violation(spec: TableSpec) -> Column:
    return _any([F.col(c).isNull() for c in spec.not_null])


def length_violation(limits: dict[str, int]) -> Column:
    return _any([F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)) for c, n in limits.items()])


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One-row count of rows whose key is NULL or shared with another row (repeats included)."""
    counts = df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(key_is_null(spec) | (F.col("_n") > 1), F.col("_n")).otherwise(0)
    return counts.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def orphans(df: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One-row count of rows whose non-NULL ``column`` is missing from the parent's keys.

    Rows are counted per key before the join, so a key that holds many rows is no hot spot.
    """
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(keys, column, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))


def validate(tables: dict[str, DataFrame], schema: dict[str, TableSpec] = SHOP_SCHEMA) -> DataFrame:
    """``table_name, rule, violations`` for every table and rule of ``schema``, zeros included."""
    parts = []
    for name, spec in schema.items():
        df = tables[name]
        parts.append(key_violations(df, spec).select(F.lit(name).alias("table_name"),
                                                     F.lit("primary_key").alias("rule"), "violations"))
        for col, (parent, pkey) in spec.refs.items():
            parts.append(orphans(df, col, tables[parent], pkey)
                         .select(F.lit(name).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"),
                                 "violations"))
        row = df.agg(F.count_if(null_violation(spec)).alias("not_null"),
                     F.count_if(length_violation(spec.lengths)).alias("length"))
        parts.append(row.selectExpr(f"'{name}' AS table_name",
                                    "stack(2, 'not_null', not_null, 'length', length) AS (rule, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("bigint"))


def _validate_sql() -> str:
    parts = []
    for name, spec in SHOP_SCHEMA.items():
        key = ", ".join(spec.key)
        null_key = " OR ".join(f"{k} IS NULL" for k in spec.key)
        parts.append(f"SELECT '{name}' AS table_name, 'primary_key' AS rule, "
                     f"CAST(COALESCE(SUM(CASE WHEN {null_key} OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations "
                     f"FROM (SELECT {key}, COUNT(*) AS n FROM {name} GROUP BY {key})")
        for col, (parent, pkey) in spec.refs.items():
            parts.append(f"SELECT '{name}', 'foreign_key:{col}', COUNT(*) FROM {name} t WHERE t.{col} IS NOT NULL "
                         f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = t.{col})")
        nulls = " OR ".join(f"{c} IS NULL" for c in spec.not_null) or "FALSE"
        lengths = " OR ".join(f"length({c}) > {n}" for c, n in spec.lengths.items()) or "FALSE"
        parts.append(f"SELECT '{name}', 'not_null', COUNT(*) FILTER (WHERE {nulls}) FROM {name}")
        parts.append(f"SELECT '{name}', 'length', COUNT(*) FILTER (WHERE COALESCE({lengths}, FALSE)) FROM {name}")
    return "\nUNION ALL ".join(parts)


VALIDATE_SQL = _validate_sql()


# --------------------------------------------------------------------------- conforming

CUSTOMER_COLUMNS = ["customer_id", "full_name", "registration_date", "city", "state"]


def customer_rules() -> list[tuple[str, Column]]:
    """Rules of the declared customer table, in the order they are checked."""
    return [
        ("customer_id_not_null", F.col("customer_id").isNull()),
        ("full_name_not_null", F.col("full_name").isNull()),
        ("full_name_length", F.char_length("full_name") > 255),
        ("registration_date_not_null", F.col("registration_date").isNull()),
        ("city_length", F.char_length("city") > 120),
        ("state_length", F.char_length("state") > 2),
    ]


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def conform(df: DataFrame, columns: list[str] = CUSTOMER_COLUMNS,
            rules: list[tuple[str, Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing rows in declared column order, failing rows with ``failed_rule``)."""
    rules = rules if rules is not None else customer_rules()
    tagged = df.select(*columns).withColumn("_rule", first_failed_rule(rules))
    good = tagged.filter(F.col("_rule").isNull()).select(*columns)
    bad = tagged.filter(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "failed_rule")
    return good, bad


CONFORM_SQL = """
SELECT customer_id, full_name, registration_date, city, state FROM shop_customers
WHERE customer_id IS NOT NULL AND full_name IS NOT NULL AND length(full_name) <= 255
  AND registration_date IS NOT NULL AND (city IS NULL OR length(city) <= 120)
  AND (state IS NULL OR length(state) <= 2)
"""


# --------------------------------------------------------------------------- extracts with differing columns

#: Columns of the product table that every extract must have, and the defaults of others.
PRODUCT_REQUIRED = ["product_id", "product_name", "unit_price"]
PRODUCT_DEFAULTS = {"current_stock": 0}


def declared_columns(extract: DataFrame, schema: StructType, required: list[str], defaults: dict[str, object]) -> DataFrame:
    """``extract`` with the columns and types of ``schema``, matched by name.

    Omitted columns take their default (NULL without one); values and NULLs of present columns stay.
    Undeclared columns are dropped. An extract without a required column is refused.
    """
    missing = [c for c in required if c not in extract.columns]
    if missing:
        raise ValueError(f"extract lacks the required columns {', '.join(missing)}")
    value = lambda name: F.col(name) if name in extract.columns else F.lit(defaults.get(name))
    return extract.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# --------------------------------------------------------------------------- loading

def load_split(df: DataFrame, spec: TableSpec, extra_rules: list[tuple[str, Column]] | None = None
               ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a raw table into (rows to write, rejected rows with ``reason``, one-row counts).

    Exact repeats are written once. A key that is NULL or shared by different rows rejects
    all rows holding it; so do NULLs in NOT NULL columns and the extra rules.
    """
    distinct = df.dropDuplicates()
    key_n = distinct.groupBy(*[F.col(k).alias(f"_k_{k}") for k in spec.key]).agg(
        F.count(F.lit(1)).alias("_key_rows"))
    j = distinct.join(key_n, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in spec.key], "left")
    j = j.select(*df.columns, "_key_rows")
    rules = [("null_key", key_is_null(spec)), ("duplicate_key", F.col("_key_rows") > 1),
             ("not_null", null_violation(spec))] + list(extra_rules or [])
    tagged = j.withColumn("reason", first_failed_rule(rules)).drop("_key_rows")
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad, df.agg(F.count(F.lit(1)).alias("rows_read"))


def load_extra_rules(table: str) -> list[tuple[str, Column]]:
    """Rules beyond keys and NOT NULL that reject a row at load time."""
    if table == "shop_customers":
        return [("state_length", F.coalesce(F.char_length("state") > 2, F.lit(False)))]
    return []
