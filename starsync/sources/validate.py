"""Extract validation: exact copies, missing keys and conflicting keys.

A source extract is meant to hold one row per business key. Rows that are exact copies count
once. Rows with a null key, and all rows of a key that carries two different rows in one extract,
are set aside: no load may use them. What is left are the valid rows that every load reads.

Comparison is exact (case, blanks and Unicode form count; null equals null) unless the rule
carries a normaliser for text, as the case-insensitive customer load does.

``valid_rows`` needs a single shuffle on (extract_date, key): it keeps the smallest and largest
row of each key group (with map-side partial aggregation) and accepts the group when
both are equal. A hot key therefore never lands in one task unaggregated. The counting views
(report and quarantine) first reduce copies, then group by key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from starsync.functions.conform import fixed_string
from starsync.operators.keys import same_key
from starsync.session import materialize
from starsync.sources.extracts import SOURCE_SCHEMAS

# Business key columns of each source table.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("category_id",),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "order_details": ("order_id", "product_id"),
}

CUSTOMER_ID_WIDTH = 5
SHORT_DIGITS = 18  # decimals of so many digits fit 64 bits


@dataclass(frozen=True)
class TableRule:
    """How one source table is validated.

    ``conform`` maps key columns to the expression that rewrites them before rows are compared
    (the customer id is fixed at five characters). ``normalize``, when set, is applied to every text column for comparison only;
    the stored spelling of a group of equal rows is then the smallest by code point.
    """

    table: str
    keys: tuple[str, ...]
    conform: tuple[tuple[str, Callable[[Column], Column]], ...] = ()
    normalize: Callable[[Column], Column] | None = None

    @property
    def columns(self) -> list[str]:
        return SOURCE_SCHEMAS[self.table].fieldNames()

    @property
    def others(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys and c != "extract_date"]

    def conformed(self, df: DataFrame) -> DataFrame:
        if not self.conform:
            return df
        return df.withColumns({name: fn(F.col(name)) for name, fn in self.conform})

    def conformed_key(self, name: str) -> Column:
        """A key column as compared, computed from the raw column."""
        c = F.col(name)
        for n, fn in self.conform:
            if n == name:
                c = fn(c)
        if self.normalize is not None and name in self.text_columns():
            c = self.normalize(c)
        return c

    def text_columns(self) -> set[str]:
        return {f.name for f in SOURCE_SCHEMAS[self.table].fields if isinstance(f.dataType, StringType)}

    def compared(self, name: str) -> Column:
        """The value of a column as compared: normalised text, or the column itself."""
        c = F.col(name)
        if self.normalize is not None and name in self.text_columns():
            return self.normalize(c)
        return c


def conform_customer_id(c: Column) -> Column:
    """Customer ids are compared and stored at exactly five characters."""
    return fixed_string(c, CUSTOMER_ID_WIDTH)


def fold_case_and_trailing_blanks(c: Column) -> Column:
    """Text compared ignoring letter case and trailing blanks; leading blanks still count."""
    return F.lower(F.rtrim(c))


def rule_for(table: str, nocase: bool = False) -> TableRule:
    conform = (("customer_id", conform_customer_id),) if table == "customers" else ()
    normalize = fold_case_and_trailing_blanks if nocase else None
    return TableRule(table, TABLE_KEYS[table], conform, normalize)


def _key_names(rule: TableRule) -> list[str]:
    return [f"__k_{k}" for k in rule.keys]


def _key_cols(rule: TableRule) -> list[Column]:
    return [rule.compared(k).alias(n) for k, n in zip(rule.keys, _key_names(rule), strict=True)]


def _number_parts(rule: TableRule, name: str) -> dict[str, Column]:
    """The columns that hold a number while it is compared and kept: one, or two for decimals of many digits.

    Spark handles decimals of up to 18 digits as plain integers, which is much cheaper. Amounts that need
    more digits go to a second column, which is null for all others.
    """
    kind = SOURCE_SCHEMAS[rule.table][name].dataType
    if not isinstance(kind, DecimalType) or kind.precision <= SHORT_DIGITS:
        return {name: F.col(name)}
    short = F.col(name).try_cast(DecimalType(SHORT_DIGITS, kind.scale))
    return {name: short, f"__long_{name}": F.when(short.isNull(), F.col(name))}


def _whole_number(groups: DataFrame, rule: TableRule, name: str) -> Column:
    """A column of a source table from the parts that ``groups`` hold."""
    if f"__long_{name}" not in groups.columns:
        return F.col(name)
    return F.coalesce(F.col(name).cast(SOURCE_SCHEMAS[rule.table][name].dataType), F.col(f"__long_{name}")).alias(name)


def _key_groups(df: DataFrame, rule: TableRule, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per (extract_date, compared key): whether its rows are ``__same``, and the columns of one of them.

    These are plain columns, not structs: they are cheaper to keep, and to read where only some are needed.
    """
    df = rule.conformed(df)
    more = [F.max(c).alias(c) for c in carried]
    keys = _key_cols(rule)
    if rule.normalize is None and not rule.text_columns():
        # Numbers are compared column by column: Spark then aggregates in a hash table, without sorting.
        parts = {name: part for c in rule.others for name, part in _number_parts(rule, c).items()}
        sides = [F.min(part).alias(f"__min_{c}") for c, part in parts.items()] + [F.max(part).alias(f"__max_{c}") for c, part in parts.items()]
        known = [F.count(part).alias(f"__n_{c}") for c, part in parts.items()]
        groups = df.groupBy("extract_date", *keys).agg(F.count(F.lit(1)).alias("__n"), *sides, *known, *more)
        same = [F.col(f"__min_{c}").eqNullSafe(F.col(f"__max_{c}")) & F.col(f"__n_{c}").isin(0, F.col("__n")) for c in parts]
        row = [F.col(f"__min_{c}").alias(c) for c in parts]
        return groups.select("extract_date", *_key_names(rule), reduce(Column.__and__, same).alias("__same"), *row, *carried)
    compared = F.struct(*[rule.compared(c).alias(c) for c in rule.others])
    sides = [F.min(compared).alias("__lo"), F.max(compared).alias("__hi")]
    if rule.normalize is not None:
        spelling = F.struct(*[F.col(c) for c in rule.columns if c != "extract_date"])
        sides.append(F.min(spelling).alias("__row"))
    row = [F.col(f"__lo.{c}") for c in rule.others] if rule.normalize is None else [F.col("__row.*")]
    return df.groupBy("extract_date", *keys).agg(*sides, *more).select(
        "extract_date", *_key_names(rule), F.col("__lo").eqNullSafe(F.col("__hi")).alias("__same"), *row, *carried
    )


class Validation:
    """Valid rows and set-aside rows of one table, from a single aggregation by key.

    ``cache=True`` keeps the per-key aggregate so both views are computed from one shuffle. ``extended``
    holds the rows of ``df`` with more columns that follow from them, which valid rows then have too.
    Rows that it has dealt out by a key column are grouped where they are.
    """

    def __init__(self, df: DataFrame, rule: TableRule, cache: bool = False, extended: DataFrame | None = None):
        self.df = df
        self.rule = rule
        rows = df if extended is None else extended
        self.carried = tuple(c for c in rows.columns if c not in rule.columns)
        self.groups = _key_groups(rows, rule, self.carried)
        self._cached = cache
        if cache:
            self.groups = self.groups.persist()
        self._keys = _key_names(rule)

    def valid(self) -> DataFrame:
        rule = self.rule
        keys = [F.col(n).alias(k) for k, n in zip(rule.keys, self._keys, strict=True)] if rule.normalize is None else rule.keys
        ok = self.groups.filter(_all_not_null(self._keys) & F.col("__same"))
        others = [_whole_number(self.groups, rule, c) for c in rule.others]
        return ok.select(*keys, *others, "extract_date", *self.carried).select(*rule.columns, *self.carried)

    def quarantined(self) -> DataFrame:
        """The set-aside source rows, all source columns kept, with ``row_key`` and ``reason``.

        Null-key rows are a filter; conflicting rows a semi join against the conflicting keys. These
        are stored first: Spark then knows how few they are, and need not shuffle the whole source.
        """
        rule = self.rule
        raw = self.df.select("*", *[rule.conformed_key(k).alias(f"__k_{k}") for k in rule.keys])
        null_rows = raw.filter(~_all_not_null(self._keys)).withColumn("reason", F.lit("null_key"))
        conflicting = self.groups.filter(_all_not_null(self._keys) & ~F.col("__same")).select(
            F.col("extract_date").alias("__c_date"), *[F.col(k).alias(f"__c{k}") for k in self._keys]
        )
        conflicting = materialize(conflicting, "conflicting-keys")
        same = same_key([*_known_date("extract_date"), *self._keys], [*_known_date("__c_date"), *[f"__c{k}" for k in self._keys]])
        conf_rows = raw.join(conflicting, same, "left_semi").withColumn("reason", F.lit("conflicting_key"))
        return null_rows.unionByName(conf_rows).select(
            F.lit(rule.table).alias("table"), _row_key(rule).alias("row_key"), "reason", *rule.columns
        )

    def release(self) -> None:
        if self._cached:
            self.groups.unpersist()


def valid_rows(df: DataFrame, rule: TableRule) -> DataFrame:
    """The valid rows of any number of extracts, one per (extract_date, key), declared columns.

    One shuffle on the key with partial aggregation. Under a normaliser, the kept row is the
    smallest spelling among the rows that compare equal.
    """
    return Validation(df, rule).valid()


def set_aside_rows(validations: list[Validation]) -> DataFrame:
    """The set-aside rows of several tables as one, with the columns of all of them (null where a table lacks one)."""
    parts = [v.quarantined() for v in validations]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _known_date(name: str) -> list[Column]:
    """A date as two columns without nulls: rows without a date then meet each other in a join."""
    return [F.coalesce(name, F.lit(dt.date(1970, 1, 1))), F.isnull(name)]


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def key_groups(df: DataFrame, rule: TableRule) -> DataFrame:
    """Per (extract_date, key): distinct rows, raw rows and whether the key is null.

    Copies are reduced first (partial aggregation), then distinct rows are counted per key.
    """
    df = rule.conformed(df)
    distinct = df.groupBy(
        "extract_date",
        *_key_cols(rule),
        *[rule.compared(c).alias(c) for c in rule.others],
    ).agg(F.count(F.lit(1)).alias("__copies"))
    keys = [f"__k_{k}" for k in rule.keys]
    return distinct.groupBy("extract_date", *keys).agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.sum("__copies").alias("raw_rows")
    ).withColumn("null_key", ~_all_not_null(keys))


def validation_report(df: DataFrame, rule: TableRule) -> DataFrame:
    """Counts per extract: rows, duplicate_rows, null_key_rows, conflicting_key_rows, valid_rows."""
    g = key_groups(df, rule)
    return g.groupBy("extract_date").agg(
        F.sum("raw_rows").cast("bigint").alias("rows"),
        (F.sum("raw_rows") - F.sum("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.sum(F.when(F.col("null_key"), F.col("distinct_rows")).otherwise(0)).cast("bigint").alias("null_key_rows"),
        F.sum(
            F.when(~F.col("null_key") & (F.col("distinct_rows") > 1), F.col("distinct_rows")).otherwise(0)
        ).cast("bigint").alias("conflicting_key_rows"),
        F.sum(
            F.when(~F.col("null_key") & (F.col("distinct_rows") == 1), F.lit(1)).otherwise(0)
        ).cast("bigint").alias("valid_rows"),
    ).select(F.lit(rule.table).alias("table"), "*")


def _row_key(rule: TableRule) -> Column:
    parts = [F.col(f"__k_{k}").cast("string") for k in rule.keys]
    key = parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
    return F.when(_all_not_null([f"__k_{k}" for k in rule.keys]), key)


def quarantine_summary(df: DataFrame, rule: TableRule) -> DataFrame:
    """One row per extract, key and reason over the rows that are not valid."""
    g = key_groups(df, rule)
    bad = g.filter(F.col("null_key") | (F.col("distinct_rows") > 1))
    return bad.select(
        F.lit(rule.table).alias("table"),
        "extract_date",
        _row_key(rule).alias("row_key"),
        F.when(F.col("null_key"), "null_key").otherwise("conflicting_key").alias("reason"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
    )


def quarantine_rows(df: DataFrame, rule: TableRule) -> DataFrame:
    """The set-aside source rows themselves, every source column kept, with reason and row key."""
    return Validation(df, rule).quarantined()
