"""Data-quality checks.

A check yields rows of table_name, check_name, status, expected, actual, message and
severity.  Checks on one table are compiled into a single aggregation: each check
contributes the aggregate columns it needs, and its result row is an expression over
that one metrics row.  So a contract of ten checks scans its table once.  Checks that
only need the schema (required columns, types) scan nothing.  A check that cannot run
(for example, a missing table or column) becomes a FAIL row, never a job failure.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.functions.rounding import fixed_decimal_text, half_up_ratio
from formwatch.sources.schemas import CHECK_RESULT_COLUMNS, CHECK_RESULT_SCHEMA

log = logging.getLogger(__name__)

PASS, FAIL, WARNING = "PASS", "FAIL", "WARNING"
ERROR = "ERROR"

TRADES_TABLE = "silver_fact_insider_transactions"
HOLDINGS_TABLE = "silver_fact_institutional_holdings"


def _message(check: str, table: str, status: Column, actual: Column, expected: Column) -> Column:
    verb = F.when(status == PASS, F.lit("passed")).otherwise(F.lit("failed"))
    return F.concat(F.lit(f"Check '{check}' on {table} "), verb, F.lit(": actual "),
                    F.coalesce(actual, F.lit("NULL")), F.lit(", expected "), expected)


def _row(table: str, check: str, passed: Column, expected: str | Column, actual: Column) -> Column:
    status = F.when(passed, F.lit(PASS)).otherwise(F.lit(FAIL))
    expected = F.lit(expected) if isinstance(expected, str) else expected
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), status.alias("status"),
        expected.alias("expected"), actual.cast("string").alias("actual"),
        _message(check, table, status, actual.cast("string"), expected).alias("message"),
        F.lit(ERROR).alias("severity"),
    )


@dataclass
class Check:
    """A check: aggregate metrics it needs, and a result row over those metrics."""
    name: str

    def metrics(self, df: DataFrame) -> dict[str, Column]:
        return {}

    def result(self, df: DataFrame, table: str) -> Column:
        raise NotImplementedError


@dataclass
class TableExists(Check):
    name: str = "table_exists"

    def metrics(self, df):
        return {"__rows": F.count(F.lit(1))}

    def result(self, df, table):
        return _row(table, self.name, F.lit(True), "exists", F.col("__rows"))


@dataclass
class RequiredColumns(Check):
    columns: list[str] = field(default_factory=list)
    name: str = "required_columns"

    def result(self, df, table):
        missing = sorted(set(self.columns) - set(df.columns))
        return _row(table, self.name, F.lit(not missing), ", ".join(self.columns), F.lit(", ".join(missing)))


@dataclass
class NullRate(Check):
    column: str = ""
    max_pct: float = 5.0
    name: str = ""

    def __post_init__(self):
        self.name = self.name or f"null_rate_{self.column}"

    def metrics(self, df):
        if self.column not in df.columns:
            return {"__rows": F.count(F.lit(1))}
        return {"__rows": F.count(F.lit(1)), f"__null_{self.column}": F.count_if(F.col(self.column).isNull())}

    def result(self, df, table):
        expected = f"<= {self.max_pct}"
        if self.column not in df.columns:
            return _row(table, self.name, F.lit(False), expected, F.lit(None).cast("string"))
        nulls, rows = F.col(f"__null_{self.column}"), F.col("__rows")
        pct = F.coalesce(half_up_ratio(nulls * 100, rows), F.lit(0.0))
        passed = nulls * F.lit(100.0) <= F.lit(float(self.max_pct)) * rows
        return _row(table, self.name, passed, expected, fixed_decimal_text(pct, 2))


@dataclass
class RowCount(Check):
    min_rows: int = 0
    max_rows: int | None = None
    name: str = "row_count"

    def metrics(self, df):
        return {"__rows": F.count(F.lit(1))}

    def result(self, df, table):
        rows = F.col("__rows")
        passed = rows >= F.lit(self.min_rows)
        expected = f">= {self.min_rows}"
        if self.max_rows is not None:
            passed = passed & (rows <= F.lit(self.max_rows))
            expected += f" and <= {self.max_rows}"
        return _row(table, self.name, passed, expected, rows)


@dataclass
class NumericRange(Check):
    column: str = ""
    low: float = 0
    high: float = 100
    name: str = ""

    def __post_init__(self):
        self.name = self.name or f"range_{self.column}"

    def metrics(self, df):
        c = F.col(self.column)
        return {
            f"__viol_{self.column}": F.count_if(c.isNotNull() & ~c.between(self.low, self.high)),
            f"__min_{self.column}": F.min(c), f"__max_{self.column}": F.max(c),
        }

    def result(self, df, table):
        v = F.col(f"__viol_{self.column}")
        lo = F.coalesce(F.col(f"__min_{self.column}").cast("string"), F.lit("NULL"))
        hi = F.coalesce(F.col(f"__max_{self.column}").cast("string"), F.lit("NULL"))
        actual = F.concat(F.lit("violations="), v.cast("string"), F.lit(", min="), lo, F.lit(", max="), hi)
        return _row(table, self.name, v == 0, f"[{_num(self.low)}, {_num(self.high)}]", actual)


def _num(x) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


@dataclass
class UniqueKey(Check):
    keys: list[str] = field(default_factory=list)
    name: str = ""

    def __post_init__(self):
        self.name = self.name or "unique_" + "_".join(self.keys)

    def metrics(self, df):
        present = F.lit(True)
        for k in self.keys:
            present = present & F.col(k).isNotNull()
        return {"__keyed_rows": F.count_if(present), "__distinct_keys": F.count_distinct(*self.keys)}

    def result(self, df, table):
        dups = F.col("__keyed_rows") - F.col("__distinct_keys")
        return _row(table, self.name, dups == 0, "0", dups)


@dataclass
class SchemaMatch(Check):
    expected: T.StructType | None = None
    expected_label: str = ""
    name: str = "schema"

    def result(self, df, table):
        actual_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        missing = sorted(f.name for f in self.expected.fields if f.name not in actual_types)
        mismatched = sorted(f.name for f in self.expected.fields
                            if f.name in actual_types and actual_types[f.name] != f.dataType.simpleString())
        text = f"missing: {', '.join(missing)}; mismatched: {', '.join(mismatched)}"
        return _row(table, self.name, F.lit(not missing and not mismatched), self.expected_label, F.lit(text))


@dataclass
class NullKeys(Check):
    columns: list[str] = field(default_factory=list)
    how: str = "any"
    name: str = "null_keys"

    def metrics(self, df):
        preds = [F.col(c).isNull() for c in self.columns]
        combined = preds[0]
        for p in preds[1:]:
            combined = (combined | p) if self.how == "any" else (combined & p)
        return {f"__nullkeys_{self.name}": F.count_if(combined)}

    def result(self, df, table):
        n = F.col(f"__nullkeys_{self.name}")
        return _row(table, self.name, n == 0, "0", n)


def run_checks(df: DataFrame, table: str, checks: list[Check], verdict: str | None = None) -> DataFrame:
    """Run checks on one table in a single aggregation pass.

    With ``verdict``, a last row of that name passes only if every other row passed;
    its actual value is the number of failed checks."""
    metrics: dict[str, Column] = {}
    for check in checks:
        metrics.update(check.metrics(df))
    if metrics:
        one = df.agg(*[c.alias(n) for n, c in metrics.items()])
    else:
        one = df.sparkSession.range(1)  # schema-only checks: no scan of the table
    rows = F.array(*[check.result(df, table) for check in checks])
    if verdict is not None:
        failed = F.size(F.filter(rows, lambda r: r["status"] != PASS))
        rows = F.concat(rows, F.array(_row(table, verdict, failed == 0, "all pass", failed)))
    return one.select(F.inline(rows)).select(*CHECK_RESULT_COLUMNS)


def missing_table_rows(spark: SparkSession, table: str, checks: list[str], error: str) -> DataFrame:
    """FAIL rows for checks on a table that cannot be read."""
    log.warning("table %s cannot be read: %s", table, error)
    rows = []
    for name in checks:
        expected = "exists" if name == "table_exists" else ""
        rows.append((table, name, FAIL, expected, None,
                     f"Check '{name}' on {table} failed: actual NULL, expected {expected}", ERROR))
    return spark.createDataFrame(rows, CHECK_RESULT_SCHEMA)


def check_table_exists(spark: SparkSession, name: str, loader) -> DataFrame:
    """PASS with the row count if ``loader()`` returns a readable table, else FAIL."""
    try:
        # Counting the rows here finds unreadable files too; the result is a single row.
        found = run_checks(loader(), name, [TableExists()])
        return spark.createDataFrame(found.collect(), found.schema)
    except Exception as exc:  # a missing or unreadable table is a failed check
        return missing_table_rows(spark, name, ["table_exists"], type(exc).__name__)


def check_catalog_table_exists(spark: SparkSession, name: str, label: str | None = None) -> DataFrame:
    """table_exists for a table or view of the session catalog: PASS with its row count
    (an empty table passes), FAIL when the catalog has no such table.  The result calls it
    ``label`` if given."""
    if not spark.catalog.tableExists(name):
        return missing_table_rows(spark, label or name, ["table_exists"], "not in the catalog")
    return run_checks(spark.table(name), label or name, [TableExists()])


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Layer checks -----------------------------------------------------------------------------

def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    # Renamed after the grouping: so it equals other groupings by this column, and Spark does it once for all of them.
    return df.select(key).distinct().withColumnRenamed(key, "k")


def orphan_keys(source: DataFrame, derived: DataFrame, source_key: str, derived_key: str | None = None) -> DataFrame:
    """Distinct derived keys with no equal source key; NULL matches NULL (EXCEPT)."""
    derived_key = derived_key or source_key
    return (derived.select(F.col(derived_key).alias(derived_key))
            .subtract(source.select(F.col(source_key).alias(derived_key))))


def layer_consistency(source: DataFrame, derived: DataFrame, key: str, layer: str) -> DataFrame:
    """Distinct key counts on both sides (NULL counted as one key) and orphans: derived
    keys with no source key.  One NULL-safe full outer join of the distinct keys, then
    one aggregate."""
    src = _distinct_keys(source, key).withColumn("s", F.lit(1))
    der = _distinct_keys(derived, key).withColumnRenamed("k", "dk").withColumn("d", F.lit(1))
    both = src.join(der, src["k"].eqNullSafe(der["dk"]), "full_outer")
    one = both.agg(
        F.count_if(F.col("s").isNotNull()).alias("source_keys"),
        F.count_if(F.col("d").isNotNull()).alias("derived_keys"),
        F.count_if(F.col("d").isNotNull() & F.col("s").isNull()).alias("orphans"),
    )
    return one.select(
        F.lit(layer).alias("source_layer"), "source_keys", "derived_keys", "orphans",
        F.when((F.col("source_keys") == F.col("derived_keys")) & (F.col("orphans") == 0), F.lit(PASS))
        .otherwise(F.lit(FAIL)).alias("status"))


# Summaries ---------------------------------------------------------------------------------

def quality_summary(results: DataFrame) -> DataFrame:
    """Per run: total, passed, failed, success rate (1 place) and SUCCESS / PARTIAL."""
    g = results.groupBy("run_id").agg(
        F.max("execution_date").alias("execution_date"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
    )
    return g.select(
        "run_id", "execution_date", "total", "passed", "failed",
        half_up_ratio(F.col("passed") * 100, "total", 1).alias("success_rate"),
        F.when(F.col("passed") == F.col("total"), F.lit("SUCCESS")).otherwise(F.lit("PARTIAL"))
        .alias("overall_status"))


def business_rule_violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Rows violating each named rule, in one pass: rule_name, table_name, rows,
    violations, status.  A rule is a predicate that a valid row satisfies; a NULL
    result counts as a violation."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(~F.coalesce(rule, F.lit(False))).alias(f"v{i}") for i, rule in enumerate(rules.values())]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("rule_name"), F.col(f"v{i}").alias("violations"))
                     for i, name in enumerate(rules)])
    out = one.select("rows", F.inline(rows))
    return out.select("rule_name", F.lit(table).alias("table_name"), "rows", "violations",
                      F.when(F.col("violations") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"))


def side_is_a_or_d() -> Column:
    return F.col("acquired_disposed").isin("A", "D")


def score_in_range(col: str, low: int = 0, high: int = 100) -> Column:
    """Valid when NULL (no score) or within [low, high]."""
    return F.col(col).isNull() | F.col(col).between(low, high)


@dataclass(frozen=True)
class Contract:
    """A declared data contract: required columns, NULL limits (percent per column),
    inclusive row bounds (None means no bound), closed value ranges and a unique key."""
    required_columns: tuple[str, ...] = ()
    null_limits: dict = field(default_factory=dict)
    min_rows: int | None = None
    max_rows: int | None = None
    ranges: dict = field(default_factory=dict)
    unique_key: tuple[str, ...] = ()

    def checks(self) -> list[Check]:
        out: list[Check] = [TableExists(), RequiredColumns(columns=list(self.required_columns))]
        out += [NullRate(column=c, max_pct=p) for c, p in self.null_limits.items()]
        if self.min_rows is not None or self.max_rows is not None:
            out.append(RowCount(min_rows=self.min_rows or 0, max_rows=self.max_rows))
        out += [NumericRange(column=c, low=lo, high=hi) for c, (lo, hi) in self.ranges.items()]
        if self.unique_key:
            out.append(UniqueKey(keys=list(self.unique_key)))
        return out


def check_contract(df: DataFrame, table: str, contract: Contract) -> DataFrame:
    """Every check of the contract in one pass over the table, then a 'contract' row
    that passes only if all others pass (its actual value: the number that failed)."""
    return run_checks(df, table, contract.checks(), verdict="contract")


def check_contract_of(spark: SparkSession, loader, schema, table: str, contract: Contract) -> DataFrame:
    """``check_contract`` of a table that may be unreadable: then every check fails, with no actual value."""
    try:
        rows = loader()
        rows.limit(1).collect()  # opens a file: a table can be listed and still be unreadable
        return check_contract(rows, table, contract)
    except Exception as error:
        log.warning("table %s cannot be read: %s", table, error)
    names = check_contract(spark.createDataFrame([], schema), table, contract).collect()
    return spark.createDataFrame([
        r.asDict() | {"status": FAIL, "actual": str(len(names) - 1) if r["check_name"] == "contract" else None,
                      "message": f"Check '{r['check_name']}' on {table} failed: the table cannot be read"} for r in names], CHECK_RESULT_SCHEMA)


# The contract declared for trades, as declared: it names columns the table does not
# have (transaction_id, transaction_amount), so it fails on any silver trades table.
DECLARED_TRADES_CONTRACT = Contract(
    required_columns=("transaction_id", "company_name", "filing_date", "insider_name",
                      "transaction_amount", "shares"),
    null_limits={"transaction_id": 5.0, "company_name": 5.0, "filing_date": 5.0},
    min_rows=100,
)

# Contracts on the columns the silver tables really have.
TRADES_CONTRACT = Contract(
    required_columns=("cik", "company_name", "filing_date", "insider_name", "security_title",
                      "transaction_date", "shares", "price_per_share", "transaction_code",
                      "acquired_disposed", "shares_after_transaction", "confidence_score"),
    null_limits={"cik": 5.0, "company_name": 5.0, "filing_date": 5.0},
    min_rows=100,
    ranges={"confidence_score": (0, 100)},
)
HOLDINGS_CONTRACT = Contract(
    required_columns=("cik", "company_name", "filing_date", "issuer_name", "security_class", "cusip",
                      "market_value", "shares_amount", "shares_type", "conviction_score"),
    null_limits={"cik": 5.0, "company_name": 5.0, "filing_date": 5.0},
    min_rows=50,
    ranges={"conviction_score": (0, 100)},
    unique_key=("cik", "cusip", "filing_date"),
)
