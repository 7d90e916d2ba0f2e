"""Reading source tables, checking their schemas, guarding output locations.

Source tables are addressed either as catalogue names or as files under a
base location.  Derived tables are written as versioned tables
(``shelfrank.sources.versioned``), never by deleting what is there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import SOURCE_TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table.  ``base`` is a folder of ``<name>.<fmt>`` files or, with
    ``fmt="table"``, a catalogue namespace.  A missing table is an error."""
    if fmt == "table":
        return spark.table(f"{base}.{name}")
    return spark.read.format(fmt).load(f"{base.rstrip('/')}/{name}.{fmt}")


class Warehouse:
    """The source tables of one location, read lazily and once per name."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, self.fmt)
        return self._cache[name]


def same_location(a: str, b: str) -> bool:
    """Locations compared trimmed and ignoring case, with trailing separators removed."""
    def norm(x: str) -> str:
        return x.strip().rstrip("/.").lower()
    return norm(a) == norm(b)


def check_output_location(source: str, output: str) -> None:
    """Refuse to write derived tables into the source location."""
    if same_location(source, output):
        raise ValueError(f"output location {output!r} is the source location; refusing to write there")


def table_row_counts(spark: SparkSession, base: str, names=SOURCE_TABLES, fmt: str = "parquet") -> DataFrame:
    """One row per table with its total row count; a missing table raises."""
    parts = [
        read_table(spark, base, n, fmt).agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


# Declared column types of the six source tables, as Spark simple type names.
DECLARED_SCHEMAS = {
    "dim_books": [
        ("book_id", "bigint"), ("title", "string"), ("author", "string"),
        ("category_name", "string"), ("seller_username", "string"), ("price", "double"),
        ("rating_avg", "double"), ("purchase_count", "int"),
    ],
    "dim_users": [
        ("user_id", "bigint"), ("username", "string"), ("full_name", "string"),
        ("email", "string"), ("role", "string"), ("is_active", "boolean"),
    ],
    "dim_date": [
        ("date", "date"), ("year", "int"), ("month", "int"), ("day", "int"),
        ("day_of_week", "string"), ("quarter", "int"), ("is_weekend", "boolean"),
    ],
    "fact_cart": [
        ("cart_id", "bigint"), ("buyer_id", "bigint"), ("book_id", "bigint"),
        ("quantity", "int"), ("added_at", "timestamp"),
    ],
    "fact_reviews": [
        ("book_id", "bigint"), ("score", "double"), ("total_reviews_at_snapshot", "int"),
        ("snapshot_date", "timestamp"),
    ],
    "fact_sales": [
        ("order_item_id", "bigint"), ("order_id", "bigint"), ("buyer_id", "bigint"),
        ("seller_id", "bigint"), ("book_id", "bigint"), ("order_date", "bigint"),
        ("quantity", "int"), ("unit_price", "double"), ("line_total", "double"),
        ("order_overall_status", "string"), ("item_status", "string"),
        ("payment_method", "string"), ("payment_status", "string"),
    ],
}

# Alternative types a declared column may also have.
ALTERNATIVE_TYPES = {("fact_sales", "order_date"): {"bigint", "timestamp"}}

# Columns the weight step reads; a wrong type here stops a refresh.
WEIGHT_STEP_COLUMNS = {
    "fact_cart": ("buyer_id", "book_id", "quantity", "added_at"),
    "fact_sales": ("buyer_id", "book_id", "order_date", "quantity", "payment_status"),
}


def source_schema_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Compare each source table's columns with the declared schema.

    Only schemas are inspected, so no data is read.  The result has one row
    per declared column (status ok, missing or type) and one per undeclared
    column (status extra).
    """
    rows = []
    for table, declared in DECLARED_SCHEMAS.items():
        found = {name.lower(): (name, dtype) for name, dtype in tables[table].dtypes}
        declared_names = set()
        for column, dtype in declared:
            declared_names.add(column.lower())
            hit = found.get(column.lower())
            if hit is None:
                rows.append((table, column, dtype, None, "missing"))
                continue
            allowed = ALTERNATIVE_TYPES.get((table, column), {dtype})
            rows.append((table, column, dtype, hit[1], "ok" if hit[1] in allowed else "type"))
        for lname, (name, dtype) in found.items():
            if lname not in declared_names:
                rows.append((table, name, None, dtype, "extra"))
    spark = next(iter(tables.values())).sparkSession
    schema = "table_name string, column_name string, declared_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


def require_weight_step_schema(tables: dict[str, DataFrame]) -> None:
    """Fail when a column the weight step reads is present with the wrong type."""
    bad = []
    for table, columns in WEIGHT_STEP_COLUMNS.items():
        found = {n.lower(): t for n, t in tables[table].dtypes}
        declared = dict(DECLARED_SCHEMAS[table])
        for c in columns:
            t = found.get(c)
            allowed = ALTERNATIVE_TYPES.get((table, c), {declared[c]})
            if t is not None and t not in allowed:
                bad.append(f"{table}.{c} is {t}, expected {'/'.join(sorted(allowed))}")
    if bad:
        raise TypeError("source schema check failed: " + "; ".join(bad))
