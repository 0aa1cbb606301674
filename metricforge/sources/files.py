"""Raw Parquet inputs: one file per table, read with their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEC2 = T.DecimalType(18, 2)
DEC4 = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared column types of every raw table. Reads cast to these so that a file written with a
# narrower type (int keys, timestamps with a zone) still yields the same columns downstream.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _schema(
        ("customer_id", T.LongType()), ("full_name", T.StringType()),
        ("registration_date", T.DateType()), ("city", T.StringType()), ("state", T.StringType())),
    "products": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()), ("category", T.StringType()),
        ("unit_price", DEC2), ("current_stock", DEC2)),
    "shop_orders": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", TS),
        ("status", T.StringType())),
    "order_items": _schema(
        ("order_id", T.LongType()), ("product_id", T.LongType()), ("quantity", DEC2),
        ("unit_price", DEC2)),
    "payments": _schema(
        ("payment_id", T.LongType()), ("order_id", T.LongType()), ("payment_method", T.StringType()),
        ("amount_paid", DEC2), ("payment_date", TS)),
    "stores": _schema(
        ("store_id", T.StringType()), ("store_name", T.StringType()), ("channel", T.StringType()),
        ("region", T.StringType())),
    "product_feed": _schema(
        ("product_id", T.StringType()), ("product_name", T.StringType()), ("category", T.StringType()),
        ("brand", T.StringType()), ("standard_cost", DEC4), ("list_price", DEC4),
        ("extracted_at", TS)),
    "customer_feed": _schema(
        ("customer_id", T.StringType()), ("customer_name", T.StringType()),
        ("segment", T.StringType()), ("region", T.StringType()), ("extracted_at", TS)),
    "receipt_lines": _schema(
        ("line_id", T.LongType()), ("order_ref", T.StringType()), ("sale_ts", TS),
        ("ingested_at", TS), ("store_id", T.StringType()), ("product_id", T.StringType()),
        ("customer_id", T.StringType()), ("quantity", DEC2), ("discount_rate", T.DecimalType(4, 2))),
    "employees": _schema(
        ("employee_id", T.LongType()), ("full_name", T.StringType()), ("department", T.StringType()),
        ("salary", DEC2), ("hire_date", T.DateType()), ("termination_date", T.StringType())),
    "attendance": _schema(
        ("employee_id", T.LongType()), ("work_date", T.DateType()), ("hours_worked", T.DoubleType()),
        ("hours_absent", T.DoubleType()), ("absence_reason", T.StringType())),
    "trainings": _schema(
        ("training_id", T.LongType()), ("employee_id", T.LongType()), ("course_code", T.StringType()),
        ("completed_on", T.DateType()), ("hours", T.DoubleType())),
}


# Columns that an input file may lack; they are read as NULL.
OPTIONAL_COLUMNS = {"employees": {"termination_date"}}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table and conform it to its declared column types.

    Only declared columns are kept, in declared order; the casts are no-ops when the file
    already has the declared types, so Parquet filter pushdown and column pruning still apply.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    cols = []
    for field in schema.fields:
        if field.name not in df.columns and field.name in OPTIONAL_COLUMNS.get(name, ()):
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = df[field.name]
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, for any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def files_state(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A digest of the names, sizes and times of the files of some raw tables."""
    found = []
    for name in names:
        path, files = hadoop_path(spark, table_path(data_dir, name))
        folder = files.getFileStatus(path).isDirectory()
        statuses = files.listStatus(path) if folder else [files.getFileStatus(path)]
        found += sorted(f"{name}/{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in statuses)
    return hashlib.sha256("\n".join(found).encode()).hexdigest()


class Tables:
    """Lazy accessor for the raw tables of one data folder: ``Tables(spark, d).shop_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of table ``name`` at ``path`` (a file or a landing folder) as a stream.

    New files are picked up in arrival order; ``max_files_per_trigger`` bounds how many files
    one micro-batch takes, which keeps batches small when a backlog has built up. A file
    source watches folders, so a single table file is read as its folder filtered to that
    file's name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm_path, fs = hadoop_path(spark, path)
    if fs.isFile(jvm_path):
        reader = reader.option("pathGlobFilter", jvm_path.getName())
        path = jvm_path.getParent().toString()
    return reader.parquet(path)
