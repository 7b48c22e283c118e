"""Reading the raw tables and writing warehouse tables.

The raw inputs are the six tables the loading jobs receive: transactions,
fraud_labels, label_updates, cards, users and mcc_codes. They are read as
Parquet (or CSV, for text deliveries); every read names only the folder it is
given, so the same code serves a laptop folder and an object-store prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = ("transactions", "fraud_labels", "label_updates", "cards", "users", "mcc_codes")

# The five tables the refresh job copies into the warehouse.
REFRESH_TABLES = ("transactions", "cards", "users", "mcc_codes", "fraud_labels")

TRANSACTION_COLUMNS = (
    "id",
    "date",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "errors",
)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("amount", T.StringType()),
        T.StructField("use_chip", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("mcc", T.LongType()),
        T.StructField("errors", T.StringType()),
    ]
)

FRAUD_LABELS_SCHEMA = T.StructType(
    [T.StructField("transaction_id", T.LongType()), T.StructField("is_fraud", T.StringType())]
)

LABEL_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)


_CARDS = """id bigint, client_id bigint, card_brand string, card_type string, card_number string, expires string,
has_chip string, num_cards_issued bigint, credit_limit string, acct_open_date string, year_pin_last_changed bigint,
card_on_dark_web string"""
_USERS = """id bigint, current_age bigint, retirement_age bigint, birth_year bigint, birth_month bigint, gender string,
address string, latitude double, longitude double, per_capita_income string, yearly_income string, total_debt string,
credit_score bigint, num_credit_cards bigint"""

# Column types of the raw tables, for deliveries in CSV.
RAW_SCHEMAS: dict[str, T.StructType | str] = {
    "transactions": TRANSACTIONS_SCHEMA,
    "fraud_labels": FRAUD_LABELS_SCHEMA,
    "cards": _CARDS,
    "users": _USERS,
    "mcc_codes": "mcc_code bigint, description string",
}


# Stands for an empty field while a CSV row is parsed; no delivery holds this character.
NO_FIELD = "\u0000"


def table_path(root: str, name: str) -> str:
    """Location of a Parquet table under a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


# Up to microseconds, which Spark's own default would cut to milliseconds.
CSV_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


CSV_FILE_ROWS = 500_000


def read_csv(
    spark: SparkSession, uri: str, schema: T.StructType | str | None = None, infer_schema: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read a CSV delivery with one header line.

    An empty field is null, an empty text in quotes stays an empty text; white
    space, commas, doubled quotes and line breaks in quoted fields survive. A row with too many or
    too few fields fails the load, and with a schema a value that does not fit
    does too. With ``infer_schema`` Spark samples the file to pick column types (an
    extra pass; money such as ``$14.57`` and flags such as ``Yes`` still come
    out as text). Otherwise every column is read as text, intact for the
    cleaning jobs.

    A record may span lines, so each file is read by one task: deliver large
    tables as a folder of files. A quote that is never closed takes in the rest
    of its file. Without ``multi_line`` files are split, and a
    line break in a field fails the load.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", multi_line).option("mode", "FAILFAST")
    reader = reader.option("nullValue", NO_FIELD).option("emptyValue", "").option("lineSep", "\n").option("timestampNTZFormat", CSV_TIME)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(uri)


def write_csv(df: DataFrame, uri: str) -> None:
    """Write a CSV delivery that ``read_csv`` reads back unchanged.

    One task reads a file whole, so files are compressed and hold at most ``CSV_FILE_ROWS`` rows."""
    writer = df.write.option("maxRecordsPerFile", CSV_FILE_ROWS).option("compression", "gzip")
    writer = writer.option("header", "true").option("escape", '"').option("lineSep", "\n").option("timestampNTZFormat", CSV_TIME)
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(uri)


def is_folder(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists and is a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system layer so
    object stores and HDFS work alike."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return bool(path.getFileSystem(conf).exists(path))
