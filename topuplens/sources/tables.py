"""The platform's input tables and their declared schemas.

Each table is stored in the data directory as ``NAME.parquet``, either a file or a folder of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topuplens.workspace import Location

# Process a file backlog in batches of about four full input splits per core.
BATCH_BYTES_PER_CORE = 512 * 1024**2


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or the files that arrive in a folder, in batches of bounded size."""
    # By default Spark skips files that are a week older than the newest one it has read.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    if Location(spark, path).is_file():
        # The streaming file source only accepts a single file as a glob pattern.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_files(spark, self.path(data_dir), self.schema)


_NOTICE_FIELDS = (
    "request_id string, province_code string, bussiness_rst string, chargefee string, "
    "receive_notify_time string, payer string, logged_at timestamp"
)

TOPIC_LOG = InputTable(
    "topic_log",
    "topic string, partition_id bigint, msg_offset bigint, broker_time timestamp, "
    "msg_key string, msg_value string",
)
RECHARGE_NOTICES = InputTable("recharge_notices", _NOTICE_FIELDS)
RECENT_NOTICES = InputTable("recent_notices", _NOTICE_FIELDS)
PAYMENT_NOTICES = InputTable("payment_notices", _NOTICE_FIELDS)
PROVINCES = InputTable("provinces", "province_code string, province_name string")
STORED_OFFSETS = InputTable(
    "stored_offsets",
    "topic string, partition_id bigint, next_offset bigint, group_id string",
)
OFFSET_HASHES = InputTable(
    "offset_hashes", "hash_key string, field_name string, field_value string"
)
BATCH_RANGES = InputTable(
    "batch_ranges",
    "group_id string, topic string, partition_id bigint, from_offset bigint, "
    "until_offset bigint, batch_time timestamp",
)
COUNTER_STORE = InputTable(
    "counter_store", "store_key string, field_name string, field_value string"
)
LANDED_VALUES = InputTable("landed_values", "msg_value string, n int")

ALL_TABLES = (
    TOPIC_LOG,
    RECHARGE_NOTICES,
    RECENT_NOTICES,
    PAYMENT_NOTICES,
    PROVINCES,
    STORED_OFFSETS,
    OFFSET_HASHES,
    BATCH_RANGES,
    COUNTER_STORE,
    LANDED_VALUES,
)
