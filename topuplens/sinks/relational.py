"""Write raw messages and their partition's offset to a SQL database in a single transaction.

Spark's JDBC writer can't write two tables in one transaction, so tasks use a DB-API connection.
The tables must already exist::

    CREATE TABLE landed_values (msg_value TEXT, n INT);
    CREATE TABLE stored_offsets (
        topic VARCHAR(249), partition_id BIGINT, next_offset BIGINT, group_id VARCHAR(249),
        PRIMARY KEY (group_id, topic, partition_id));
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import batched, groupby
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from topuplens.operators.notices import POSITION_COLUMNS
from topuplens.operators.offsets import PARTITION, POSITIONS_SCHEMA

_PARTITION_PREDICATE = "group_id = ? AND topic = ? AND partition_id = ?"


@dataclass(frozen=True)
class Database:
    """A SQL sink with a value table and an offset table.

    ``connect`` must open a connection with autocommit disabled, and is called on executors.
    ``placeholder`` is the DB-API driver's parameter marker.
    """

    connect: Callable[[], Any]
    value_table: str = "landed_values"
    offset_table: str = "stored_offsets"
    placeholder: str = "%s"
    rows_per_transaction: int = 10_000

    def positions(self, spark: SparkSession, group: str) -> DataFrame:
        """Return a consumer group's next offset for each partition it has read."""
        query = f"SELECT topic, partition_id, next_offset FROM {self.offset_table}"
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(self._sql(f"{query} WHERE group_id = ?"), (group,))
            return spark.createDataFrame(list(cursor.fetchall()), POSITIONS_SCHEMA)

    def land(self, records: DataFrame, group: str) -> None:
        """Insert ``(msg_value, 1)`` for each unconsumed record and advance the group's offsets.

        Offsets are only correct if each topic partition is written in order, so a single task
        streams its records. No source has a per-partition limit, so the caller must apply one.
        """

        def write_partition(rows: Iterator[Row]) -> None:
            with closing(self.connect()) as connection:
                for partition, sorted_rows in groupby(
                    rows, lambda row: (row.topic, row.partition_id)
                ):
                    for chunk in batched(sorted_rows, self.rows_per_transaction):
                        self._append(connection.cursor(), (group, *partition), chunk)
                        connection.commit()

        partitioned = records.select(*POSITION_COLUMNS, "msg_value").repartition(
            *PARTITION
        )
        partitioned.sortWithinPartitions(*POSITION_COLUMNS).foreachPartition(
            write_partition
        )

    def _append(self, cursor: Any, key: tuple, chunk: Sequence[Row]) -> None:
        table = self.offset_table
        cursor.execute(
            self._sql(f"SELECT next_offset FROM {table} WHERE {_PARTITION_PREDICATE}"),
            key,
        )
        offset_row = cursor.fetchone()
        values = [
            (row.msg_value,)
            for row in chunk
            if not offset_row or row.msg_offset >= offset_row[0]
        ]
        if not values:
            return
        # If two task attempts race, the second fails on the primary key or the offset check.
        if offset_row:
            offset_sql = f"UPDATE {table} SET next_offset = ? WHERE {_PARTITION_PREDICATE} AND next_offset = ?"
        else:
            columns = "next_offset, group_id, topic, partition_id"
            offset_sql = f"INSERT INTO {table} ({columns}) VALUES (?, ?, ?, ?)"
        cursor.execute(
            self._sql(offset_sql), (chunk[-1].msg_offset + 1, *key, *(offset_row or ()))
        )
        if cursor.rowcount != 1:
            raise RuntimeError(f"another writer moved the offset of {key}")
        insert_sql = f"INSERT INTO {self.value_table} (msg_value, n) VALUES (?, 1)"
        cursor.executemany(self._sql(insert_sql), values)

    def _sql(self, statement: str) -> str:
        return statement.replace("?", self.placeholder)
