"""Skew-tolerant semi and anti joins between a log and a set of keys.

A key set known to be small is broadcast, so the log is filtered without a shuffle. Otherwise both sides
are shuffled. Hot keys are then salted in the log and replicated to every salt bucket in the key set, which
balances the work with or without adaptive query execution (AQE).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.operators.relational import with_columns, project
from duesight.operators.sequences import find_hot_keys

# Sampling fraction for hot key detection. Missing a hot key affects performance, not correctness.
HOT_KEY_SAMPLE = 0.01

_KEY_BYTES = 8
_SALT_BUCKETS_PER_PARTITION = 4


def get_max_broadcast_keys(spark: SparkSession) -> int:
    """Return how many numeric keys fit in ``spark.sql.autoBroadcastJoinThreshold``; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold() // _KEY_BYTES


def can_broadcast_keys(df: DataFrame) -> bool:
    """Check whether one key per row can be broadcast. Runs a count only if the size estimate is too large."""
    if (max_keys := get_max_broadcast_keys(df.sparkSession)) < 0:
        return False
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= max_keys * _KEY_BYTES or df.count() <= max_keys


@dataclass(frozen=True)
class KeySalting:
    """Salting for a numeric ``key``: ``count`` buckets for keys matching the ``hot`` predicate, else one."""

    key: str
    hot: str | None
    count: int

    @classmethod
    def of(cls, log: DataFrame, key: str) -> KeySalting:
        """Build a salting scheme for the hot keys detected in ``log``."""
        num_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_key_predicate = find_hot_keys(
            log.select(key).dropna(), [key], HOT_KEY_SAMPLE
        )
        return cls(key, hot_key_predicate, _SALT_BUCKETS_PER_PARTITION * num_partitions)

    @property
    def is_hot(self) -> str:
        return self.hot or "false"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the salt column ``lane``. Null keys are salted like hot keys."""
        needs_salt = f"{self.key} IS NULL OR {self.is_hot}"
        return with_columns(
            df,
            lane=f"if({needs_salt}, pmod({_deterministic_salt(df)}, {self.count}), 0)",
        )

    def among(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys`` (left semi join)."""
        return (
            self._join(df, keys, "left_semi")
            if self.hot
            else df.join(keys, self.key, "left_semi")
        )

    def outside(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in ``keys`` (left anti join)."""
        if self.hot:
            return self._join(df, keys, "left_anti")
        # With no hot keys, ``keys`` can keep its partitioning, but null keys still need salting to avoid skew.
        salted = with_columns(
            df, _home=f"coalesce({self.key}, {_deterministic_salt(df)})"
        )
        join_condition = F.expr(f"_home = _key AND {self.key} IS NOT NULL")
        return salted.join(
            project(keys, _key=self.key), join_condition, "left_anti"
        ).drop("_home")

    def _join(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        replicated_keys = project(
            keys,
            self.key,
            lane=f"explode(sequence(0L, if({self.hot}, {self.count - 1}L, 0L)))",
        )
        return (
            self.assign(df).join(replicated_keys, [self.key, "lane"], how).drop("lane")
        )


def _deterministic_salt(df: DataFrame) -> str:
    """Return SQL for a salt that varies across a key's rows and is stable across task retries."""
    timestamp_columns = (
        name for name, dtype in df.dtypes if dtype.startswith("timestamp")
    )
    return f"xxhash64({', '.join(['spark_partition_id()', *timestamp_columns])})"
