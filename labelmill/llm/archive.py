"""A content-addressed web archive that stores deduplicated payloads alongside the original record headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators.grouping import flag_likely_members
from labelmill.operators.partitioning import salted_join
from labelmill.sources.filesystem import FileSystem

RECORD_END = b"\r\n\r\n"


def payload_address(payload: Column | str) -> Column:
    """Return a payload's SHA-256 content address. The SHA-1 digest in WARC headers is not collision-resistant."""
    return F.unhex(F.sha2(payload, 256))


@dataclass(frozen=True)
class Archive:
    """An archive stored as two Parquet tables under ``path``.

    ``headers`` has one row per record: ``id``, ``header`` (all bytes before the payload), the payload's ``address``,
    and ``has_payload``, which is false for revisit records. ``payloads`` has one ``payload`` per ``address``.
    """

    spark: SparkSession
    path: str

    @classmethod
    def create(
        cls, headers: DataFrame, payloads: DataFrame, path: str, **reports: DataFrame
    ) -> Archive:
        """Atomically write an archive to ``path``, which must not already exist.

        ``payloads`` holds the ``payload`` of every header row. ``reports`` are written as additional named tables.
        """
        spark = headers.sparkSession
        with FileSystem(spark, path).new_folder(path) as staging_path:
            for name, df in {"headers": headers, **reports}.items():
                df.write.parquet(f"{staging_path}/{name}.parquet", compression="zstd")
            duplicate_addresses_df = (
                cls(spark, staging_path)
                .headers()
                .groupBy("address")
                .count()
                .filter("count > 1")
            )
            _deduplicate_payloads(payloads, duplicate_addresses_df).write.parquet(
                f"{staging_path}/payloads.parquet", compression="zstd"
            )
        return cls(spark, path)

    def headers(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/headers.parquet")

    def payloads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/payloads.parquet")

    def records(self) -> DataFrame:
        """Reconstruct each ``record`` byte for byte, with its ``id`` and any extra columns from ``headers``.

        Each payload is verified against its address. A corrupt or missing payload fails the job instead of
        producing an incorrect record.
        """
        headers_df = self.headers()
        verified_payload = F.when(
            payload_address("payload") == F.col("address"), F.col("payload")
        ).alias("payload")
        verified_df = self.payloads().select("address", verified_payload)
        joined_df = salted_join(
            headers_df.filter("has_payload"), verified_df, ["address"], "left"
        )
        error_message = F.concat(
            F.lit("the archive has no intact payload at "), F.lower(F.hex("address"))
        )
        record = F.concat(
            "header",
            F.coalesce("payload", F.raise_error(error_message)),
            F.lit(RECORD_END),
        )
        combined_df = joined_df.unionByName(
            headers_df.filter("NOT has_payload").withColumn("payload", F.lit(b""))
        )
        return combined_df.withColumn("record", record).drop(
            "header", "address", "has_payload", "payload"
        )


def _deduplicate_payloads(payloads_df: DataFrame, repeated: DataFrame) -> DataFrame:
    """Return one row per address. Only likely duplicates are shuffled, and each task sends one row per address.

    Duplicates must also match on a second, independent hash before they are treated as identical.
    """
    hashed_df = payloads_df.select(
        payload_address("payload").alias("address"), "payload"
    )
    flagged_df = flag_likely_members(hashed_df, repeated, ["address"], "may_repeat")
    secondary_hash = F.xxhash64("payload")
    verified_payload = F.when(
        F.min(secondary_hash) == F.max(secondary_hash), F.any_value("payload")
    )
    collision_error = F.raise_error("different payloads share an address")
    deduplicated_df = (
        flagged_df.filter("may_repeat")
        .groupBy("address")
        .agg(verified_payload.otherwise(collision_error).alias("payload"))
    )
    return (
        flagged_df.filter("NOT may_repeat")
        .drop("may_repeat")
        .unionByName(deduplicated_df)
    )
