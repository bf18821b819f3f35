"""Incremental exact deduplication of document batches against a persistent digest index.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its distinct digests.
A sort-merge anti-join finds the new ones without shuffling the index, and these are appended. Only ids
and digests are shuffled in this step, and duplicates are aggregated before the join.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.bucketed import BucketedTable
from flightloom.llm.corpus import (
    with_row_keys,
    repeat_rows,
    sha256_bytes,
    materialize,
    lookup_rows_by_key,
    sanitize_text,
)
from flightloom.session import session_settings

# Lets Spark skip re-sorting the index in a sort-merge join when each bucket is a single file.
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


class DigestIndex:
    """Maps the digest of each text seen so far to its retained `doc_id`. Concurrent writers are not supported.

    Texts are duplicates if they are identical after `fold_ascii_case`; null is treated as empty. A row from
    an earlier batch always takes precedence. Within a batch the highest `doc_id` is retained, null ids rank
    last, and only one of several tied rows is kept. Reprocessing a batch is idempotent and returns the same
    result, so a failed run can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """Open the index at `path`, or create one with `buckets` buckets (default: one per shuffle partition)."""
        self._spark = spark
        self.table = BucketedTable(
            spark, path, "digest BINARY, keep_id BIGINT", "digest", buckets
        )

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return digests_df.join(self.table.read().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

        `group_size` is the number of rows in this batch with the same text.
        """
        digests_df, groups_df = self._enter(docs)
        return repeat_rows(digests_df.join(groups_df, "digest"), "rows").select(
            "key.doc_id",
            "keep_id",
            "group_size",
            (F.col("key").eqNullSafe(F.col("winner")) & (F.col("repeat") == 1)).alias(
                "kept"
            ),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def keep_new(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return the retained rows with all their columns."""
        _, groups_df = self._enter(docs)
        retained_keys_df = groups_df.filter("winner IS NOT NULL").select(
            F.col("winner").alias("key"), F.lit(1).alias("copies")
        )
        return lookup_rows_by_key(docs, retained_keys_df)

    def absorb(self, other: "DigestIndex") -> None:
        """Merge another index into this one, leaving existing entries unchanged. This is idempotent.

        Every batch adds a file to each bucket. Merging into a new index compacts these to one sorted file per
        bucket, and is also how to increase the bucket count as the corpus grows.
        """
        self._append_unseen(other.table.read())

    def _append_unseen(self, entries_df: DataFrame) -> None:
        with session_settings(self._spark, SORTED_BUCKET_SCAN_CONF):
            self.table.append(
                self.unseen(entries_df).repartition(self.table.buckets, "digest")
            )

    def _enter(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Index a batch. Return its distinct rows and, per digest, the `keep_id` and retained row key, if any."""
        digest = sha256_bytes(fold_ascii_case(sanitize_text("row.text"))).alias(
            "digest"
        )
        digests_df = materialize(
            with_row_keys(docs).groupBy("key", digest).agg(F.count("*").alias("rows")),
            "digests",
        )
        groups_df = digests_df.groupBy("digest").agg(
            F.max("key").alias("best"), F.sum("rows").alias("group_size")
        )
        # Without materializing, the anti-join would be pushed below the aggregation and process every row of a hot key.
        groups_df = materialize(groups_df, "digest-groups")

        self._append_unseen(
            groups_df.select("digest", F.col("best.doc_id").alias("keep_id"))
        )

        retained_key = F.when(
            F.col("best.doc_id").eqNullSafe(F.col("keep_id")), F.col("best")
        )
        resolved_df = groups_df.join(self.table.read().hint("merge"), "digest")
        # Materialize this side so that adaptive query execution can split a skewed digest in the next join.
        with session_settings(self._spark, SORTED_BUCKET_SCAN_CONF):
            return digests_df, materialize(
                resolved_df.select(
                    "digest", "keep_id", "group_size", retained_key.alias("winner")
                ),
                "winners",
            )
