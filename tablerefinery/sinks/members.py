"""Storage for extracted archive members, with a ledger of extraction results per archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, when

from tablerefinery.functions.names import archive_folder
from tablerefinery.operators.dedup import keep_last
from tablerefinery.operators.joins import choose_join_strategy, null_safe_join
from tablerefinery.session import checkpoint
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.warehouse import Warehouse

MEMBERS_TABLE = "bronze.archive_members"
LEDGER_TABLE = "bronze.archive_ledger"

_MEMBERS_SCHEMA = """archive string, modified_at timestamp, member_path string, refused boolean, target_path string,
    size_bytes bigint, sha256 string, chunk_no int, content binary, error string"""
_LEDGER_SCHEMA = """archive string, modified_at timestamp, outcome string, files_written bigint,
    files_refused bigint, bytes_written bigint, error string"""


def _anti_join(chunks: DataFrame, excluded: DataFrame) -> DataFrame:
    return choose_join_strategy(excluded, otherwise=null_safe_join)(
        chunks, excluded, excluded.columns, "left_anti"
    )


class MemberStore:
    """Stores archive members as Parquet rows with their target paths, splitting large ones into numbered chunks.

    Using a table avoids millions of small files, and member paths never reach a file system. Each
    group of archives writes a member batch, then a ledger batch. Members become visible only once the
    ledger batch is complete and marks their archive readable, so an interruption loses at most one group.
    """

    def __init__(self, warehouse: Warehouse):
        self._members = BatchTable(warehouse.location(MEMBERS_TABLE), _MEMBERS_SCHEMA)
        self._ledger = BatchTable(warehouse.location(LEDGER_TABLE), _LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return the extraction results for each archive, with the `batch_no` that processed it."""
        return self._ledger.read()

    def extractions(self) -> DataFrame:
        """Return the latest ledger entry for each archive, excluding repairs."""
        return keep_last(
            self.ledger().filter("outcome != 'repaired'"), ["archive"], ["batch_no"]
        )

    def next_batch_no(self) -> int:
        """Return the batch number for the next group of archives."""
        return self._ledger.next_batch_no()

    def members(self) -> DataFrame:
        """Return one metadata row per member and batch, including refused members."""
        return (
            self._chunks()
            .filter("sha256 IS NOT NULL")
            .drop("chunk_no", "content", "error")
        )

    def listing(self) -> DataFrame:
        """List the latest version of each accepted member, with its extraction `folder`."""
        latest = keep_last(
            self.members().filter("NOT refused"),
            ["archive", "member_path"],
            ["batch_no"],
        )
        return latest.withColumn("folder", archive_folder("archive"))

    def contents(self) -> DataFrame:
        """Return the chunks of the members in `listing`. Concatenate them by `chunk_no` to rebuild each file."""
        join_keys = ["archive", "member_path", "batch_no"]
        # Only repairs supersede a member, so this side of the join is small and the content is not shuffled.
        superseded = (
            self.members()
            .filter("NOT refused")
            .join(self.listing(), join_keys, "left_anti")
            .select(*join_keys)
        )
        chunks = _anti_join(
            self._chunks().filter("NOT refused"), checkpoint(superseded)
        )
        return chunks.select("archive", "target_path", "chunk_no", "content")

    def not_yet_opened(self, archives: DataFrame) -> DataFrame:
        """Return archives that are not in the ledger, or were unreadable and have since been modified."""
        attempts = self.ledger().selectExpr(
            "archive", "outcome", "modified_at AS opened_version"
        )
        is_processed = expr(
            "nome = archive AND (outcome != 'unreadable' OR modified_at = opened_version)"
        )
        return archives.join(attempts, is_processed, "left_anti")

    def add(self, chunks: DataFrame, outcome: str = "extracted") -> None:
        """Write the output of `expand_archives` as one batch and record it in the ledger."""
        batch_no = self.next_batch_no()
        stored = self._members.write(batch_no, chunks)
        entries = (
            stored.filter("member_path IS NULL OR sha256 IS NOT NULL")
            .groupBy("archive", "modified_at")
            .agg(
                when(count("error") > 0, "unreadable")
                .otherwise(outcome)
                .alias("outcome"),
                expr("if(count(error) = 0, count_if(NOT refused), 0) AS files_written"),
                expr("if(count(error) = 0, count_if(refused), 0) AS files_refused"),
                expr(
                    "if(count(error) = 0, sum(if(NOT refused, size_bytes, 0)), 0) AS bytes_written"
                ),
                expr("max(error) AS error"),
            )
        )
        self._ledger.write(batch_no, entries)

    def _chunks(self) -> DataFrame:
        corrupt_archives = (
            self.ledger().filter("outcome = 'unreadable'").select("archive", "batch_no")
        )
        return _anti_join(self._members.read(self.next_batch_no()), corrupt_archives)
