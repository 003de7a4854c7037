"""An append-only table with idempotent batch writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablerefinery.sinks.storage import Location

_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by `batch_no`. Reusing a batch number overwrites that batch.

    Batches are written in ascending order, so only the last one can be incomplete. Readers skip
    an incomplete batch, and the next run overwrites it.
    """

    location: Location
    schema: str

    def next_batch_no(self) -> int:
        """Return the number after the last complete batch, or 0 if there is none."""
        folders = self.location.matching("batch_no=*")
        for batch_no in sorted(
            (int(name.split("=")[1]) for name in folders), reverse=True
        ):
            if (self._folder(batch_no) / _COMPLETE_MARKER).exists():
                return batch_no + 1
        return 0

    def write(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write one batch, mark it complete and read it back."""
        folder = self._folder(batch_no)
        df.write.mode("overwrite").parquet(folder.uri)
        (folder / _COMPLETE_MARKER).touch()
        return self.batch(batch_no)

    def batch(self, batch_no: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it was never written."""
        return self._folder(batch_no).read_parquet(self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all complete batches, or those numbered below `before`, including the `batch_no` column."""
        end = self.next_batch_no() if before is None else before
        return self.location.read_parquet(f"{self.schema}, batch_no bigint").filter(
            f"batch_no < {end}"
        )

    def _folder(self, batch_no: int) -> Location:
        return self.location / f"batch_no={batch_no}"
