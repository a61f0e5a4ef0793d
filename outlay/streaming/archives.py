"""Ingest archives continuously as they arrive."""

from pyspark.sql import DataFrame

from outlay.plans.incremental import ArchiveLedger
from outlay.streaming.live import StreamingTable, start


def ingest_archives(
    files_df: DataFrame, root: str, interval: str | None = None
) -> StreamingTable:
    """Ingest a stream of files into the ``ArchiveLedger`` at ``root``, one run per micro-batch.

    A batch replayed after a restart keeps its batch ID, so its archives are ingested exactly once.
    The returned table exposes the ledger's control totals per year and entity.
    """
    ledger = ArchiveLedger(files_df.sparkSession, root)
    ledger.reserve_for("streaming")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.load_run(batch_df, run_no=batch_id + 1)

    return StreamingTable(
        start(files_df, root, process_batch, interval), ledger.report_totals
    )
