"""Streaming jobs for scraped pages and catalog exports. Results are independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.dedup import first_with_totals, last_with_totals
from reelmill.plans import catalog, infobox
from reelmill.plans.catalog import VERSION_ORDER, accepted_updates
from reelmill.sinks.destination import Destination
from reelmill.streaming.batches import start_batches, start_upserts


class LiveInfoboxes:
    """Maintains one typed row per film, deduplicated by keeping the page with the lowest ``src_order``."""

    def __init__(self, destination: Destination):
        self.table = destination.keyed_table("live_infoboxes", ["imdb_id"])
        self._progress = destination.progress_folder(self.table.name)

    def start(self, pages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume parsing and deduplicating the page stream."""
        deduplicated_df = first_with_totals(
            infobox.parse_films(pages_df), ["imdb_id"], ["src_order"]
        )
        return start_upserts(deduplicated_df, self._progress, self.table, every)

    def read(self) -> DataFrame:
        """Return the films as of the last committed batch."""
        return self.table.read()


class LiveCatalog:
    """Maintains the latest valid version of each film ID and appends rejected rows to ``live_catalog_rejects``."""

    def __init__(self, destination: Destination):
        self.table = destination.keyed_table("live_catalog", ["id"])
        self.rejects = destination.table("live_catalog_rejects")
        self._progress = destination.progress_folder(self.table.name)

    def start(self, updates_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume merging the stream of raw export rows."""

        def get_latest_versions(versions_df: DataFrame) -> DataFrame:
            return last_with_totals(
                versions_df, ["id"], VERSION_ORDER, version_count=F.sum("version_count")
            )

        def write_batch(batch_df: DataFrame, step: str) -> None:
            self.rejects.append(catalog.rejected_rows(batch_df, need_id=True), step)
            self.table.merge(
                get_latest_versions(
                    accepted_updates(batch_df).withColumn("version_count", F.lit(1))
                ),
                get_latest_versions,
                step,
            )

        return start_batches(updates_df, self._progress, write_batch, every)

    def read(self) -> DataFrame:
        """Return the films and their accepted version counts as of the last committed batch."""
        return self.table.read()
