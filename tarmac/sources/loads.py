"""Load an inbox into a store exactly once, even if the run is interrupted."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarmac.operators.joins import prefilter_by_batch
from tarmac.operators.verdicts import (
    filter_accepted,
    raise_on_rejection,
    filter_rejected,
)
from tarmac.session import concurrently
from tarmac.sources.folders import Folder
from tarmac.sources.scratch import materialize_counted, temporary_scratch
from tarmac.sources.store import Store, load_label

_log = logging.getLogger(__name__)

_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_RETRY_PREFIX = "retry-"


def as_offered(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, for tables whose accepted rows need no transformation."""
    return rows


@dataclass(frozen=True)
class LoadJob:
    """A job that validates input rows, appends the accepted ones and quarantines the rest.

    ``key`` is the column that identifies an input row, if any. ``decide`` adds a rejection ``reason`` to each input row
    and assigns new keys where that is null. ``appends`` maps each target table to a transformation of the accepted
    rows. Validation results are persisted before any row is appended and all later steps read them back, so a restart
    never mistakes the load's own rows for duplicates.
    """

    name: str
    key: str | None
    decide: Callable[[DataFrame, Store], DataFrame]
    appends: Mapping[str, Callable[[DataFrame], DataFrame]]

    def run(
        self, store: Store, input_df: DataFrame, load: str, strict: bool = False
    ) -> DataFrame:
        """Load the rows this job has not yet processed under the name ``load``, and return their validation results.

        An inbox that has grown can therefore be resubmitted in full under a new name. An existing load is completed
        if necessary but never revalidated, and passing it new rows raises ``FileExistsError``.
        With ``strict``, any rejection raises ``RejectedRowError`` before anything is written to the store.
        """
        if load.startswith(_RETRY_PREFIX):
            raise ValueError(
                f"A load name that starts with {_RETRY_PREFIX!r} is reserved for retries: {load!r}"
            )
        self.resume(store)
        journal_folder = self._folder(store, "journal", load)
        with temporary_scratch(store.spark):
            if self.key and store.has_journal(self.name):
                input_df = self._unseen(store, input_df)
            if not journal_folder.exists():
                return self.finish(
                    store, self.begin(store, input_df, load, strict), load
                )
            if self.key and not input_df.isEmpty():
                raise FileExistsError(
                    f"Load {load} of {self.name} has finished; give the new rows a new load name"
                )
        return journal_folder.read()

    def retry(self, store: Store, reason: str, columns: Sequence[str]) -> DataFrame:
        """Reprocess the ``columns`` of the rows quarantined for ``reason``, and return the new validation results.

        Writes a new quarantine version containing only the rows that are still rejected, with their latest reason.
        """
        self.resume(store)
        input_df = (
            store.quarantine(self.name).where(col("reason") == reason).select(*columns)
        )
        load = f"{_RETRY_PREFIX}{store.quarantine_version(self.name) + 1}"
        return self.finish(store, self.begin(store, input_df, load), load)

    def resume(self, store: Store) -> None:
        """Complete this job's interrupted loads from their persisted validation results."""
        for job_name, load in store.pending_loads():
            if job_name == self.name:
                _log.warning("%s resumes the interrupted load %s", self.name, load)
                self.finish(store, self._folder(store, "pending", load).read(), load)

    def begin(
        self, store: Store, input_df: DataFrame, load: str, strict: bool = False
    ) -> DataFrame:
        """Validate the input rows against the store and persist the results.

        Unless ``strict`` is set, the target tables are copied concurrently.
        """
        store.require_no_pending_loads()
        if self._folder(store, "journal", load).exists():
            raise FileExistsError(f"Load {load} of {self.name} has finished already")
        pending_folder = self._folder(store, "pending", load)

        def validate_and_write() -> DataFrame:
            with temporary_scratch(store.spark):
                results = self.decide(input_df, store)
                if strict:
                    raise_on_rejection(results)
                pending_folder.publish(results)
            return pending_folder.read(results.schema)

        if strict:
            return validate_and_write()
        return concurrently(
            store.spark, validate_and_write, partial(store.copy_tables, *self.appends)
        )[0]

    def write(self, store: Store, results: DataFrame, load: str, table: str) -> None:
        """Append the load's accepted rows to one target table, unless they have already been written."""
        store.append_rows(
            table,
            self.appends[table](filter_accepted(results)),
            load_label(self.name, load),
        )

    def finish(self, store: Store, results: DataFrame, load: str) -> DataFrame:
        """Complete any outstanding writes, then move the results to the journal to make the load visible to readers."""
        concurrently(
            store.spark,
            *(
                partial(self.write, store, results, load, table)
                for table in self.appends
            ),
            partial(self._quarantine, store, results, load),
        )
        journal_folder = self._folder(store, "journal", load)
        self._folder(store, "pending", load).move_to(journal_folder)
        _log.info("%s finished load %s in %s", self.name, load, store.root.path)
        return journal_folder.read(results.schema)

    def _unseen(self, store: Store, input_df: DataFrame) -> DataFrame:
        input_df, row_count = materialize_counted(input_df)
        processed_keys = prefilter_by_batch(
            store.journal(self.name, input_df.select(self.key).schema),
            input_df,
            row_count,
            [self.key],
        )
        return input_df.join(processed_keys, self.key, "left_anti").select(
            *input_df.columns
        )

    def _quarantine(self, store: Store, results: DataFrame, load: str) -> None:
        if not load.startswith(_RETRY_PREFIX):
            (store.quarantine_folder(self.name) / load).publish(
                filter_rejected(results)
            )
        elif (
            version := int(load.removeprefix(_RETRY_PREFIX))
        ) > store.quarantine_version(self.name):
            not_retried = store.quarantine(self.name).join(
                results, self.key, "left_anti"
            )
            store.quarantine_folder(self.name, version).publish(
                not_retried.unionByName(filter_rejected(results)), within=load
            )

    def _folder(self, store: Store, area: str, load: str) -> Folder:
        if not _LOAD_NAME_PATTERN.fullmatch(load):
            raise ValueError(
                f"A load name becomes a folder name and has to match {_LOAD_NAME_PATTERN.pattern}: {load!r}"
            )
        return store.root / f"{area}/{self.name}/{load}"
