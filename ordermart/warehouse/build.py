"""Full builds of the star schema: resumable, validated and published atomically."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from ordermart.operators.constraints import ConstraintError, Violation, find_violations
from ordermart.operators.numbering import number_rows
from ordermart.schemas import (
    DIM_DATE,
    DIMENSIONS,
    FACT,
    WAITING_ITEMS,
    WAREHOUSE_TABLES,
    Table,
)
from ordermart.session import run_concurrently, temporary_scratch
from ordermart.sources.staging import Staging
from ordermart.sources.store import DestinationInUseError, DraftVersion, Store, Version
from ordermart.streaming.runner import clear_stream_metadata
from ordermart.warehouse import layout
from ordermart.warehouse.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    build_dimension_rows,
)
from ordermart.warehouse.fact import fact_rows
from ordermart.warehouse.keys import get_next_key_metadata_name
from ordermart.warehouse.order_changes import with_applied_updates
from ordermart.warehouse.snapshot import SNAPSHOT

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """The tables written by a job. If validation fails, they remain readable here for debugging."""

    tables: Version
    violations: Sequence[Violation] = ()

    @property
    def published(self) -> bool:
        return not self.violations

    def broken_rows(self, table: Table, constraint: str | None = None) -> int:
        """Count rows of ``table`` violating ``constraint``, or sum over all constraints if None."""
        return sum(
            violation.rows
            for violation in self.violations
            if violation.table == table.name
            and constraint in (None, violation.constraint)
        )

    def or_raise(self) -> Version:
        """Return the published tables, or raise `ConstraintError` if validation failed."""
        if self.violations:
            raise ConstraintError(self.violations)
        return self.tables

    def changed_by(
        self, apply_change: Callable[[DraftVersion], Sequence[Violation]]
    ) -> BuildResult:
        """Apply a change that validates its own rows, and publish if the result is valid.

        A warehouse that failed validation is fully revalidated, since the change may have fixed it.
        """
        draft = self.tables.draft()
        with temporary_scratch():
            violations = apply_change(draft)
        if draft.tables == self.tables.tables:
            return self
        return publish_if_valid(
            draft, check_warehouse(draft) if self.violations else violations
        )


def check_warehouse(warehouse: Version) -> list[Violation]:
    """Check all constraints on the dimension and fact tables present in a version."""
    existing_tables = (table for table in WAREHOUSE_TABLES if table.name in warehouse)
    return find_violations(
        {table: warehouse.read(table.name) for table in existing_tables}
    )


def publish_if_valid(
    draft: DraftVersion, violations: Sequence[Violation]
) -> BuildResult:
    """Publish a draft if it has no violations; otherwise readers keep the last valid version."""
    if violations:
        error = ConstraintError(violations)
        log.warning("Not publishing %s: %s", draft.store.folder.location, error)
        return BuildResult(draft, violations)
    return BuildResult(draft.publish())


class WarehouseBuild:
    """A warehouse build into ``dest`` that checkpoints each completed table.

    A build interrupted before validation finishes resumes with its tables and keys, provided the
    staged data, calendar and warehouse being replaced are unchanged. Everything is rebuilt if the
    previous attempt was published or rejected, or if ``fresh`` is set. With ``adopt_dimensions``,
    dimensions published at ``dest`` are reused with their keys if no fact table exists yet.
    """

    def __init__(
        self,
        staging: Staging,
        dest: str,
        calendar: Calendar = DEFAULT_CALENDAR,
        fresh: bool = False,
        adopt_dimensions: bool = False,
    ):
        self.calendar = calendar
        self.store = Store(staging.spark, dest)
        self.replaced = self.store.current()
        self.staging = with_applied_updates(staging, self.replaced)
        self.draft = self.replaced.draft()
        reuse_dimensions = adopt_dimensions and FACT.name not in self.replaced
        self._complete = {
            table
            for table in DIMENSIONS
            if reuse_dimensions and table.name in self.replaced
        }
        fingerprint = staging.fingerprint() or uuid.uuid4()
        inputs = f"{fingerprint} {calendar} {self.draft.number} {len(self._complete)}"
        self._inputs = hashlib.sha256(inputs.encode()).hexdigest()[:16]
        self._progress = self._open_attempt()
        if fresh:
            self._close_attempt()
            self._progress = self._open_attempt()

    def require_no_fact(self) -> None:
        """Raise if a fact table is published, as new dimension keys would break its references."""
        if FACT.name in self.replaced:
            raise DestinationInUseError(
                f"The fact in {self.store.folder.location} uses the keys of its dimensions; "
                "merge into them or rebuild the whole warehouse"
            )

    def store_dimensions(self) -> None:
        """Build the four dimensions, assigning the keys that the fact table will reference."""
        run_concurrently(self.staging.spark, self._completed, DIMENSIONS)

    def publish_dimension(self, table: Table) -> BuildResult:
        """Build one dimension and, if it is valid, publish it alongside the existing tables."""
        self.require_no_fact()
        return self._decide(find_violations({table: self._completed(table)}))

    def finish(self, lookups: bool = False) -> BuildResult:
        """Build and validate the star schema, and publish it atomically if all constraints hold.

        Tables derived from the previous fact table are dropped, and a stream that loaded it must
        start over. Lookup copies are written if requested or if the previous warehouse had them.
        """
        self.store_dimensions()
        self._completed(FACT)
        self.draft.drop(SNAPSHOT, WAITING_ITEMS.name)
        clear_stream_metadata(self.draft)
        if lookups or layout.has_lookup_copies(self.replaced):
            layout.write_lookup_copies(self.draft)
        return self._decide(check_warehouse(self.draft))

    def _decide(self, violations: Sequence[Violation]) -> BuildResult:
        result = publish_if_valid(self.draft, violations)
        self._close_attempt()
        return result

    def _open_attempt(self) -> str:
        attempt_paths = (f"_builds/{self._inputs}/{number}" for number in count(1))
        return next(
            path
            for path in attempt_paths
            if not self.store.folder.exists(f"{path}/closed")
        )

    def _close_attempt(self) -> None:
        self.store.folder.create_text(f"{self._progress}/closed", "")

    def _completed(self, table: Table) -> DataFrame:
        if table not in self._complete:
            checkpoint_path = f"{self._progress}/{table.name}.json"
            if self.store.folder.exists(checkpoint_path):
                log.info("Keeping %s from the stopped build", table.name)
                table_version = self.store.load(checkpoint_path, self.draft.number)
            else:
                table_version = self._store(table)
                self.store.folder.create_text(checkpoint_path, table_version.to_json())
            self.draft.tables.update(table_version.tables)
            self.draft.notes.update(table_version.notes)
            self._complete.add(table)
        return self.draft.read(table.name)

    def _store(self, table: Table) -> DraftVersion:
        """Write the table to its own draft, recording its next surrogate key if it has one."""
        table_draft = self.draft.draft(keep=())
        if table is DIM_DATE:
            table_draft.write(table.name, self.calendar.days(self.staging.spark))
            return table_draft
        if table is FACT:
            rows = fact_rows(self.staging, self._completed)
        else:
            rows = build_dimension_rows(self.staging, table)
        with temporary_scratch():
            keyed_rows, next_key = number_rows(rows, table.key[0])
            table_draft.write(table.name, keyed_rows, table.layout, n_rows=next_key - 1)
        table_draft.notes[get_next_key_metadata_name(table.key[0])] = next_key
        return table_draft


def build_warehouse(
    staging: Staging,
    dest: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    fresh: bool = False,
    lookups: bool = False,
) -> BuildResult:
    """Rebuild the dimension and fact tables at ``dest``, preserving merged order updates."""
    return WarehouseBuild(staging, dest, calendar, fresh).finish(lookups)


def ensure_warehouse(staging: Staging, dest: str, lookups: bool = False) -> BuildResult:
    """Return the warehouse at ``dest``, building a missing fact on any existing dimensions."""
    build = WarehouseBuild(staging, dest, adopt_dimensions=True)
    if FACT.name not in build.replaced:
        return build.finish(lookups)
    if lookups and not layout.has_lookup_copies(build.replaced):
        layout.write_lookup_copies(build.draft)
        return BuildResult(build.draft.publish())
    return BuildResult(build.replaced)
