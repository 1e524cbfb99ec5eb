"""Watermarks that track each model's incremental load progress per source.

Watermarks are computed from the source rows that were read and are stored separately from the
models. A model's own ``loaded_at`` cannot be used, because edits advance it and unprocessed file
rows would then be skipped.
"""

import json
import logging
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.filesystem import Folder
from shiftlake.functions.clock import wall_clock_literal
from shiftlake.sources.tables import Table
from shiftlake.sources.warehouse import BATCH, Warehouse

_log = logging.getLogger(__name__)

# Runs alternate between these files, so a crash mid-write leaves the previous run's file intact.
_PROGRESS_FILES = ("even_run.json", "odd_run.json")


@dataclass(frozen=True)
class Watermark:
    """The latest ``loaded_at`` read from a source, and the last batch number if it has one."""

    loaded_at: datetime
    batch: int | None = None


@dataclass(frozen=True)
class Progress:
    """A model's last completed run number and its watermark for each source."""

    run: int = 0
    marks: dict[str, Watermark] = field(default_factory=dict)

    def advanced(self, watermarks: dict[str, Watermark | None]) -> "Progress":
        """Return the progress after one more run. A source without new rows keeps its watermark."""
        updated = {
            source: watermark for source, watermark in watermarks.items() if watermark
        }
        return Progress(self.run + 1, self.marks | updated)


def load_mark(rows: DataFrame) -> Watermark | None:
    """Compute the high watermark of ``rows``, or return None if there are no rows."""
    max_batch = F.max(BATCH) if BATCH in rows.columns else F.lit(None)
    loaded_at, batch_number = rows.agg(F.max("loaded_at"), max_batch).first()
    return Watermark(loaded_at, batch_number) if loaded_at else None


def rows_above_watermark(rows: DataFrame, watermark: Watermark | None) -> DataFrame:
    """Return the rows that have not been processed yet."""
    return rows.filter(is_above_watermark(rows, watermark))


def is_above_watermark(rows: DataFrame, watermark: Watermark | None) -> Column:
    """Return a predicate for rows strictly newer than the watermark, or all rows if it is None.

    Batch numbers are used when available. They enable partition pruning and remain correct when
    two loads share a timestamp.
    """
    if watermark is None:
        return F.lit(True)
    if watermark.batch is None or BATCH not in rows.columns:
        return F.col("loaded_at") > wall_clock_literal(watermark.loaded_at)
    return F.col(BATCH) > watermark.batch


def read_progress(warehouse: Warehouse, model: Table) -> Progress:
    folder = _folder(warehouse, model)
    candidates = [Progress()]
    for file_name in _PROGRESS_FILES:
        with suppress(json.JSONDecodeError):
            candidates.append(_parse_progress(folder.read_text(file_name)))
    return max(candidates, key=lambda progress: progress.run)


def save_progress(warehouse: Warehouse, model: Table, progress: Progress) -> None:
    """Commit a run by persisting its progress."""
    text = json.dumps(asdict(progress), default=datetime.isoformat)
    _folder(warehouse, model).write_text(_PROGRESS_FILES[progress.run % 2], text)
    _log.info("%s is now at %s", model.name, text)


def reset_progress(warehouse: Warehouse, model: Table) -> None:
    """Reset the model's run number and watermarks, so that its next run is a full load."""
    for file_name in _PROGRESS_FILES:
        _folder(warehouse, model).write_text(file_name, json.dumps(asdict(Progress())))


def _folder(warehouse: Warehouse, model: Table) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/progress/{model.name}")


def _parse_progress(text: str) -> Progress:
    payload = json.loads(text)
    watermarks = {
        source: Watermark(
            datetime.fromisoformat(watermark["loaded_at"]), watermark["batch"]
        )
        for source, watermark in payload["marks"].items()
    }
    return Progress(payload["run"], watermarks)
