"""Checkpointed jobs that can stop after any phase and resume without rerunning completed phases."""

from __future__ import annotations

import dataclasses
import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from shelfmate.similarity.measures import Measure
from shelfmate.sources.files import Folder

logger = logging.getLogger(__name__)

MARKER_FILE = "_FINISHED.json"


class Phase(NamedTuple):
    """A job step that writes to ``folder`` and may return counters.

    ``settings`` must include everything that the output depends on.
    """

    name: str
    folder: str
    settings: Any
    run: Callable[[], Mapping[str, int] | None]


@dataclasses.dataclass(frozen=True)
class PhaseRange:
    """An inclusive range of phases to run, by name. With ``overwrite``, completed phases are rerun."""

    first: str | None = None
    last: str | None = None
    overwrite: bool = False


class JobReport(NamedTuple):
    """The phases executed in this run, and the counters of all phases completed so far."""

    ran: list[str]
    counters: dict[str, int]


def run_phases(
    spark: SparkSession, phases: Sequence[Phase], phase_range: PhaseRange = PhaseRange()
) -> JobReport:
    """Run the phases in ``phase_range``, skipping those that are up to date.

    Each completed phase writes a marker file with its settings hash and the run ID of the previous phase. Output
    produced with different settings is never reused, and is replaced only if ``overwrite`` is set.
    """
    names = [phase.name for phase in phases]
    if unknown := {phase_range.first, phase_range.last} - {None, *names}:
        raise ValueError(
            f"unknown phase {unknown.pop()!r}; the phases are {', '.join(names)}"
        )
    first = names.index(phase_range.first or names[0])
    last = names.index(phase_range.last or names[-1])
    if first > last:
        raise ValueError(
            f"phase {phase_range.first!r} comes after {phase_range.last!r}"
        )

    report, previous_run_id = JobReport([], {}), None
    for position, phase in enumerate(phases[: last + 1]):
        folder = Folder(spark, phase.folder)
        digest = _hash_settings(phase.settings)
        marker = folder.read_json(MARKER_FILE) if folder.exists(MARKER_FILE) else {}
        is_up_to_date = (
            marker.get("settings") == digest and marker.get("after") == previous_run_id
        )
        if position < first and not is_up_to_date:
            raise FileNotFoundError(
                f"phase {phase.name!r} has not been run with these settings"
            )
        if position >= first and (phase_range.overwrite or not is_up_to_date):
            if marker.get("settings", digest) != digest and not phase_range.overwrite:
                raise FileExistsError(
                    f"{phase.folder} was made from other input or settings; ask to overwrite it"
                )
            if marker:
                folder.write_json(MARKER_FILE, {})
            marker = {
                "counters": phase.run() or {},
                "settings": digest,
                "after": previous_run_id,
                "run": uuid.uuid4().hex,
            }
            folder.write_json(MARKER_FILE, marker)
            report.ran.append(phase.name)
            logger.info("finished phase %s: %s", phase.name, marker["counters"])
        report.counters.update(marker["counters"])
        previous_run_id = marker["run"]
    return report


def read_phase_counters(spark: SparkSession, folder: str) -> dict[str, int]:
    """Read the counters recorded by the completed phase in ``folder``."""
    return Folder(spark, folder).read_json(MARKER_FILE)["counters"]


def get_input_state(spark: SparkSession, paths: Sequence[str]) -> dict[str, Any]:
    """Return a size-based fingerprint for each input path, to include in the first phase's settings."""
    return {path: Folder(spark, path).fingerprint() for path in paths}


def _hash_settings(settings: Any) -> str:
    def to_serializable(value: Any) -> Any:
        if isinstance(value, Measure):
            return [value.name, *value.formulas()]
        return vars(value) if dataclasses.is_dataclass(value) else str(value)

    return hashlib.sha256(
        json.dumps(settings, default=to_serializable, sort_keys=True).encode()
    ).hexdigest()
