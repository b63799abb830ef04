"""Checkpoints that record completed steps and their dependencies, so a restarted job can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from routebasket.sources.storage import SharedPath

log = logging.getLogger(__name__)


class StepCheckpoint(NamedTuple):
    """A completed step: a fingerprint of its dependencies, and a unique write ID for downstream steps to reference."""

    basis: str
    write_id: str


class CheckpointStore:
    """Stores step checkpoints in a single JSON file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._record = SharedPath(spark, path)

    def marks(self) -> dict[str, StepCheckpoint]:
        try:
            raw_checkpoints = (
                json.loads(self._record.read_text()) if self._record.exists() else {}
            )
            return {
                step: StepCheckpoint(*fields)
                for step, fields in raw_checkpoints.items()
            }
        except (TypeError, ValueError):
            log.warning(
                "the progress record cannot be read, so no step counts as finished"
            )
            return {}

    def perform(
        self,
        step: str,
        basis: str,
        work: Callable[[], object],
        resume: bool,
        upstream_steps: Collection[str] = (),
    ) -> StepCheckpoint:
        """Run a step, unless ``resume`` is set and the step has already completed with the same ``basis``.

        All checkpoints except those of ``upstream_steps`` are invalidated before any output is overwritten. An
        interrupted run can therefore leave partial or stale files, but they are never treated as complete.
        """
        checkpoints = self.marks()
        if resume and step in checkpoints and checkpoints[step].basis == basis:
            log.info("%s is already finished", step)
            return checkpoints[step]
        checkpoints = {
            name: checkpoint
            for name, checkpoint in checkpoints.items()
            if name in upstream_steps
        }
        self._record.write_text(json.dumps(checkpoints, indent=2))
        log.info("%s starts", step)
        work()
        checkpoints[step] = StepCheckpoint(basis, uuid4().hex)
        self._record.write_text(json.dumps(checkpoints, indent=2))
        return checkpoints[step]
