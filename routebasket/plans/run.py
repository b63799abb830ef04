"""State of a daily pipeline run: paths of intermediate outputs, and stage checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from routebasket.plans.progress import CheckpointStore
from routebasket.settings import Settings
from routebasket.sources.inputs import InputError, Inputs, Source
from routebasket.sources.storage import resolve_output_folder, working_scope
from routebasket.sources.tables import read_model_groups

# Every stage that a variant of the daily job may have, in execution order.
STAGES = ("ingest", "extract", "prepare", "model", "rules", "publish")


@dataclass(frozen=True)
class PipelineRun:
    """A run's inputs, settings and output folder. Intermediate files are stored in ``<output>/runs/<run date>``.

    ``origin`` distinguishes runs that have the same settings but load their inputs in different ways.
    """

    inputs: Inputs
    settings: Settings
    output: str
    origin: str = ""

    @classmethod
    def of(
        cls, spark: SparkSession, source: Source, settings: Settings, output: str | None
    ) -> PipelineRun:
        return cls(
            Inputs.of(spark, source), settings, resolve_output_folder(spark, output)
        )

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def path(self, name: str) -> str:
        return f"{self.output}/runs/{self.settings.run_date.isoformat()}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def due_sales(self, model_group: str | None = None) -> DataFrame:
        return read_model_groups(self.spark, self.path("due_sales"), model_group)

    def require_finished(self, stage: str) -> None:
        """Raise ``InputError`` unless the stage has completed with this run's settings."""
        checkpoint = self._progress().marks().get(stage)
        stage_label = f"stage {stage} of the run of {self.settings.run_date}"
        if checkpoint is None:
            raise InputError(f"{stage_label} has not finished in {self.output}")
        if checkpoint.basis != self._basis(stage):
            raise InputError(
                f"{stage_label} in {self.output} was made with other settings: {checkpoint.basis}"
            )

    def perform(
        self, stage: str, work: Callable[[PipelineRun], None], resume: bool = False
    ) -> None:
        """Run a stage and release its temporary tables. This invalidates the checkpoints of downstream stages.

        With ``resume``, a stage is skipped if it has completed and the settings it depends on are unchanged.
        """

        def run_in_scope() -> None:
            with working_scope():
                work(self)

        self._progress().perform(
            stage,
            self._basis(stage),
            run_in_scope,
            resume,
            STAGES[: STAGES.index(stage)],
        )

    def _basis(self, stage: str) -> str:
        """Return a fingerprint of the settings that a stage and its upstream stages depend on."""
        settings = self.settings
        included_stages = STAGES[: STAGES.index(stage) + 1]
        settings_by_first_stage = {
            "ingest": (self.origin, settings.batch, settings.scope),
            "prepare": (settings.brand_aliases, settings.model.min_route_skus),
            "model": settings.model,
            "rules": settings.rules,
        }
        return repr(
            [
                values
                for name, values in settings_by_first_stage.items()
                if name in included_stages
            ]
        )

    def _progress(self) -> CheckpointStore:
        return CheckpointStore(self.spark, self.path("progress.json"))
