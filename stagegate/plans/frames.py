"""The scan chain for one scan set, built once and shared by every job.

``ScanFrames`` wires the ingest, history and assessment operators together
for a given set of scans.  Each property is a lazy DataFrame created on
first use and then reused, so jobs that need several outputs (the run
summary, the snapshot tables, the reporting views) plan them from the same
sub-plans and Spark can reuse the shared exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stagegate.operators import assessment as A
from stagegate.operators import history as H
from stagegate.operators import ingest as I
from stagegate.operators import listings as W
from stagegate.operators import rollout as R
from stagegate.operators import scans as S
from stagegate.sources.landed import LandedTables


class ScanFrames:
    """Working tables of the scans in ``scans`` (see ``operators.scans``).

    ``stage_aliases`` maps stage names to Dev, Test or Prod for pipelines that
    call their stages otherwise; without it names count exactly as they are.
    """

    def __init__(self, landed: LandedTables, scans: DataFrame, lookback_days: int = 30,
                 stage_aliases: dict[str, str] | None = None):
        self.landed = landed
        self.scans = scans
        self.lookback_days = lookback_days
        self.stage_aliases = stage_aliases

    @classmethod
    def latest(cls, spark: SparkSession, data_dir: str, lookback_days: int = 30,
               stage_aliases: dict[str, str] | None = None) -> "ScanFrames":
        """The chain over each pipeline's newest complete scan."""
        landed = LandedTables.read(spark, data_dir)
        return cls(landed, S.latest_complete_scans(landed.scan_runs), lookback_days, stage_aliases)

    @classmethod
    def every_complete(cls, spark: SparkSession, data_dir: str, lookback_days: int = 30) -> "ScanFrames":
        """The chain over every complete scan of every pipeline."""
        landed = LandedTables.read(spark, data_dir)
        return cls(landed, S.complete_scans(landed.scan_runs), lookback_days)

    def materialize(self) -> "ScanFrames":
        """Write the parsed base tables and the assessment built from them once.

        Jobs that write several outputs of one chain call this first, so the
        documents are parsed once and every later write reads the written
        tables (under ``spark.checkpoint.dir``) instead of re-running the
        chain; a lost executor then costs a re-read, not a re-parse.
        """
        from stagegate.session import materialize
        for name in ("git_status", "downstream", "deployments", "commit_items"):
            self.__dict__[name] = materialize(getattr(self, name), f"scan-{name}")
        self.__dict__["assessment"] = materialize(self.assessment, "scan-assessment")
        return self

    @cached_property
    def git_status(self) -> DataFrame:
        return I.dev_git_status(self.scans, self.landed.status_docs)

    @cached_property
    def downstream(self) -> DataFrame:
        return I.downstream_items(self.scans, self.landed.item_page_docs)

    @cached_property
    def stages(self) -> DataFrame:
        return I.stage_directory(self.scans, self.landed.stage_docs)

    @cached_property
    def users(self) -> DataFrame:
        return I.user_directory(self.scans, self.landed.role_docs)

    @cached_property
    def operations(self) -> DataFrame:
        """Every listed operation of the scans, all times, stages and actor resolved."""
        ops = I.scan_operations(self.scans, self.landed.operation_docs)
        return I.resolve_actors(I.resolve_stages(ops, self.stages), self.users)

    @cached_property
    def deployments(self) -> DataFrame:
        return I.deployment_steps(self.scans, self.landed.operation_docs, self.landed.operation_detail_docs,
                                  self.stages, self.users, self.lookback_days)

    @cached_property
    def commit_paths(self) -> DataFrame:
        return I.commit_paths(self.scans, self.landed.commit_docs, self.landed.commit_change_docs)

    @cached_property
    def commit_items(self) -> DataFrame:
        return I.commit_items(self.commit_paths)

    @cached_property
    def last_commits(self) -> DataFrame:
        return H.last_commits(self.commit_items)

    @cached_property
    def promotion_candidates(self) -> DataFrame:
        return H.promotion_candidates(self.deployments)

    @cached_property
    def promotions_by_stage(self) -> DataFrame:
        return H.last_promotion_by_stage(self.promotion_candidates)

    @cached_property
    def last_promotion(self) -> DataFrame:
        return H.last_promotion(self.promotion_candidates)

    @cached_property
    def unverified(self) -> DataFrame:
        return H.unverified_items(self.downstream, H.under_aliases(self.promotions_by_stage, self.stage_aliases))

    @cached_property
    def workspace_items(self) -> DataFrame:
        return W.workspace_items(self.scans, self.landed.listing("workspace_item_docs"))

    @cached_property
    def repository_keys(self) -> DataFrame:
        return W.repository_keys(self.scans, self.landed.listing("repo_item_docs"))

    @cached_property
    def arrivals(self) -> DataFrame:
        """When the items that each commit changes reached Test and Prod."""
        items = W.repository_items(self.scans, self.landed.listing("repo_item_docs"))
        return R.arrivals(R.changed_items(self.commit_items, items), self.deployments)

    @cached_property
    def assessment(self) -> DataFrame:
        return A.assess(self.git_status, self.unverified, self.last_promotion, self.last_commits,
                        self.lookback_days)
