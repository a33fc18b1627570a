"""The full pipeline: load orders, order items and products in sequence, stopping at the first failure."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, lit, try_element_at

from quayside.datasets import SHOP_NAMES
from quayside.operators.validation import Bounds
from quayside.plans.ingest import IngestJob, run_job
from quayside.plans.load import WriteMode, summarize_error
from quayside.session import run_concurrently
from quayside.storage.log import Record, RecordLog

logger = logging.getLogger(__name__)

COUNTERS = (
    "rows_read",
    "rows_rejected",
    "rows_valid",
    "rows_kept",
    "duplicates_removed",
)

# For a shop that never updates items and always sends a full catalogue snapshot. Only the orders table is read back.
MIXED_MODES = {
    "orders": WriteMode.MERGE,
    "order_items": WriteMode.APPEND,
    "products": WriteMode.OVERWRITE,
}

_OUTCOME_SCHEMA = (
    "steps array<struct<step: int, job_name: string, dataset: string, mode: string, status: string, "
    "counts: map<string, bigint>, warnings: array<string>, error: string>>, finished_at timestamp"
)


class RunFailed(RuntimeError):
    """A dataset could not be loaded."""


class _UpstreamFailed(Exception):
    """Aborts a concurrently running job when an upstream job has failed."""


def build_lake_job(
    lake: str, dataset_type: str, ending: str = ".csv", **options: Any
) -> IngestJob:
    """Build the job that loads ``<lake>/raw/<dataset>/*<ending>`` into ``<lake>/processed/<dataset>``."""
    defaults = {
        "job_name": f"load_{dataset_type}",
        "source_path": f"{lake}/raw/{dataset_type}/*{ending}",
        "target_path": f"{lake}/processed/{dataset_type}",
        "rejected_path": f"{lake}/rejected/{dataset_type}",
    }
    return IngestJob(dataset_type=dataset_type, **{**defaults, **options})


def build_lake_jobs(
    lake: str,
    modes: Mapping[str, WriteMode] | None = None,
    bounds: Mapping[str, Sequence[Bounds]] | None = None,
    **options: Any,
) -> list[IngestJob]:
    """Call ``build_lake_job`` for each shop dataset with its ``bounds``. Datasets not in ``modes`` default to merge."""
    return [
        build_lake_job(
            lake,
            name,
            mode=(modes or {}).get(name, WriteMode.MERGE),
            bounds=(bounds or {}).get(name, ()),
            **options,
        )
        for name in SHOP_NAMES
    ]


def run_all(
    spark: SparkSession,
    jobs: Sequence[IngestJob],
    outcomes_path: str,
    read_concurrently: bool = False,
) -> Record:
    """Run each job after the previous one succeeds, then record and return the overall outcome.

    The outcome's ``status`` is ``succeeded`` or ``failed``, and ``failed_dataset`` names the dataset that failed.
    Commits made before a failure are not rolled back, and a rerun completes the remaining work.

    With ``read_concurrently``, all jobs read their files in parallel and wait for the upstream job only before writing
    rejects and committing. This shortens the run, but wastes work if a job fails.
    """
    futures = [Future() for _ in jobs]

    def run_step(index: int) -> None:
        def upstream_succeeded() -> bool:
            return not index or futures[index - 1].result()["status"] == "succeeded"

        result = (
            _try_run_job(spark, jobs[index], upstream_succeeded)
            if read_concurrently or upstream_succeeded()
            else None
        )
        futures[index].set_result(
            result if upstream_succeeded() else {"status": "not_run"}
        )

    if read_concurrently:
        run_concurrently(
            spark, *[partial(run_step, index) for index in range(len(jobs))]
        )
    else:
        for index in range(len(jobs)):
            run_step(index)

    steps = [
        {
            "step": number,
            "job_name": job.job_name,
            "dataset": job.dataset_type,
            "mode": job.mode,
            **future.result(),
        }
        for number, (job, future) in enumerate(zip(jobs, futures, strict=True), start=1)
    ]
    failed_dataset = next(
        (step["dataset"] for step in steps if step["status"] == "failed"), None
    )
    outcome = {
        "status": "failed" if failed_dataset else "succeeded",
        "failed_dataset": failed_dataset,
        "finished_at": datetime.now(UTC).isoformat(),
        "steps": steps,
    }
    return {"attempt": RecordLog(spark, outcomes_path).append(outcome), **outcome}


def raise_if_failed(outcome: Record) -> None:
    """Raise ``RunFailed`` if any step failed, for callers that must stop on failure."""
    for step in outcome["steps"]:
        if step["status"] == "failed":
            raise RunFailed(
                f"run {outcome['attempt']} could not load {step['dataset']}: {step['error']}"
            )


def _try_run_job(
    spark: SparkSession, job: IngestJob, upstream_succeeded: Callable[[], bool]
) -> Record | None:
    def wait_for_upstream() -> None:
        if not upstream_succeeded():
            raise _UpstreamFailed

    try:
        report = run_job(spark, job, [wait_for_upstream])
    except _UpstreamFailed:
        return None
    except Exception as error:
        logger.exception("loading %s failed", job.dataset_type)
        return {"status": "failed", "error": summarize_error(error)}
    return {"status": "succeeded", "counts": report.counts, "warnings": report.warnings}


def read_step_outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Return one row per recorded attempt and dataset, with its status, counters, warnings and error."""
    steps_df = (
        RecordLog(spark, outcomes_path)
        .read(_OUTCOME_SCHEMA)
        .select("number", "finished_at", inline("steps"))
    )
    counters = [
        coalesce(try_element_at("counts", lit(name)), lit(0)).alias(name)
        for name in COUNTERS
    ]
    attempt = col("number").alias("attempt")
    return steps_df.select(
        attempt,
        "step",
        "dataset",
        "mode",
        "status",
        *counters,
        "warnings",
        "error",
        "finished_at",
    )
