"""The decorator, result type and helpers shared by all batch jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame, SparkSession

from tardiline import files
from tardiline.operators.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """A job's main output table, read back from storage, and its run metrics.

    `has_failures` is set when the job continued after a partial failure.
    """

    table: DataFrame
    report: dict[str, object]
    has_failures: bool = False


Options = ParamSpec("Options")
Job = Callable[Concatenate[SparkSession, str, str, Options], Outcome]


def job(run: Job[Options]) -> Job[Options]:
    """Wrap a function that takes a session, a source directory and an output directory as a job.

    Scratch tables are deleted when the job ends, and its report is logged and written to
    `<output>/<name>_report.json`. Jobs write only under the output directory, so several can share one.
    """

    @wraps(run)
    def run_and_report(
        spark: SparkSession,
        source: str,
        output: str,
        *args: Options.args,
        **kwargs: Options.kwargs,
    ) -> Outcome:
        with scratch_scope(spark):
            result = run(spark, source, output, *args, **kwargs)
        files.write_json(spark, get_report_path(output, run), result.report)
        log.info("%s: %s", run.__name__, result.report)
        return result

    return run_and_report


def get_report_path(output: str, run: Callable) -> str:
    """Return the path of a job's JSON report."""
    return f"{output}/{run.__name__}_report.json"


def count_by(df: DataFrame, column: str) -> dict[str, int]:
    """Return the row count for each value of a low-cardinality column."""
    return dict(df.groupBy(column).count().collect())
