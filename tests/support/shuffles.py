"""Inspect the columns and row counts that a job shuffles."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import physical_plan


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]",
        physical_plan(df, "formatted"),
        re.MULTILINE,
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@contextmanager
def computed_frames(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written or checkpointed inside the block."""
    dataframe_class = type(spark.range(0))
    captured_dfs = []

    def make_spy(original):
        def spy(df):
            captured_dfs.append(df.select("*"))
            return original(df)

        return spy

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_class, "checkpoint", make_spy(dataframe_class.checkpoint)
        )
        patch.setattr(
            dataframe_class, "write", property(make_spy(dataframe_class.write.fget))
        )
        yield captured_dfs


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total shuffle write records across its stages."""
    sc = df.sparkSession.sparkContext
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        df.toArrow()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def count_shuffles_with_column(column: str, dfs: list[DataFrame]) -> int:
    """Count the shuffles that include `column` across the physical plans of `dfs`."""
    return sum(column in columns for df in dfs for columns in get_shuffled_columns(df))
