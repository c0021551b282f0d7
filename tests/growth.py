"""Helpers for scalability tests: generate deliveries of a given size and capture Spark stage metrics."""

from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from tests.deliveries import DeliveryBuilder, day


def build_uniform_delivery(folder: Path, num_orders: int) -> DeliveryBuilder:
    """Build synthetic single-line orders, evenly distributed over 50 days and ``num_orders // 10`` customers."""
    builder = DeliveryBuilder(folder)
    builder.store(1)
    for product_id in range(1, 6):
        builder.product(product_id)
    for customer_id in range(1, num_orders // 10 + 1):
        builder.customer(customer_id)
    for i in range(num_orders):
        builder.sale(day(i % 50), product_id=1 + i % 5, customer_id=1 + i // 10)
    return builder


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the status store metrics of the stages it executed."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return [
        stage
        for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
        if stage.numCompleteTasks()
    ]
