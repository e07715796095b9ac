"""Temporary changes to the shared Spark session."""

from contextlib import contextmanager
from threading import Event, Thread
from unittest.mock import patch
from uuid import uuid4

from tillhouse.operators import joins


@contextmanager
def changed_settings(spark, values: dict):
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_of_large_tables(spark):
    """Make small tables take the paths of large ones: split files, no broadcast joins, salted keys and tiles."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxPartitionBytes": 30_000,
        "spark.sql.files.openCostInBytes": 5_000,
    }
    small_limits = patch.multiple(
        joins, SAMPLE_FRACTION=0.5, ROWS_PER_SLICE=10, TILE_SIDE=4
    )
    with changed_settings(spark, settings), small_limits:
        yield


@contextmanager
def recorded_stages(spark):
    """Gives a list that, when the block ends, holds Spark's record of every attempt at a stage run inside it."""
    context = spark.sparkContext
    group = uuid4().hex
    stages = []
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield stages
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    no_quantiles = context._gateway.new_array(context._jvm.double, 0)
    planned = {
        stage
        for job in tracker.getJobIdsForGroup(group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # In a long session Spark soon forgets the stages that it skipped.
    for stage in filter(tracker.getStageInfo, planned):
        attempts = (
            context._jsc.sc()
            .statusStore()
            .stageData(stage, False, None, False, no_quantiles)
        )
        stages += [attempts.apply(index) for index in range(attempts.size())]


@contextmanager
def recorded_plans(spark):
    """Gives a list that, when the block ends, holds the physical plan of every query run meanwhile."""
    bus = spark.sparkContext._jsc.sc().listenerBus()
    history = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def latest() -> int:
        bus.waitUntilEmpty()
        return (
            history.executionsList().last().executionId()
            if history.executionsCount()
            else -1
        )

    before = latest()
    yield plans
    plans += [
        history.execution(number).get().physicalPlanDescription()
        for number in range(before + 1, latest() + 1)
    ]


@contextmanager
def losing_shuffle_output(spark):
    """Have Spark forget the output of each new shuffle once, as soon as it has any."""
    context = spark.sparkContext._jsc.sc()
    finished = Event()
    tracker = context.env().mapOutputTracker()
    pending = set()

    def forget(newest: int) -> None:
        while not finished.wait(0.002):
            pending.update(
                fresh := list(
                    filter(tracker.containsShuffle, range(newest + 1, newest + 20))
                )
            )
            newest = max([newest, *fresh])
            for number in sorted(pending):
                status = tracker.shuffleStatuses().get(number)
                if status.isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor(context.env().executorId())
                    pending.remove(number)

    saboteur = Thread(target=forget, args=[context.newShuffleId()])
    saboteur.start()
    try:
        yield
    finally:
        finished.set()
        saboteur.join()
