"""Utilities for creating a SparkSession and sharing it between the steps of a job."""

import gc
import re
import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

# Jobs only force a broadcast after counting the rows. Otherwise they rely on adaptive query execution (AQE) to
# choose join strategies from runtime statistics and to split skewed partitions.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a task write all four scale partitions concurrently instead of sorting its rows by scale.
    MAX_CONCURRENT_WRITERS: "8",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single build generates more classes than fit in the default codegen cache (100 entries).
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_cleanup_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("yearloom").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot choose: the configured value, or else one per core.

    A cluster that is still scaling up has few cores, so Spark's default is the lower bound on clusters.
    """
    for key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        SHUFFLE_PARTITIONS,
    ):
        if configured := spark.conf.get(key, None):
            return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def release_unused_resources(spark: SparkSession) -> None:
    """Release resources held by completed steps to keep memory usage stable in long-running jobs.

    Spark only removes broadcasts and shuffle files after the driver garbage-collects their references, which can
    take half an hour. Even then, the JVM retains over three times the heap in use, and the native allocator retains
    a few hundred MB from JIT-compiling the planner. Both are asked to return free memory to the OS. JVMs that do
    not support this only run garbage collection.

    Garbage collection is also triggered on the executors. Otherwise their heaps would stay at peak size after one
    step and compete for memory with the Python workers of the next.
    """
    if not is_local(spark):
        per_core_df = spark.range(spark.sparkContext.defaultParallelism)
        per_core_df.selectExpr("java_method('java.lang.System', 'gc')").write.format(
            "noop"
        ).mode("append").save()
    gc.collect()
    jvm = spark.sparkContext._jvm
    with _cleanup_lock, ExitStack() as stack:
        with suppress(Py4JError):
            mxbean_class = jvm.Class.forName(
                "com.sun.management.HotSpotDiagnosticMXBean"
            )
            mxbean = jvm.java.lang.management.ManagementFactory.getPlatformMXBean(
                mxbean_class
            )
            min_ratio, max_ratio = (
                mxbean.getVMOption(f"{bound}HeapFreeRatio").getValue()
                for bound in ("Min", "Max")
            )
            mxbean.setVMOption("MaxHeapFreeRatio", min_ratio)
            stack.callback(mxbean.setVMOption, "MaxHeapFreeRatio", max_ratio)
        jvm.System.gc()
    with suppress(Py4JError):
        _run_diagnostic_command(spark, "systemTrimNativeHeap")


def _run_diagnostic_command(spark: SparkSession, command: str) -> None:
    """Run a ``jcmd`` command in the driver JVM. Py4J can only call the MBean server through its interface."""
    jvm = spark.sparkContext._jvm
    args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    args[0], args[1] = (
        jvm.javax.management.ObjectName("com.sun.management:type=DiagnosticCommand"),
        command,
    )
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )


def run_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``step`` concurrently on a small number of independent items, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(
    spark: SparkSession, step: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``step`` in a background thread. On exit, wait for it to finish and propagate any exception."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield future
        future.result()
