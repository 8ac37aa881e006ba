"""Memory management for long-lived Spark sessions that run successive corpus jobs."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tallyline.llm.tasks.heap import release_unused_memory

PLAN_LENGTH_SETTING = "spark.sql.maxPlanStringLength"
_MAX_PLAN_CHARS = 100_000


def limit_plan_string_length(spark: SparkSession) -> None:
    """Cap the length of query plan strings, unless the session already sets a limit.

    Spark retains the plan string of each past query, including large literals in full.
    """
    if spark.conf.get(PLAN_LENGTH_SETTING, None) is None:
        spark.conf.set(PLAN_LENGTH_SETTING, _MAX_PLAN_CHARS)


def release_unused_resources(spark: SparkSession) -> None:
    """Release unreferenced plans, broadcasts and shuffle files.

    Spark only cleans these up after a garbage collection, which it triggers every 30 minutes.
    """
    spark.sparkContext._jvm.System.gc()
    release_unused_memory()
    # Not all JVMs support this command.
    with suppress(Py4JJavaError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    """Return memory freed by the JIT compiler to the OS, like ``jcmd System.trim_native_heap``."""
    jvm = spark.sparkContext._jvm
    gateway = spark.sparkContext._gateway
    arguments = gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot access the MBean server's implementation class, so use its public interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    invoke.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise cleanup waits for a garbage collection. Intended for steps that materialize results.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
