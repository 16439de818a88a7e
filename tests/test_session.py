"""Test releasing unused driver resources after jobs finish."""

from yearloom import session


def test_release_unused_resources_shrinks_heap_and_restores_jvm_option(spark):
    jvm = spark.sparkContext._jvm
    bean_class = jvm.Class.forName("com.sun.management.HotSpotDiagnosticMXBean")
    diagnostic_bean = jvm.java.lang.management.ManagementFactory.getPlatformMXBean(
        bean_class
    )
    original_ratio = diagnostic_bean.getVMOption("MaxHeapFreeRatio").getValue()
    runtime = jvm.Runtime.getRuntime()
    large_list = jvm.java.util.ArrayList(1 << 28)
    heap_before = runtime.totalMemory()
    large_list.trimToSize()
    session.release_unused_resources(spark)
    assert (
        runtime.totalMemory() < heap_before
        and diagnostic_bean.getVMOption("MaxHeapFreeRatio").getValue() == original_ratio
    )
