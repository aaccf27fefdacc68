"""Java helper classes, compiled on first use by the Janino compiler bundled with Spark."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, SparkSession

from featureworks.cluster import once_per_application, write_archive

_HELPER_CLASSES = ("FolderReader", "MaskCutter", "PhotoDecoder")


def create_helper(spark: SparkSession, class_name: str):
    """Instantiate a Java helper class and make the class available to executors."""
    return _load_helper_classes(spark)[class_name].newInstance()


def call_java_function(spark: SparkSession, function, *args: Column) -> Column:
    """Apply a column function created by a Java helper to the given columns."""
    return Column(
        function.apply(spark._jvm.PythonUtils.toSeq([arg._jc for arg in args]))
    )


@once_per_application
def _load_helper_classes(spark: SparkSession) -> dict:
    classes, class_files = {}, {}
    for name in _HELPER_CLASSES:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(resources.files(__package__).joinpath(f"{name}.java").read_text())
        class_files |= {
            f"{class_name.replace('.', '/')}.class": bytecode
            for class_name, bytecode in compiler.getBytecodes().items()
        }
        classes[name] = compiler.getClassLoader().loadClass(f"featureworks.{name}")
    spark._jsc.addJar(write_archive(spark, class_files, "jar"))
    return classes
