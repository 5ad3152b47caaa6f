"""Decode images from a binary column in the executor JVMs. Spark's built-in image source can only read files."""

from __future__ import annotations

import functools
import io
import zipfile
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession

from pixelfold import runtime, storage


def decode_image(content: Column) -> Column:
    """Decode file bytes to an image struct, or null if Java's image readers reject them. Evaluated only once."""
    return Column(
        _compile_decoder(SparkSession.active().sparkContext).applyTo(content._jc)
    )


@functools.lru_cache(maxsize=1)
def _compile_decoder(context: SparkContext):
    """Compile the decoder and distribute it to the executors. Uses Spark's bundled Janino, so no JDK is needed."""
    spark = SparkSession.active()
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__).joinpath("ImageDecoder.java").read_text()
    )
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(class_name.replace(".", "/") + ".class", bytes(bytecode))
    jar_path = runtime.new_temp_location(spark, "decoder") + ".jar"
    storage.write_bytes(spark, jar_path, jar_buffer.getvalue())
    context._jsc.addJar(storage.to_uri(spark, jar_path))
    return compiler.getClassLoader().loadClass("pixelfold.ImageDecoder").newInstance()
