"""binsight: container-fleet analytics on Spark.

Sensor fill readings, container state, truck routes and municipal source
exports are processed as DataFrame / Spark SQL / Structured Streaming jobs.

Layout:
    functions/  Column expressions (parsing, rounding, domain rules, geodesy)
    sources/    table readers, the concatenated-JSON gzip reader, CSV sniffing, sinks
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs taking (spark, tables_dir) and returning a DataFrame
    streaming/  Structured Streaming jobs (lake sinks, keyed state upserts)
"""

__version__ = "0.1.0"
