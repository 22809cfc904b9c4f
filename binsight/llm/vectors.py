"""Tables of vectors as both searches read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A query is every row whose id is a multiple of this.
QUERY_EVERY = 50


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def distinct_vectors(rows: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Split (vec_id, vector) into distinct vectors and the ids that matter.

    The first table has vec (the smallest id of the vector's rows) and vector.
    The second has vec and vec_id for the k + 1 smallest ids of each vector: no
    result needs more, since equal vectors rank by id and a query leaves out
    one. Very many copies of a vector so take part as one.
    """
    first = Window.partitionBy("vector").orderBy("vec_id")
    ranked = rows.withColumn("copy", F.row_number().over(first)).filter(F.col("copy") <= k + 1)
    named = ranked.withColumn("vec", F.min("vec_id").over(Window.partitionBy("vector")))
    return named.filter("copy = 1").select("vec", "vector"), named.select("vec", "vec_id")


def nearest_ids(found: DataFrame, copies: DataFrame, queries: DataFrame, k: int, by: str = "score") -> DataFrame:
    """The k best rows per query from ``found`` (query, vec, score), with copies, without the query itself.

    ``by`` is what ranks them, highest first; ties go to the smaller vec_id.
    ``queries`` has query_id and query, the id its vector goes by.
    """
    best = Window.partitionBy("query_id").orderBy(F.expr(by).desc(), "vec_id")
    return (
        queries.join(found, "query").join(copies, "vec").filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
