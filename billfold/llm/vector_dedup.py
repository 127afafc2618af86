"""Link embeddings of equal label that point nearly the same way, with product quantisation.

Unit vectors go to inverted lists, one for each label and nearest coarse centre.  A list
stores its members' residuals as one code per subspace.  A vector looks into every list that
may hold a partner: a partner lies within a known distance, so a list is
left out only if the plane between the two centres is farther away than that.  Distances to
the codes come from lookup tables; a member's own coding error is added to the limit, so no
partner is lost.  What remains is compared by exact cosine in double precision.

Equal vectors count once and carry their number.  A list's members and the vectors that look
into it are both split into blocks, a task compares one block with another, and it reports sums and one link per vector, never the pairs.  Vectors that are NULL, zero,
of unusual length or with NULL or non-finite components, and those without a label, link
with nothing.  Rows with the same id count as one vector in the components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.occurrences import stars
from billfold.llm.vectors import centres, dimension, matrix, nearest, sample, squares, usable
from billfold.operators.graph import connected_components, ensure_checkpoint_dir

#: Vectors that the centres and codes are fitted on, vectors for each coarse centre, most centres.
SAMPLE, LIST_ROWS, LISTS = 20_000, 4_000, 1_024
#: Subspaces, codes in each, and members of a list and vectors looking into it that one task compares.
SUBSPACES, CODES, BLOCK, ASKING = 8, 256, 4_096, 16_384


def link_vectors(df: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per row of ``df``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``."""
    ensure_checkpoint_dir(df.sparkSession)
    size = dimension(df, vector)
    rows = df.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    good = rows.where(usable("vector", size) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    kinds = good.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    n = kinds.count()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    points = sample(kinds, "vector", SAMPLE, size)
    points /= np.linalg.norm(points, axis=1)[:, None]
    coarse = centres(points, min(LISTS, ceil(n / LIST_ROWS)))
    parts = np.array_split(np.arange(size), min(SUBSPACES, size))
    residuals = points - coarse[nearest(points, coarse)]
    codes = [centres(residuals[:, p], CODES) for p in parts]
    reach = sqrt(2 - 2 * cosine) + 1e-6
    between = np.sqrt(squares(coarse, coarse))

    def lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = matrix(batch.column(0), size)
            unit /= np.linalg.norm(unit, axis=1)[:, None]
            far = squares(unit, coarse)
            own = far.argmin(axis=1)
            gap = far - far[np.arange(len(own)), own][:, None]
            probes = gap <= 2 * reach * between[own]
            yield pa.record_batch([*batch.columns[1:], batch.column(0), pa.array(own), pa.array([np.flatnonzero(p) for p in probes], pa.list_(pa.int64()))], ["label", "first", "copies", "vector", "own", "probes"])

    kind = kinds.schema["label"].dataType.simpleString()
    element = kinds.schema["vector"].dataType.simpleString()
    listed = kinds.select("vector", "label", "first", "copies").mapInArrow(lists, f"label {kind}, first bigint, copies bigint, vector {element}, own bigint, probes array<bigint>").checkpoint()
    place = ["label", "list"]
    stored = listed.withColumnRenamed("own", "list")
    looking = listed.withColumn("list", F.explode("probes"))
    blocks = stored.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = blocks.join(looking.groupBy(*place).agg(F.ceil(F.count("*") / ASKING).alias("askers")), place)

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(number) - 1))

    columns = [*place, "block", "asker", "first", "copies", "vector"]
    members = stored.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("first"), "blocks")).withColumn("asker", every("askers")).select(*columns, F.lit(True).alias("member"))
    asking = looking.join(blocks, place).withColumn("asker", F.pmod(F.xxhash64("first"), "askers")).withColumn("block", every("blocks")).select(*columns, F.lit(False).alias("member"))

    def compare(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        vectors, ids, copies = matrix(table["vector"], size), table["first"].to_numpy(), table["copies"].to_numpy()
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        centre = coarse[table["list"][0].as_py()]
        stored, own, weight = unit[member], ids[member], copies[member]
        rest = stored - centre
        code = [nearest(rest[:, p], c) for p, c in zip(parts, codes, strict=True)]
        error = np.sqrt(sum(((rest[:, p] - c[k]) ** 2).sum(axis=1) for p, c, k in zip(parts, codes, code, strict=True)))
        limit = (reach + error) ** 2 + 1e-9
        asks, names = unit[~member], ids[~member]
        found: list[tuple[np.ndarray, ...]] = []
        for a in range(0, len(asks), 512):
            part = asks[a : a + 512]
            tables = [squares(part[:, p] - centre[p], c) for p, c in zip(parts, codes, strict=True)]
            far = sum(t[:, k] for t, k in zip(tables, code, strict=True))
            q, m = np.nonzero(far <= limit)
            links = ((part[q] * stored[m]).sum(axis=1) >= cosine) & (names[a + q] != own[m])
            q, m = q[links], m[links]
            # One sum and one link per vector leave the task, whatever the number of pairs.
            counts = np.bincount(q, weight[m], len(part)).astype(np.int64)
            u, v = stars(names[a + q], own[m])
            found += [(names[a : a + 512][counts > 0],) * 2 + (counts[counts > 0],), (u, v, np.zeros(len(u), np.int64))]
        u, v, links = (np.concatenate(x) for x in zip((np.empty(0, np.int64),) * 3, *found, strict=True))
        return pa.table({"u": u, "v": v, "links": links})

    pairs = members.unionByName(asking).groupBy(*place, "block", "asker").applyInArrow(compare, "u bigint, v bigint, links bigint").checkpoint()
    counts = pairs.groupBy(F.col("u").alias("first")).agg(F.sum("links").alias("links"))
    edges = pairs.select("u", "v").where("u != v").distinct()
    joined = connected_components(edges.select(F.col("u").alias("k")).union(edges.select("v")).distinct(), edges)
    found = kinds.join(counts, "first", "left").join(joined.withColumnRenamed("k", "first"), "first", "left")
    found = found.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    marked = rows.join(found, ["label", "vector"], "left")
    component = F.coalesce("component", "vec_id")
    return marked.select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: how many others it links with, and the smallest id that links reach."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
