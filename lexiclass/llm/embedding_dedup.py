"""Near copies among embeddings, by small-world graphs per shard.

Vectors are compared within their label. Each label is dealt into shards of
bounded size with one graph each, and every shard's vectors are searched in the
graphs of all shards. Samples of the searches are held against all comparisons;
beams widen until enough true links are found. Every link is then verified by
its cosine, and links are united to components.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.components import connected_components
from lexiclass.llm.small_world import SmallWorld
from lexiclass.llm.storage import stored

SHARD_ROWS = 16_384
AUDITED = 64
# Searches run in single precision; this much below the threshold they still report.
SLACK = 1e-5


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def audited_pairs(graph: SmallWorld, nodes: np.ndarray, queries: np.ndarray, least: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked ``(query, node)`` places, searched with widening beams until the audit passes.

    ``nodes`` are the graph's unit vectors in their own order.
    """
    drawn = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    true = (queries[drawn] @ nodes.T >= least).sum()
    beam = 32
    while (graph.within(queries[drawn], least, beam)[0].size < recall * true) and beam < len(nodes):
        beam *= 2
    query, node = graph.within(queries, least - SLACK, beam)
    kept = np.concatenate([np.einsum("nd,nd->n", queries[query[at: at + 65_536]], nodes[node[at: at + 65_536]])
                           for at in range(0, max(1, len(query)), 65_536)]) >= least
    return query[kept], node[kept]


def build_shards(vectors: DataFrame) -> DataFrame:
    """One row per shard with its ids, copies, vectors and graph, from ``vec_id, label, size, embedding, copies``."""
    counts = vectors.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = vectors.join(counts, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("long"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        own = np.array(rows["embedding"].tolist(), np.float64)
        return pd.DataFrame({"label": [key[0]], "size": [key[1]], "shard": [key[2]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                             "copies": [rows["copies"].to_numpy(np.int64).tobytes()], "vectors": [own.tobytes()],
                             "graph": [pickle.dumps(SmallWorld(unit(own)))]})

    label = dict(vectors.dtypes)["label"]
    return dealt.groupBy("label", "size", "shard").applyInPandas(
        build, f"label {label}, size int, shard long, ids binary, copies binary, vectors binary, graph binary")


def shard_links(shards: DataFrame, least: float, recall: float) -> DataFrame:
    """``a, b, copies_a, copies_b`` with ``a < b`` for all linked vectors; each pair of shards is searched both ways."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for row in frame.itertuples(index=False):
                ids, copies = ([np.frombuffer(b, np.int64) for b in pair] for pair in ((row.ids, row.other_ids), (row.copies, row.other_copies)))
                one, other = (unit(np.frombuffer(b, np.float64).reshape(-1, row.size)) for b in (row.vectors, row.other_vectors))
                query, node = audited_pairs(pickle.loads(row.graph), one, other, least, recall)
                pairs = [np.stack([node, query], axis=1)]
                if row.shard != row.other_shard:
                    query, node = audited_pairs(pickle.loads(row.other_graph), other, one, least, recall)
                    pairs.append(np.stack([query, node], axis=1))
                else:
                    pairs = [np.sort(pairs[0][node != query], axis=1)]
                left, right = np.unique(np.concatenate(pairs), axis=0).T
                a, b, n, m = ids[0][left], ids[1][right], copies[0][left], copies[1][right]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b),
                                    "copies_a": np.where(a < b, n, m), "copies_b": np.where(a < b, m, n)})

    columns = ["shard", "ids", "copies", "vectors", "graph"]
    others = shards.select("label", "size", *[F.col(c).alias(f"other_{c}") for c in columns])
    pairs = shards.join(others, ["label", "size"]).where("shard <= other_shard").drop("label")
    return pairs.mapInPandas(search, "a long, b long, copies_a long, copies_b long")


def near_vectors(embeddings: DataFrame, least: float = 0.93, recall: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and their cosine reaches ``least``.
    Null labels, vectors that are null, empty or zero or that hold null or
    non-finite components, and vectors of different length link with nothing.
    Equal vectors enter the graphs once and count as links of each other.
    """
    own = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    largest = F.aggregate("embedding", F.lit(0.0), lambda most, x: F.when(x.isNull() | most.isNull(), None).otherwise(F.greatest(most, F.abs(x))))
    usable = F.col("label").isNotNull() & (largest > 0) & (largest < float("inf"))
    usable_rows = own.where(usable)
    distinct = stored(usable_rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                      .withColumn("size", F.size("embedding")), "distinct-vectors")
    links = stored(shard_links(stored(build_shards(distinct), "vector-shards"), least, recall), "vector-links")
    ends = links.select(F.col("a").alias("node"), F.col("copies_b").alias("n")).unionByName(links.select(F.col("b").alias("node"), F.col("copies_a").alias("n")))
    degrees = ends.groupBy("node").agg(F.sum("n").alias("others"))
    classes = distinct.select("label", "embedding", F.col("vec_id").alias("first_id"), "copies")
    found = (usable_rows.join(classes, ["label", "embedding"]).select(F.col("vec_id").alias("found_id"), "first_id", "copies")
             .join(degrees, F.col("first_id") == F.col("node"), "left").drop("node")
             .join(connected_components(links.select("a", "b")), F.col("first_id") == F.col("node"), "left")
             .select("found_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
             .distinct())
    out = own.select("vec_id").join(found, F.col("vec_id") == F.col("found_id"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      (component == F.col("vec_id")).alias("kept"))
