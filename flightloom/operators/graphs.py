"""PageRank and shortest paths on a directed graph given as distinct edges between bigint node ids.

The edges stay partitioned on the executors throughout.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.workspace import materialize

SOURCES_PER_MASK = 64
GMRES_STEPS_PER_RESTART = 40


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute PageRank (`node`, `score`) for edges (`source`, `target`, `weight`). Dangling nodes teleport uniformly.

    Scores are proportional to the solution of `visits = 1 + damping * inflow(visits)`. GMRES converges in far fewer
    iterations than the power method. Each iteration is one job without a shuffle: the edges are partitioned by target
    and cached, and one value per node is broadcast. The nodes must therefore come from a set of bounded size, such
    as the 65,341 cells of a map grid. `edges` should be materialized, so that a lost partition is cheap to recompute.
    """
    spark = edges.sparkSession
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("node"))
    nodes = np.sort(endpoints.distinct().toArrow()["node"].to_numpy())
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    share = (damping * F.col("weight") / F.col("outflow")).alias("share")
    flows = (
        edges.join(outflow, "source")
        .select("source", "target", share)
        .repartition("target")
        .persist()
    )

    def subtract_inflow(visits: np.ndarray) -> np.ndarray:
        ranks = F.broadcast(
            spark.createDataFrame(pa.table({"source": nodes, "visits": visits}))
        )
        inflow = (
            flows.join(ranks, "source")
            .groupBy("target")
            .agg(F.expr("sum(share * visits) AS amount"))
            .toArrow()
        )
        return visits - np.bincount(
            np.searchsorted(nodes, inflow["target"]), inflow["amount"], len(nodes)
        )

    try:
        visits = _solve_gmres(subtract_inflow, np.ones(len(nodes)), tolerance)
    finally:
        flows.unpersist()
    return spark.createDataFrame(
        pa.table({"node": nodes, "score": visits / visits.sum()})
    )


def hop_counts(edges: DataFrame) -> DataFrame:
    """Return `source`, `target` and the shortest path length in `hops` for each reachable pair of distinct nodes.

    Runs a breadth-first search from all sources at once. Each node tracks the sources that have reached it in `seen`
    bitmasks, so one row and one `bit_or` advance 64 searches along an edge, and messages to a high-degree node are
    combined before the shuffle.
    """
    edges = materialize(edges.select(F.col("source").alias("node"), "target"))
    node_bit = F.expr(f"shiftleft(1L, pmod(node, {SOURCES_PER_MASK}))")
    mask_base = F.col("node") - F.pmod("node", F.lit(SOURCES_PER_MASK))
    state = (
        edges.select("node")
        .distinct()
        .withColumns({"base": mask_base, "seen": node_bit, "fresh": node_bit})
    )

    seen = F.bit_or("seen")
    frontier = F.bit_or("fresh")
    levels = []
    for hops in count(1):
        messages = (
            state.filter("fresh != 0")
            .join(edges, "node")
            .select("target", "base", F.lit(0), "fresh")
        )
        state = materialize(
            state.withColumn("fresh", F.lit(0))
            .union(messages)
            .groupBy("node", "base")
            .agg(
                seen.bitwiseOR(frontier).alias("seen"),
                frontier.bitwiseAND(F.bitwise_not(seen)).alias("fresh"),
            )
        )
        levels.append(state.filter("fresh != 0").withColumn("hops", F.lit(hops)))
        if levels[-1].isEmpty():
            break

    set_bits = F.filter(
        F.lit(list(range(SOURCES_PER_MASK))), lambda bit: F.bit_get("fresh", bit) == 1
    )
    reached = reduce(DataFrame.union, levels).withColumn("bit", F.explode(set_bits))
    return reached.select(
        (F.col("base") + F.col("bit")).alias("source"),
        F.col("node").alias("target"),
        "hops",
    )


def _solve_gmres(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve the linear system `matvec(x) = rhs` using restarted GMRES (Saad and Schultz, 1986)."""
    solution = np.zeros_like(rhs)
    residual = rhs
    abs_tolerance = tolerance * np.linalg.norm(rhs)
    while (residual_norm := np.linalg.norm(residual)) > abs_tolerance:
        basis = [residual / residual_norm]
        hessenberg = np.zeros((GMRES_STEPS_PER_RESTART + 1, GMRES_STEPS_PER_RESTART))
        projected_rhs = np.append(residual_norm, np.zeros(GMRES_STEPS_PER_RESTART))
        for step in range(GMRES_STEPS_PER_RESTART):
            krylov_vector = matvec(basis[step])
            for row, basis_vector in enumerate(basis):
                hessenberg[row, step] = krylov_vector @ basis_vector
                krylov_vector = krylov_vector - hessenberg[row, step] * basis_vector
            hessenberg[step + 1, step] = norm = np.linalg.norm(krylov_vector)
            basis.append(krylov_vector / (norm or 1))
            coefficients = np.linalg.lstsq(hessenberg[:, : step + 1], projected_rhs)[0]
            projected_residual = (
                projected_rhs - hessenberg[:, : step + 1] @ coefficients
            )[: step + 2]
            if np.linalg.norm(projected_residual) <= abs_tolerance:
                break
        solution = solution + coefficients @ basis[:-1]
        residual = projected_residual @ basis
    return solution
