"""Solve the linear systems behind random walks: PageRank and absorbing Markov chains.

Each iteration propagates values only a few links along a chain of pages, so chains are eliminated
first: low-degree states are substituted into their neighbours' equations, a constant fraction of
them per pass. The reduced system is solved by restarted GMRES (Saad and Schultz, 1986). Links and
vectors stay in DataFrames regardless of size, and only dot products are collected to the driver.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.frames import union_all
from shoptrail.storage.scratch import materialize

_TOLERANCE = 1e-13
# Chains of up to this many states are short enough for the iterative solver.
_SMALL_SYSTEM_STATES = 16
_TRANSITIONS_PER_STEP = 4
_FIRST_CYCLE_STEPS = 32
_MAX_CYCLE_STEPS = 4096
# Below this relative norm, an orthogonalized vector is dominated by rounding error.
_BREAKDOWN_TOLERANCE = 1e-7
_ENTRY_KEY = ("state", "system")


def solve_markov_system(weights: DataFrame, constants: DataFrame) -> DataFrame:
    """Solve ``x[state] = constant[state] + sum(weight * x[other])`` for each system.

    ``weights`` has one row per (state, other) with its weight, and must describe a random walk that
    terminates with probability 1. ``constants`` has one row per (state, system) with its value.
    States and systems are strings. The result has the columns of ``constants`` and omits entries
    that are exactly 0.
    """
    # Variable terms set the ``other`` column; constant terms set ``system`` instead.
    rhs = constants.where("value != 0").selectExpr(*_ENTRY_KEY, "value AS weight")
    terms = materialize(union_all([weights.select("state", "other", "weight"), rhs]))
    eliminated = []
    while (
        equations := _select_pivot_equations(terms, seed=len(eliminated))
    ) is not None:
        eliminated.append(equations)
        terms = materialize(_substitute(terms, equations))

    solution = _solve_iteratively(*_split_links_and_constants(terms))
    for equations in reversed(eliminated):
        links, rhs = _split_links_and_constants(equations)
        solution = materialize(_sum_vectors(solution, rhs, _propagate(links, solution)))
    return solution.where("value != 0")


def _select_pivot_equations(terms: DataFrame, seed: int) -> DataFrame | None:
    """Select non-adjacent states that can be eliminated without increasing the link count.

    Returns their equations, each solved for its state, or None if there are too few candidates.
    """
    links = terms.where("state != other")
    endpoints = [
        terms.selectExpr(
            "state",
            "int(state != other) AS outgoing",
            "if(state = other, weight, 0) AS loop",
        ),
        links.selectExpr("other AS state", "1 AS incoming"),
    ]
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("incoming", "outgoing", "loop")
    ]
    is_candidate = F.expr("incoming * outgoing <= incoming + outgoing")
    states = materialize(union_all(endpoints).groupBy("state").agg(*sums))
    num_candidates, num_states = states.agg(
        F.count_if(is_candidate), F.count("*")
    ).first()
    if num_candidates <= min(_SMALL_SYSTEM_STATES, num_states / 2):
        return None

    # When two candidates are adjacent, defer the one with the larger hash to a later pass.
    candidates = states.where(is_candidate).select("state", "loop")
    tiebreakers = (
        F.expr(f"struct(xxhash64({seed}, {col}), {col} AS name)")
        for col in ("state", "other")
    )
    deferred = (
        links.join(candidates, "state", "left_semi")
        .join(candidates.withColumnRenamed("state", "other"), "other", "left_semi")
        .select(F.greatest(*tiebreakers)["name"].alias("state"))
    )
    pivots = terms.where("NOT state <=> other").join(
        candidates.join(deferred, "state", "anti"), "state"
    )
    return materialize(
        pivots.selectExpr(*_ENTRY_KEY, "other", "weight / (1 - loop) AS weight")
    )


def _substitute(terms: DataFrame, equations: DataFrame) -> DataFrame:
    """Eliminate the pivot states by substituting their equations into the remaining terms."""
    remaining = terms.join(equations, "state", "left_anti")
    substituted = remaining.selectExpr("state", "other AS via", "weight AS share").join(
        equations.withColumnRenamed("state", "via"), "via"
    )
    # A state whose only term is a self-loop has value 0, so drop links to it as well.
    active_states = (
        remaining.where("NOT state <=> other").selectExpr("state AS other").distinct()
    )
    retained = [
        remaining.where("other IS NULL"),
        remaining.join(active_states, "other", "left_semi"),
    ]
    return (
        union_all(
            [*retained, substituted.withColumn("weight", F.expr("share * weight"))]
        )
        .groupBy("state", "other", "system")
        .agg(F.sum("weight").alias("weight"))
    )


def _solve_iteratively(links: DataFrame, constants: DataFrame) -> DataFrame:
    """Solve ``x = rhs + step(x)`` by restarted GMRES, where a step applies several transitions."""
    if links.isEmpty():
        return constants
    rhs = constants
    for _ in range(_TRANSITIONS_PER_STEP - 1):
        rhs = _sum_vectors(constants, _propagate(links, rhs))
    solution = rhs = materialize(rhs)

    steps = _FIRST_CYCLE_STEPS
    prev_norm = float("inf")
    while steps <= _MAX_CYCLE_STEPS:
        negated = solution.withColumn("value", -F.col("value"))
        residual = materialize(_sum_vectors(rhs, _apply_step(links, solution), negated))
        residual_norm = _l2_norm(residual)
        tol = _TOLERANCE * _l2_norm(solution)
        if residual_norm <= tol:
            return solution
        if residual_norm > prev_norm / 2:
            steps *= 2
        solution = materialize(
            _sum_vectors(
                solution, _run_gmres_cycle(links, residual, residual_norm, tol, steps)
            )
        )
        prev_norm = residual_norm
    raise ArithmeticError(
        f"the walk has not settled: its residual is still {prev_norm:g}"
    )


def _run_gmres_cycle(
    links: DataFrame, residual: DataFrame, residual_norm: float, tol: float, steps: int
) -> DataFrame:
    """Run one GMRES cycle. Each row stores its component of every basis vector in one array."""
    basis = residual.select(
        *_ENTRY_KEY, F.array(F.col("value") / residual_norm).alias("basis")
    )
    gram = np.zeros((steps, steps))
    hessenberg = np.zeros((steps + 1, steps))
    for dim in range(1, steps + 1):
        last_vector = F.element_at("basis", -1)
        next_vector = _apply_step(
            links, basis.select(*_ENTRY_KEY, last_vector.alias("value"))
        )
        padded_basis = F.coalesce("basis", F.array_repeat(F.lit(0.0), dim)).alias(
            "basis"
        )
        entries = basis.join(next_vector, list(_ENTRY_KEY), "full")
        entries = materialize(
            entries.select(
                *_ENTRY_KEY, padded_basis, F.zeroifnull("value").alias("value")
            )
        )
        dot_products = (
            entries.select("*", F.posexplode(F.array_append("basis", F.col("value"))))
            .groupBy("pos")
            .agg(F.sum(F.col("col") * last_vector), F.expr("sum(col * value)"))
        )
        _, last_dots, next_dots = np.array(sorted(dot_products.collect())).T

        # Project with the computed Gram matrix to correct for orthogonality lost to rounding.
        gram[dim - 1, :dim] = gram[:dim, dim - 1] = last_dots[:dim]
        projection = np.linalg.solve(gram[:dim, :dim], next_dots[:dim])
        orthogonal_norm = sqrt(max(0.0, next_dots[dim] - projection @ next_dots[:dim]))
        hessenberg[: dim + 1, dim - 1] = *projection, orthogonal_norm
        system_matrix = np.eye(dim + 1, dim) - hessenberg[: dim + 1, :dim]
        rhs = residual_norm * np.eye(dim + 1)[0]
        coeffs = np.linalg.lstsq(system_matrix, rhs, rcond=None)[0]
        is_breakdown = orthogonal_norm <= _BREAKDOWN_TOLERANCE * sqrt(next_dots[dim])
        if is_breakdown or np.linalg.norm(system_matrix @ coeffs - rhs) <= tol / 2:
            break
        direction = (F.col("value") - _linear_combination(projection)) / orthogonal_norm
        basis = entries.select(
            *_ENTRY_KEY, F.array_append("basis", direction).alias("basis")
        )
    return entries.select(*_ENTRY_KEY, _linear_combination(coeffs).alias("value"))


def _linear_combination(coeffs: np.ndarray) -> Column:
    literals = ", ".join(f"{coeff!r}D" for coeff in coeffs.tolist())
    products = f"zip_with(basis, array({literals}), (part, share) -> part * share)"
    return F.expr(f"aggregate({products}, 0D, (total, part) -> total + part)")


def _split_links_and_constants(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    links = terms.where("other IS NOT NULL").select("state", "other", "weight")
    return links, terms.where("other IS NULL").selectExpr(
        *_ENTRY_KEY, "weight AS value"
    )


def _propagate(links: DataFrame, vector: DataFrame) -> DataFrame:
    """Return each link's contribution to the matrix-vector product, before aggregation."""
    joined_df = links.join(vector.withColumnRenamed("state", "other"), "other")
    return joined_df.selectExpr(*_ENTRY_KEY, "weight * value AS value")


def _apply_step(links: DataFrame, vector: DataFrame) -> DataFrame:
    for _ in range(_TRANSITIONS_PER_STEP):
        vector = _sum_vectors(_propagate(links, vector))
    return vector


def _sum_vectors(*vectors: DataFrame) -> DataFrame:
    return union_all(vectors).groupBy(*_ENTRY_KEY).agg(F.sum("value").alias("value"))


def _l2_norm(vector: DataFrame) -> float:
    return vector.selectExpr("sqrt(zeroifnull(sum(value * value)))").first()[0]
