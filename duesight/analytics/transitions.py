"""Probability that further calls lead to a promise to pay, estimated from disposition transitions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duesight.operators.relational import aggregate, with_columns
from duesight.operators.sequences import SkewAwareWindow, find_hot_keys

_TOLERANCE = 1e-13


def count_call_transitions(calls: DataFrame, loans: DataFrame) -> DataFrame:
    """Count disposition transitions between consecutive classified calls to ``loans``.

    ``next_disposition`` and ``next_promises`` are null for a loan's last call.
    """
    call_key = ["loanmstid", "createddate", "queue_id", "disposition", "is_ptp_source"]
    distinct_calls = with_columns(
        aggregate(calls, call_key, copies="count(*)"),
        step="struct(createddate, isnull(queue_id), queue_id, disposition, is_ptp_source)",
    )
    window = SkewAwareWindow(
        ["loanmstid"], "createddate", find_hot_keys(calls, ["loanmstid"]), ["step"]
    )
    # A group of n duplicate calls contributes n - 1 self-transitions.
    transitions = window.after(distinct_calls, next=("min", "step")).selectExpr(
        "loanmstid",
        "disposition",
        """stack(2, next.disposition, next.is_ptp_source = 1, 1L,
                    disposition, is_ptp_source = 1, copies - 1)
           AS (next_disposition, next_promises, calls)""",
    )
    transition_key = ["disposition", "next_disposition", "next_promises"]
    per_loan = aggregate(
        transitions.filter("calls > 0"),
        ["loanmstid", *transition_key],
        calls="sum(calls)",
    )
    return aggregate(
        per_loan.join(loans, "loanmstid", "left_semi"),
        transition_key,
        calls="sum(calls)",
    )


def compute_promise_probabilities(calls: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute, per disposition, the probability that a promise to pay follows before calling stops.

    Calls are modelled as an absorbing Markov chain that ends at a promise or the loan's last call.
    Spark counts the transitions, and the driver solves a sparse linear system with one equation per
    disposition. Dispositions come from the vocabulary, so the system's size is independent of call volume.
    """
    transitions = count_call_transitions(calls, loans).toArrow()
    labels = pc.unique(transitions["disposition"]).sort()
    source, target = (
        pc.index_in(transitions[column], labels).fill_null(-1).to_numpy()
        for column in ("disposition", "next_disposition")
    )
    counts = transitions["calls"].to_numpy()
    is_promise = transitions["next_promises"].fill_null(False).to_numpy()

    def sum_by_label(weights: np.ndarray | int) -> np.ndarray:
        return np.bincount(source, counts * weights, len(labels))

    totals, promised, ended = (
        sum_by_label(mask).astype(np.int64) for mask in (1, is_promise, target < 0)
    )
    is_transient = (target >= 0) & ~is_promise
    probabilities = solve_sparse(
        lambda x: x - sum_by_label(is_transient * x[target]) / totals, promised / totals
    )
    result = {
        "disposition": labels,
        "calls": totals,
        "promised_next": promised,
        "ended": ended,
        "promise_chance": np.clip(probabilities, promised / totals, 1.0),
    }
    return calls.sparkSession.createDataFrame(pa.table(result))


def solve_sparse(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for ``x``, where ``matvec`` is an invertible linear operator.

    Uses GMRES (Saad and Schultz, 1986). Fixed-point iteration would need as many passes as a loan
    has calls, which can be millions for a loan that is stuck in the dialler.
    """
    basis, basis_images = np.empty((2, 0, len(rhs)))
    coefficients, direction = np.empty(0), rhs
    for _ in range(len(rhs)):
        if np.linalg.norm(
            rhs - coefficients @ basis_images
        ) <= _TOLERANCE * np.linalg.norm(coefficients):
            break
        for _ in range(2):
            direction = direction - (basis @ direction) @ basis
        if not (norm := np.linalg.norm(direction)):
            break
        basis = np.vstack([basis, direction / norm])
        direction = matvec(basis[-1])
        basis_images = np.vstack([basis_images, direction])
        coefficients = np.linalg.lstsq(basis_images.T, rhs)[0]
    return coefficients @ basis
