"""Per-session principal component analysis (PCA) of neuron responses."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    pandas_udf,
    var_samp,
)

from spikeyard.functions.vectors import vector_sum
from spikeyard.operators.keyed import count_by, lookup, union_by_name
from spikeyard.operators.responses import (
    build_response_arrays,
    responses,
    filter_timed_trials,
    to_trial_matrix,
)
from spikeyard.runtime import (
    materialize,
    materialize_with_count,
    repartition_across_cores,
)

# Maximum responses per session to decompose directly in one task (32 MB as a dense matrix).
MAX_DIRECT_RESPONSES = 4_000_000
# Iteration stops when |Cv - variance v| is within this fraction of the largest variance for every
# requested component v of the covariance C. This also bounds the distance to a true eigenvalue.
RESIDUAL_TOLERANCE = 1e-6

_N_OVERSAMPLES = 13
_EPSILON = 1e-14
_LOADINGS_SCHEMA = (
    "session_id string, component int, n_neurons long, n_trials long, variance double, "
    "total_variance double, neuron_id long, loading double"
)


def component_loadings(
    neurons: DataFrame,
    trials: DataFrame,
    n_components: int,
    direct_responses: int = MAX_DIRECT_RESPONSES,
) -> DataFrame:
    """Compute the loading and variance per session, leading principal component and neuron.

    The solver is chosen by session size and does not affect the result. Sessions that fit in one
    task use a direct SVD. Sessions with few neurons or few trials accumulate a Gram matrix of the
    smaller dimension, slice by slice. All others use subspace iteration, in which no task holds
    more than a few values per neuron or trial.
    """
    timed_trials = filter_timed_trials(trials)
    large_sessions, n_large = materialize_with_count(
        count_by(neurons, ["session_id"], "n_neurons")
        .join(count_by(timed_trials, ["session_id"], "n_trials"), "session_id")
        .where(f"n_trials > {direct_responses} / n_neurons")
    )
    small_arrays = build_response_arrays(
        neurons,
        timed_trials.join(large_sessions, "session_id", "left_anti"),
        "trial_id",
    )
    results = [
        repartition_across_cores(small_arrays, "session_id")
        .groupBy("session_id")
        .applyInArrow(
            lambda session: _decompose_session(session, n_components), _LOADINGS_SCHEMA
        )
    ]
    if n_large:
        gram_fits = expr(f"pow(least(n_neurons, n_trials), 2) <= {direct_responses}")
        gram_solver = partial(_compute_gram_loadings, slice_responses=direct_responses)
        for condition, solver in (
            (gram_fits, gram_solver),
            (~gram_fits, _compute_iterative_loadings),
        ):
            sessions = large_sessions.where(condition & (col("n_trials") > 1))
            if not sessions.isEmpty():
                session_trials = timed_trials.join(sessions, "session_id")
                cells = responses(
                    neurons, session_trials, "trial_id", "n_neurons", "n_trials"
                )
                cells = cells.select(
                    *sessions.columns, "neuron_id", "trial_id", "response"
                )
                results.append(solver(materialize(cells), n_components))
    return (
        _normalize_signs(
            materialize(union_by_name(results).where("total_variance > 0"))
        )
        .withColumn("explained_share", expr("variance / total_variance"))
        .drop("total_variance")
    )


def _normalize_signs(loadings: DataFrame) -> DataFrame:
    """Flip signs so each component's loadings have a positive sum. Tiny hash weights break ties."""
    component_key = ["session_id", "component"]
    weighted_sum = f"sum(loading * (1 + xxhash64(neuron_id) / {2.0**72}D))"
    signs = loadings.groupBy(*component_key).agg(
        expr(f"IF({weighted_sum} < 0, -1, 1) AS sign")
    )
    with_sign = lookup(loadings, signs, component_key)
    return with_sign.withColumn("loading", expr("loading * sign")).drop("sign")


def _compute_gram_loadings(
    cells: DataFrame, n_components: int, slice_responses: int
) -> DataFrame:
    """Compute loadings from the Gram matrix of the smaller (`short`) axis, neurons or trials."""
    session_cols = ["session_id", "n_neurons", "n_trials"]
    means = cells.groupBy("neuron_id").agg(avg("response").alias("mean"))
    centred = lookup(cells, means, ["neuron_id"]).selectExpr(
        *session_cols,
        "IF(n_neurons <= n_trials, neuron_id, trial_id) AS short",
        "IF(n_neurons <= n_trials, trial_id, neuron_id) AS long",
        "(response - mean) / sqrt(n_trials - 1) AS value",
        f"pmod(xxhash64(long), ceil(n_neurons * n_trials / {slice_responses})) AS slice",
    )
    key_schema = "session_id string, n_neurons long, n_trials long, short long"
    gram_entries = (
        repartition_across_cores(centred, *session_cols, "slice")
        .groupBy(*session_cols, "slice")
        .applyInArrow(_compute_partial_gram, f"{key_schema}, long long, value double")
        .groupBy(*session_cols, "short", "long")
        .agg(F.sum("value").alias("value"))
    )
    eigenvectors = materialize(
        gram_entries.groupBy(*session_cols).applyInArrow(
            lambda gram: _compute_top_eigenvectors(gram, n_components),
            f"{key_schema}, component int, variance double, total_variance double, loading double",
        )
    )
    direct_loadings = eigenvectors.where("n_neurons <= n_trials").withColumnRenamed(
        "short", "neuron_id"
    )
    projected_loadings = (
        lookup(
            centred,
            eigenvectors.where("n_neurons > n_trials"),
            [*session_cols, "short"],
        )
        .groupBy(
            *session_cols,
            "component",
            "variance",
            "total_variance",
            expr("long AS neuron_id"),
        )
        .agg(
            expr("nvl(try_divide(sum(value * loading), sqrt(variance)), 0) AS loading")
        )
    )
    return direct_loadings.unionByName(projected_loadings)


def _to_dense_matrix(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    row_ids, row_indices = np.unique(cells["short"], return_inverse=True)
    col_ids, col_indices = np.unique(cells["long"], return_inverse=True)
    matrix = np.zeros((len(row_ids), len(col_ids)))
    matrix[row_indices, col_indices] = cells["value"]
    return row_ids, matrix


def _build_session_table(cells: pa.Table, **columns: np.ndarray) -> pa.Table:
    n_rows = len(columns["short"])
    session_cols = ("session_id", "n_neurons", "n_trials")
    return pa.table(
        {name: pa.repeat(cells[name][0], n_rows) for name in session_cols} | columns
    )


def _compute_partial_gram(cells: pa.Table) -> pa.Table:
    ids, matrix = _to_dense_matrix(cells)
    pairs = {"short": ids.repeat(len(ids)), "long": np.tile(ids, len(ids))}
    return _build_session_table(cells, **pairs, value=(matrix @ matrix.T).ravel())


def _compute_top_eigenvectors(gram_entries: pa.Table, n_components: int) -> pa.Table:
    ids, gram = _to_dense_matrix(gram_entries)
    top_k = min(n_components, gram_entries["n_neurons"][0].as_py())
    variances, eigenvectors = np.linalg.eigh(
        np.pad(gram, (0, max(top_k - len(ids), 0)))
    )
    variances = np.where(variances > _EPSILON * variances[-1], variances, 0)
    ranks = np.arange(1, top_k + 1, dtype=np.int32)
    return _build_session_table(
        gram_entries,
        short=np.tile(ids, top_k),
        component=ranks.repeat(len(ids)),
        variance=variances[-ranks].repeat(len(ids)),
        total_variance=np.full(top_k * len(ids), gram.trace()),
        loading=eigenvectors[: len(ids), -ranks].T.ravel(),
    )


def _decompose_session(session: pa.Table, n_components: int) -> pa.Table:
    neurons, counts = to_trial_matrix(session, "response")
    n_neurons, n_trials = counts.shape
    centred = (counts - counts.mean(axis=1, keepdims=True)) / np.sqrt(
        max(n_trials - 1, 1)
    )
    # Zero-pad so a session with fewer trials than components gets the rest with variance 0.
    vectors, singular_values, _ = np.linalg.svd(
        np.pad(centred, [(0, 0), (0, n_components)]), False
    )
    vectors = vectors.T[:n_components]
    ranks = np.arange(len(vectors), dtype=np.int32).repeat(n_neurons)
    return pa.table(
        {
            "session_id": pa.repeat(session["session_id"][0], len(ranks)),
            "component": ranks + 1,
            "n_neurons": np.full(len(ranks), n_neurons),
            "n_trials": np.full(len(ranks), n_trials),
            "variance": singular_values[ranks] ** 2,
            "total_variance": np.full(len(ranks), (centred**2).sum()),
            "neuron_id": np.tile(neurons["neuron_id"], len(vectors)),
            "loading": vectors.ravel(),
        }
    )


def _compute_iterative_loadings(cells: DataFrame, n_components: int) -> DataFrame:
    """Compute loadings by subspace iteration. `cells` has one row per neuron and trial."""
    neuron_variances = materialize(
        cells.groupBy("session_id", "n_trials", "neuron_id").agg(
            var_samp("response").alias("variance")
        )
    )
    sessions = neuron_variances.groupBy("session_id", "n_trials").agg(
        count("*").alias("n_neurons"), F.sum("variance").alias("total_variance")
    )
    ranks = f"sequence(1, int(least({n_components}, n_neurons)))"
    return (
        lookup(
            _run_subspace_iteration(cells, neuron_variances, n_components),
            sessions,
            ["session_id"],
        )
        .selectExpr("*", f"explode({ranks}) AS component")
        .selectExpr(
            "*",
            "variances[component - 1] AS variance",
            "vector[component - 1] AS loading",
        )
        .drop("vector", "variances")
    )


def _run_subspace_iteration(
    cells: DataFrame, neurons: DataFrame, n_components: int
) -> DataFrame:
    """Repeatedly multiply a random basis by the covariance until `RESIDUAL_TOLERANCE` is met."""
    n_vectors = n_components + _N_OVERSAMPLES
    random_vector = (
        f"transform(sequence(1, {n_vectors}), i -> xxhash64(neuron_id, i) / {2.0**63})"
    )
    dot_product = "aggregate(zip_with(vector, axis, (a, b) -> a * b), 0D, (total, v) -> total + v)"
    keys = ["session_id", "neuron_id"]
    basis = neurons.selectExpr(*keys, f"{random_vector} AS vector")
    product = materialize(_multiply_by_covariance(cells, basis, n_vectors))
    while True:
        basis = lookup(
            product, materialize(_compute_spectrum(product, n_vectors)), ["session_id"]
        ).selectExpr(
            *keys, f"transform(rotation, axis -> {dot_product}) AS vector", "variances"
        )
        product = materialize(_multiply_by_covariance(cells, basis, n_vectors))
        if _has_converged(basis, product, n_components):
            return basis


def _multiply_by_covariance(
    cells: DataFrame, basis: DataFrame, n_vectors: int
) -> DataFrame:
    """Multiply the basis by the covariance via per-trial scores, without forming the matrix."""
    weighted_sum = partial(vector_sum, "vector", n_vectors)
    trial_key = ["session_id", "trial_id"]
    scores = (
        lookup(cells, basis.select("neuron_id", "vector"), ["neuron_id"])
        .groupBy(*trial_key, "n_trials")
        .agg(weighted_sum("response").alias("vector"))
    )
    means = scores.groupBy("session_id").agg(weighted_sum("1 / n_trials").alias("mean"))
    centred = lookup(scores, means, ["session_id"]).selectExpr(
        *trial_key,
        "zip_with(vector, mean, (score, centre) -> score - centre) AS vector",
    )
    return (
        lookup(cells, centred, trial_key)
        .groupBy("session_id", "neuron_id")
        .agg(weighted_sum("response / (n_trials - 1)").alias("vector"))
    )


def _compute_spectrum(vectors: DataFrame, n_vectors: int) -> DataFrame:
    """Compute the vectors' singular values and orthonormalizing `rotation` for each session."""

    @pandas_udf("variances array<double>, rotation array<array<double>>")
    def diagonalize(grams: pd.Series) -> pd.DataFrame:
        eigvals, eigvecs = np.linalg.eigh(
            np.stack(grams).reshape(-1, n_vectors, n_vectors)
        )
        eigvals = eigvals[:, ::-1]
        eigvecs = eigvecs[:, :, ::-1].swapaxes(1, 2)
        is_nonzero = eigvals > _EPSILON * eigvals[:, :1]
        norms = np.sqrt(np.where(is_nonzero, eigvals, np.inf))
        variances = np.where(is_nonzero, norms, 0)
        rotations = eigvecs / norms[:, :, None]
        return pd.DataFrame(
            {"variances": variances.tolist(), "rotation": rotations.tolist()}
        )

    outer_product = "flatten(transform(vector, a -> transform(vector, b -> a * b)))"
    return (
        vectors.selectExpr(
            "session_id", f"posexplode({outer_product}) AS (position, product)"
        )
        .groupBy("session_id", "position")
        .agg(F.sum("product").alias("product"))
        .groupBy("session_id")
        .agg(
            expr("sort_array(collect_list(struct(position, product))).product AS gram")
        )
        .select("session_id", diagonalize("gram").alias("spectrum"))
        .select("session_id", "spectrum.*")
    )


def _has_converged(basis: DataFrame, product: DataFrame, n_components: int) -> bool:
    joined = basis.join(
        product.withColumnRenamed("vector", "image"), ["session_id", "neuron_id"]
    )
    residual = "sqrt(sum(pow(image[k] - variances[k] * vector[k], 2)))"
    return (
        joined.withColumn("k", explode(lit(list(range(n_components)))))
        .groupBy("session_id", "k")
        .agg(
            expr(
                f"{residual} > {RESIDUAL_TOLERANCE} * max(variances[0]) AS is_unsettled"
            )
        )
        .where("is_unsettled")
        .isEmpty()
    )
