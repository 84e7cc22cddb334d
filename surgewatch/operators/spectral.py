"""Leading singular component of every candidate group's 0/1 matrix.

B is a group's uncentred 0/1 query x user matrix with m users and nnz ones.

    sigma      largest singular value of B, u its unit left vector (non-negative)
    energy     sigma / sqrt(nnz)        variance = energy^2
    k          floor(m * energy + 1e-9) bot users of a correlated group
    residual_j cells of user j minus (sum of u over j's queries)^2

Groups are decomposed in two ways, chosen per group by its cell count:

* groups with at most `max_task_cells` cells go through
  `groupBy(...).applyInPandas`: small matrices are decomposed exactly through
  the Gram matrix of their smaller side (numpy.linalg.eigh), larger ones with
  restarted Lanczos on sparse products (numpy.add.reduceat), so a task's memory
  follows the group's cells, never its full query x user area;
* larger groups never sit in one task: a Krylov method with three vectors runs
  over all of them at once as joins and sums (see `_distributed_components`).

Where the largest singular value is repeated, every path returns the
projection of the all-ones vector onto the leading singular space.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.functions.columns import join_on
from surgewatch.plans.checkpoints import cut_lineage

GROUP = ["query", "url"]
DEFAULT_MAX_TASK_CELLS = 4_000_000
DEFAULT_DENSE_ENTRIES = 4_000_000
_TIE = 1e-9


def _project_ones(basis: np.ndarray, ones: np.ndarray) -> np.ndarray:
    u = basis @ (basis.T @ ones)
    norm = np.linalg.norm(u)
    if norm < 1e-12:  # all-ones orthogonal to the space: cannot happen for B >= 0
        u = basis[:, 0]
        norm = np.linalg.norm(u)
    u = u / norm
    if u.sum() < 0:
        u = -u
    u[np.abs(u) < 1e-15] = 0.0
    return np.abs(u)


def leading_vector(q_idx: np.ndarray, u_idx: np.ndarray, nq: int, nu: int, dense_entries: int = DEFAULT_DENSE_ENTRIES):
    """Top singular value and unit left vector of the 0/1 matrix with ones at
    (q_idx[i], u_idx[i]). Returns (sigma, u) with u over the nq rows.

    Small matrices (at most `dense_entries` entries) are decomposed exactly
    through the Gram matrix of their smaller side; larger ones with Lanczos
    on sparse products, so memory stays proportional to the cells."""
    if nq * nu <= dense_entries:
        b = np.zeros((nq, nu))
        b[q_idx, u_idx] = 1.0
        if nq <= nu:
            w, vecs = np.linalg.eigh(b @ b.T)
            lam = w[-1]
            top = vecs[:, w >= lam * (1 - _TIE)]
            return float(np.sqrt(max(lam, 0.0))), _project_ones(top, np.ones(nq))
        w, vecs = np.linalg.eigh(b.T @ b)
        lam = w[-1]
        sigma = float(np.sqrt(max(lam, 0.0)))
        right = vecs[:, w >= lam * (1 - _TIE)]
        left, _ = np.linalg.qr((b @ right) / sigma)
        return sigma, _project_ones(left, np.ones(nq))
    return _lanczos(q_idx, u_idx, nq, nu)


def _summed_by(to: np.ndarray, of: np.ndarray, size: int):
    """A function that sums, for each of `size` rows, the entries `of` of a
    vector over the cells whose row is `to`.

    The cells of a row stand together, so numpy adds them pairwise and the
    rounding error hardly grows with their number. Adding one after another, it
    grows in proportion where many cells hold the same value, as in bot rings."""
    order = np.argsort(to, kind="stable")
    present, starts = np.unique(to[order], return_index=True)
    of = of[order]

    def sums(vector: np.ndarray) -> np.ndarray:
        out = np.zeros(size)
        out[present] = np.add.reduceat(vector[of], starts)
        return out

    return sums


def _best_in_basis(alpha: np.ndarray, beta: np.ndarray, tie: float):
    """Factors of the leading vector in a Lanczos basis, and its relative error.

    Where several values are largest, up to `tie`, it is the projection of the
    first basis vector on their vectors: the start holds the right mixture, and
    rounding errors would bring in others."""
    values, vectors = np.linalg.eigh(np.diag(alpha) + np.diag(beta[:-1], 1) + np.diag(beta[:-1], -1))
    top = vectors[:, values >= values[-1] * (1 - tie)]
    return top @ top[0], beta[-1] * abs(vectors[-1, -1]) / values[-1]


def _lanczos(q_idx, u_idx, nq, nu, steps: int = 48, tol: float = 1e-13, restarts: int = 200):
    """Top eigenpair of B B^T by restarted Lanczos with full
    re-orthogonalisation, B applied as two sparse sums. Started from the
    all-ones vector, whose Krylov space holds only its projection on each
    eigenspace, so a repeated top eigenvalue yields that projection.

    With more queries than users it works on B^T B, started from the image of
    the all-ones vector, as groups may have hundreds of queries for each user."""

    per_user, per_query = _summed_by(u_idx, q_idx, nu), _summed_by(q_idx, u_idx, nq)
    wide = nq > nu

    def gram(x):
        return per_user(per_query(x)) if wide else per_query(per_user(x))

    m = min(steps, nq, nu)
    x = np.ones(nq)
    x = per_user(x) if wide else x
    x = x / np.linalg.norm(x)
    theta = 0.0
    for _ in range(restarts):
        basis = np.zeros((m, len(x)))
        alpha = np.zeros(m)
        beta = np.zeros(m)
        basis[0] = x
        for j in range(m):
            w = gram(basis[j])
            alpha[j] = w @ basis[j]
            w = w - basis[: j + 1].T @ (basis[: j + 1] @ w)
            w = w - basis[: j + 1].T @ (basis[: j + 1] @ w)
            beta[j] = np.linalg.norm(w)
            # Below `tol`, so that a start which is nearly right is still improved.
            last = j + 1 == m or beta[j] < 0.1 * tol * alpha[: j + 1].max()
            if last or j % 8 == 7:
                y, error = _best_in_basis(alpha[: j + 1], beta[: j + 1], 10 * tol)
                if last or error < 0.1 * tol:
                    break
            basis[j + 1] = w / beta[j]
        x = basis[: len(y)].T @ y
        x = x / np.linalg.norm(x)
        if x.sum() < 0:
            x = -x
        image = gram(x)
        theta = np.sum(image * x) / np.sum(x * x)  # added pairwise, unlike a dot product
        resid = np.linalg.norm(image - theta * x)
        if resid <= tol * max(theta, 1.0):
            break
    else:
        raise ArithmeticError(f"leading vector of a {nq} x {nu} matrix not found in {restarts} restarts")
    if wide:
        x = per_query(x)
        x = x / np.linalg.norm(x)
    x[np.abs(x) < 1e-15] = 0.0
    return float(np.sqrt(max(theta, 0.0))), np.abs(x)


def _component_schema(cells: DataFrame) -> T.StructType:
    f = {x.name: x for x in cells.schema.fields}
    return T.StructType(
        [
            T.StructField("query", f["query"].dataType),
            T.StructField("url", f["url"].dataType),
            T.StructField("row_query", f["row_query"].dataType),
            T.StructField("u", T.DoubleType()),
            T.StructField("sigma", T.DoubleType()),
        ]
    )


def _local_components(cells: DataFrame, dense_entries: int) -> DataFrame:
    schema = _component_schema(cells)

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        q_idx, q_keys = pd.factorize(pdf["row_query"], sort=True)
        u_idx, u_keys = pd.factorize(pdf["uid"], sort=True)
        sigma, u = leading_vector(q_idx, u_idx, len(q_keys), len(u_keys), dense_entries)
        return pd.DataFrame(
            {
                "query": pdf["query"].iloc[0],
                "url": pdf["url"].iloc[0],
                "row_query": np.asarray(q_keys),
                "u": u,
                "sigma": sigma,
            }
        )

    return cells.select(*GROUP, "uid", "row_query").groupBy(*GROUP).applyInPandas(decompose, schema)


def _best_combination(dots: pd.Series) -> pd.Series:
    """Of all combinations of x, r and p, the unit vector that B B^T stretches
    most. `dots` holds the products of x, r, p with each other and with their
    images; returns the three factors and the stretch."""
    upper = np.triu_indices(3)
    found = []
    for d in dots:
        gram, image = np.zeros((3, 3)), np.zeros((3, 3))
        gram[upper], image[upper] = d[:6], d[6:]
        gram, image = gram + np.triu(gram, 1).T, image + np.triu(image, 1).T
        scale = np.where(np.diag(gram) > 0, 1 / np.sqrt(np.maximum(np.diag(gram), 1e-300)), 0.0)
        sizes, axes = np.linalg.eigh(gram * np.outer(scale, scale))
        axes = axes[:, sizes > 1e-12] / np.sqrt(sizes[sizes > 1e-12])
        axes = scale[:, None] * axes
        stretch, best = np.linalg.eigh(axes.T @ image @ axes)
        factors = axes @ best[:, -1]
        found.append([*(factors * (1 if factors[0] >= 0 else -1)), stretch[-1]])
    return pd.Series(found)


def _distributed_components(cells: DataFrame, tol: float = 1e-11, max_rounds: int = 2000) -> DataFrame:
    """Leading vectors of groups too large for a task, all groups at once.

    Each round multiplies the residual r = B B^T x - lambda x by the matrix, as
    joins and sums, and takes the best combination of x, r and the last step p:
    a Krylov method that keeps three vectors, with a few dozen rounds where
    power iteration takes thousands. Rounds are checkpointed; converged groups
    leave. Starting from ones keeps the projection of ones when the largest
    value is repeated."""
    rows = [*GROUP, "row_query"]
    b = cut_lineage(cells.select(*rows, "uid"))

    def times_matrix(vector: DataFrame, out: str) -> DataFrame:
        per_user = join_on(b, vector, rows).groupBy(*GROUP, "uid").agg(F.sum("u").alias("v"))
        return join_on(b, per_user, [*GROUP, "uid"]).groupBy(*rows).agg(F.sum("v").alias(out))

    product = lambda one, other: F.sum(F.col(one) * F.col(other))
    best = F.pandas_udf(_best_combination, "array<double>")
    start = times_matrix(b.select(*rows).distinct().withColumn("u", F.lit(1.0)), "ax").withColumn("x", F.lit(1.0))
    first = start.groupBy(*GROUP).agg((F.sum("ax") / F.count(F.lit(1))).alias("lam"))
    state = join_on(start, first, GROUP).select(*rows, "x", "ax", F.lit(0.0).alias("p"), F.lit(0.0).alias("ap"), "lam")
    state, found = cut_lineage(state), None
    pairs = [("x", "x"), ("x", "r"), ("x", "p"), ("r", "r"), ("r", "p"), ("p", "p")]
    for _ in range(max_rounds):
        state = state.withColumn("r", F.col("ax") - F.col("lam") * F.col("x"))
        state = join_on(state, times_matrix(state.select(*rows, F.col("r").alias("u")), "ar"), rows)
        dots = F.array(*[product(i, j) for i, j in pairs], *[product(i, f"a{j}") for i, j in pairs])
        step = state.groupBy(*GROUP).agg(dots.alias("d"), F.max("lam").alias("was"))
        step = step.select(*GROUP, best("d").alias("c"), (F.sqrt(F.col("d")[3] / F.col("d")[0]) <= tol * F.col("was")).alias("done"))
        moved = lambda r, p: F.col("c")[1] * F.col(r) + F.col("c")[2] * F.col(p)
        state = join_on(state, step, GROUP).select(
            *rows,
            (F.col("c")[0] * F.col("x") + moved("r", "p")).alias("x"),
            (F.col("c")[0] * F.col("ax") + moved("ar", "ap")).alias("ax"),
            moved("r", "p").alias("p"), moved("ar", "ap").alias("ap"), F.col("c")[3].alias("lam"), "done",
        )
        state = cut_lineage(state)
        done = state.filter("done").select(*rows, F.col("x").alias("u"), F.sqrt("lam").alias("sigma"))
        if not done.isEmpty():
            found = done if found is None else found.unionByName(done)
        state = state.filter("not done").drop("done")
        if state.isEmpty():
            return done if found is None else found
    raise ArithmeticError(f"leading vectors of {state.select(*GROUP).distinct().count()} groups not found in {max_rounds} rounds")


def group_shapes(cells: DataFrame) -> DataFrame:
    """nnz, n_users and n_queries per group."""
    return cells.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("long").alias("nnz"),
        F.count_distinct("uid").cast("long").alias("n_users"),
        F.count_distinct("row_query").cast("long").alias("n_queries"),
    )


def leading_loadings(
    cells: DataFrame,
    max_task_cells: int = DEFAULT_MAX_TASK_CELLS,
    dense_entries: int = DEFAULT_DENSE_ENTRIES,
) -> DataFrame:
    """Unit leading left vector of every group of `cells`
    (query, url, uid, row_query): query, url, row_query, u, sigma."""
    sizes = cut_lineage(cells.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("nnz")))
    small = join_on(cells, sizes.filter(F.col("nnz") <= max_task_cells).select(*GROUP), GROUP, "left_semi")
    loads = _local_components(small, dense_entries)
    if sizes.filter(F.col("nnz") > max_task_cells).limit(1).count() > 0:
        large = join_on(cells, sizes.filter(F.col("nnz") > max_task_cells).select(*GROUP), GROUP, "left_semi")
        loads = loads.unionByName(_distributed_components(large))
    return loads


def component_summary(cells: DataFrame, loadings: DataFrame) -> DataFrame:
    """sigma, energy, variance and shape per decomposed group."""
    sig = loadings.groupBy(*GROUP).agg(F.max("sigma").alias("sigma"))
    return join_on(group_shapes(cells), sig, GROUP).select(
        *GROUP,
        "sigma",
        (F.col("sigma") / F.sqrt("nnz")).alias("energy"),
        (F.col("sigma") * F.col("sigma") / F.col("nnz")).alias("variance"),
        "nnz",
        "n_users",
        "n_queries",
    )


def leading_components(
    cells: DataFrame,
    max_task_cells: int = DEFAULT_MAX_TASK_CELLS,
    dense_entries: int = DEFAULT_DENSE_ENTRIES,
) -> tuple[DataFrame, DataFrame]:
    """Decompose every group of `cells` (query, url, uid, row_query).

    Returns (components, loadings):
      components: query, url, sigma, energy, variance, nnz, n_users, n_queries
      loadings:   query, url, row_query, u, sigma
    """
    loads = leading_loadings(cells, max_task_cells, dense_entries)
    return component_summary(cells, loads), loads


def correlated_groups(components: DataFrame, min_variance: float) -> DataFrame:
    """Groups whose leading component explains strictly more than min_variance,
    with their bot count k = floor(n_users * energy + 1e-9)."""
    return components.filter(F.col("variance") > F.lit(float(min_variance))).withColumn(
        "k", F.floor(F.col("n_users") * F.col("energy") + F.lit(1e-9)).cast("long")
    )


def user_residuals(cells: DataFrame, loadings: DataFrame) -> DataFrame:
    """Each user's squared distance from the group's leading direction:
    cells of the user minus (sum of u over the user's queries)^2.
    Output: query, url, uid, residual (never below 0)."""
    joined = join_on(cells.select(*GROUP, "uid", "row_query"), loadings, GROUP + ["row_query"])
    return joined.groupBy(*GROUP, "uid").agg(
        F.greatest(F.lit(0.0), F.count(F.lit(1)) - F.pow(F.sum("u"), 2)).alias("residual")
    )


DEFAULT_HOT_TIE = 200_000


def rank_within(rows: DataFrame, keys, order: str, out: str, hot: bool) -> DataFrame:
    """Adds `out`, the 1-based rank of `order` (unique within a key) inside
    each key. Small keys use a window; hot ones are range-partitioned on
    (keys, order) so one key spreads over many tasks, ranked locally and
    shifted by the sizes of the earlier partitions of the same key."""
    if not hot:
        w = Window.partitionBy(*keys).orderBy(order)
        return rows.withColumn(out, F.row_number().over(w))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling and partition ids from placement, so the
    # ranged rows are materialised once and both uses below read the same copy.
    ranged = cut_lineage(rows.repartitionByRange(parts, *keys, order).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(order))
    )
    sizes = ranged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = join_on(local, offsets, list(keys) + ["_pid"])
    return ranked.withColumn(out, F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off")


def _rank_in_ties(rows: DataFrame, keys, hot: bool) -> DataFrame:
    return rank_within(rows, keys, "uid", "tie_rank", hot)


def select_bot_users(residuals: DataFrame, correlated: DataFrame, hot_tie: int = DEFAULT_HOT_TIE) -> DataFrame:
    """The k users nearest the leading component in each correlated group.

    Residuals are rounded to 9 decimals, so users with equal query sets tie
    exactly; ties go to the smaller uid. Users are first counted per distinct
    rounded residual (a partial aggregation), which gives every tie set the
    number of users ranked before it from a window over tie sets only. Only
    the uid order inside a tie set needs the users themselves: a tie set of
    more than `hot_tie` users (a large bot ring) is ranked with a range sort
    across tasks instead of one window partition.
    Output: query, url, uid, rank, residual.
    """
    keys = GROUP + ["rr"]
    r = join_on(residuals, correlated.select(*GROUP, "k"), GROUP).withColumn("rr", F.round("residual", 9))
    ties = r.groupBy(*keys, "k").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*GROUP).orderBy("rr").rowsBetween(Window.unboundedPreceding, -1)
    ties = ties.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0))).filter(F.col("before") < F.col("k"))
    cand = join_on(r.drop("k"), ties.select(*keys, "k", "before", "n"), keys)
    ranked = _rank_in_ties(cand.filter(F.col("n") <= hot_tie), keys, hot=False)
    if ties.filter(F.col("n") > hot_tie).limit(1).count() > 0:
        ranked = ranked.unionByName(_rank_in_ties(cand.filter(F.col("n") > hot_tie), keys, hot=True))
    ranked = ranked.withColumn("rank", (F.col("before") + F.col("tie_rank")).cast("int"))
    return ranked.filter(F.col("rank") <= F.col("k")).select(*GROUP, "uid", "rank", "residual")


def top_bot_queries(cells: DataFrame, bots: DataFrame, correlated: DataFrame, n: int = 100) -> DataFrame:
    """Per correlated group, up to n queries ranked by the selected users'
    submits (descending, then query key), reporting the whole group's submits.
    Output: query, url, row_query, rank, bot_submits, group_submits.
    """
    group_cells = join_on(cells, correlated.select(*GROUP), GROUP, "left_semi")
    flagged = join_on(group_cells, bots.select(*GROUP, "uid").withColumn("_bot", F.lit(True)), GROUP + ["uid"], "left")
    sums = flagged.groupBy(*GROUP, "row_query").agg(
        F.sum(F.when(F.col("_bot"), F.col("submits")).otherwise(F.lit(0))).cast("long").alias("bot_submits"),
        F.sum("submits").cast("long").alias("group_submits"),
    )
    w = Window.partitionBy(*GROUP).orderBy(F.col("bot_submits").desc(), F.col("row_query").asc())
    return (
        sums.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select(*GROUP, "row_query", "rank", "bot_submits", "group_submits")
    )
