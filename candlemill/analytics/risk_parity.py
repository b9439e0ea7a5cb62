"""Risk parity weights, at which all watchlist members contribute equally to its volatility.

Let X hold the members' centred returns as unit-norm rows, and shrink the correlations toward
zero: ``C = (1 - s) X X' + s I``. Risk contributions are equal when ``y * (C y) = 1``. Given the
portfolio's daily returns ``z = sqrt(1 - s) X' y``, each member's ``y`` solves an independent
quadratic. Newton's method therefore solves for ``z``, which has one entry per day. This requires
only sums over the members and avoids building a member-by-member matrix.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.returns import (
    MIN_STDDEV,
    compute_log_returns,
    build_return_series,
)
from candlemill.analytics.watchlists import watchlist_members
from candlemill.functions.periods import in_year_up_to
from candlemill.operators.dense import ArrowRows, day_numbers, to_matrix
from candlemill.operators.fan_out import FanOutJoiner
from candlemill.operators.groups import GROUP_SIZE, find_oversized_groups
from candlemill.settings import PORTFOLIO_TICKERS
from candlemill.sources.scratch import materialize, short_lived_tables

SHRINKAGE = 0.1

_WEIGHT_SCHEMA = "watchlist_id bigint, ticker string, common_days bigint, weight double"
_STATE_SCHEMA = (
    "watchlist_id bigint, shards bigint, days array<int>, z array<double>, step array<double>, "
    "least_error double, steps_taken int, is_done boolean"
)
_SUMS_SCHEMA = "watchlist_id bigint, least_deviation double, sums array<double>"
_MAX_NEWTON_STEPS = 200


def _build_factor_matrix(returns: np.ndarray) -> np.ndarray:
    """Build ``sqrt(1 - s) X`` from a returns matrix with no missing values."""
    centred = returns - returns.mean(axis=1, keepdims=True)
    return (
        np.sqrt(1 - SHRINKAGE)
        * centred
        / np.linalg.norm(centred, axis=1, keepdims=True)
    )


def _solve_exposures(factors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Solve for each member's ``y``, the positive root of ``s y^2 + (factors[i] . z) y = 1``."""
    linear_coeff = factors @ z
    return 2 / (linear_coeff + np.sqrt(linear_coeff**2 + 4 * SHRINKAGE))


def _compute_newton_sums(factors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Sum the members' contributions to the implied ``z`` and the Jacobian into one flat array."""
    y = _solve_exposures(factors, z)
    return np.vstack(
        [y @ factors, (factors.T * (y**2 / (1 + SHRINKAGE * y**2))) @ factors]
    ).ravel()


@dataclass(frozen=True)
class _Newton:
    """Newton solver state for the fixed point ``z``. Halves any step that fails to reduce error."""

    z: np.ndarray
    step: np.ndarray
    least_error: float = np.inf
    steps_taken: int = 0

    @classmethod
    def start(cls, size: int) -> "_Newton":
        return cls(np.zeros(size), np.zeros(size))

    @property
    def trial(self) -> np.ndarray:
        return self.z + self.step

    @property
    def is_done(self) -> bool:
        is_within_tolerance = np.linalg.norm(self.step) <= 1e-10 * (
            1 + np.linalg.norm(self.z)
        )
        return bool(self.steps_taken and is_within_tolerance)

    def advanced(self, sums: np.ndarray) -> "_Newton":
        """Return the next state, given `_compute_newton_sums` over all members at `trial`."""
        if self.steps_taken == _MAX_NEWTON_STEPS:
            raise ArithmeticError("the risk parity weights did not converge")
        implied_z, *jacobian = sums.reshape(-1, len(self.z))
        residual = implied_z - self.trial
        if not (error := np.linalg.norm(residual)) < self.least_error:
            return _Newton(
                self.z, self.step / 2, self.least_error, self.steps_taken + 1
            )
        step = np.linalg.solve(np.eye(len(self.z)) + jacobian, residual)
        return _Newton(self.trial, step, error, self.steps_taken + 1)


def _build_weight_rows(
    members: ArrowRows, common_days: int, weights: np.ndarray
) -> ArrowRows:
    return (
        members.select(["watchlist_id", "ticker"])
        .append_column("common_days", pa.array(np.full(len(weights), common_days)))
        .append_column("weight", pa.array(weights))
    )


def _solve_weights_local(members: pa.Table, min_days: int) -> pa.Table:
    returns = to_matrix(members, "log_return", np.unique(day_numbers(members)))
    returns = returns[:, ~np.isnan(returns).any(axis=0)]
    if returns.shape[1] < min_days or returns.std(axis=1, ddof=1).min() < MIN_STDDEV:
        return _build_weight_rows(members.slice(0, 0), 0, np.empty(0))
    # QR decomposition reduces a small watchlist to at most one unknown per member.
    factors = np.linalg.qr(_build_factor_matrix(returns).T, mode="r").T
    solver = _Newton.start(factors.shape[1])
    while not solver.is_done:
        solver = solver.advanced(_compute_newton_sums(factors, solver.trial))
    weights = _solve_exposures(factors, solver.trial) / returns.std(axis=1)
    return _build_weight_rows(members, returns.shape[1], weights / weights.sum())


def _load_shard(members: pa.Table, state: pa.Table) -> tuple[np.ndarray, _Newton]:
    """Load a shard's returns on the watchlist's common trading days, plus the solver state."""
    trading_days = np.unique(day_numbers(members))
    is_common = np.isin(trading_days, state["days"][0].values)
    return to_matrix(members, "log_return", trading_days)[
        :, is_common
    ], _parse_newton_state(state)


def _parse_newton_state(state: pa.Table) -> _Newton:
    (row,) = state.to_pylist()
    z = np.array(row["z"])
    step = np.array(row["step"])
    return _Newton(z, step, row["least_error"], row["steps_taken"])


def _compute_shard_sums(members: pa.Table, state: pa.Table) -> pa.Table:
    returns, solver = _load_shard(members, state)
    stddevs = returns.std(axis=1, ddof=1)
    sums = _compute_newton_sums(
        _build_factor_matrix(returns[stddevs >= MIN_STDDEV]), solver.trial
    )
    results = {"least_deviation": [stddevs.min()], "sums": [sums]}
    return pa.table({"watchlist_id": state["watchlist_id"], **results})


def _run_newton_step(shards: pa.Table, state: pa.Table) -> pa.Table:
    """Return a watchlist's next solver state, or no rows if any member has constant returns."""
    if not shards.num_rows:
        return state
    if np.min(shards["least_deviation"]) < MIN_STDDEV:
        return state.slice(0, 0)
    solver = _parse_newton_state(state).advanced(
        sum(sums.values.to_numpy() for sums in shards["sums"])
    )
    row = state.to_pylist()[0] | asdict(solver) | {"is_done": solver.is_done}
    return pa.Table.from_pylist([row], state.schema)


def _compute_shard_weights(members: pa.Table, state: pa.Table) -> pa.Table:
    returns, solver = _load_shard(members, state)
    weights = _solve_exposures(
        _build_factor_matrix(returns), solver.trial
    ) / returns.std(axis=1)
    return _build_weight_rows(members, returns.shape[1], weights)


def _solve_weights_distributed(members: DataFrame, min_days: int) -> DataFrame:
    """Solve large watchlists in shards. One Spark job runs a Newton step for all of them."""
    spark = members.sparkSession
    shard_key = ["watchlist_id", "shard"]
    num_shards = F.ceil(F.col(GROUP_SIZE) / PORTFOLIO_TICKERS.of(spark)).alias("shards")
    members = materialize(
        members.withColumn("shard", F.pmod(F.xxhash64("ticker"), num_shards))
    )

    def apply_per_shard(states: DataFrame, func: Callable, schema: str) -> DataFrame:
        shard_states = states.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        shard_states = shard_states.join(
            members.select(*shard_key), shard_key, "left_semi"
        ).groupBy(*shard_key)
        matched_members = members.join(
            states.select("watchlist_id"), "watchlist_id", "left_semi"
        )
        return (
            matched_members.groupBy(*shard_key)
            .cogroup(shard_states)
            .applyInArrow(func, schema)
        )

    zeros = F.array_repeat(F.lit(0.0), F.size("days"))
    initial_states = (
        members.select("watchlist_id", GROUP_SIZE, F.explode("date").alias("date"))
        .groupBy("watchlist_id", GROUP_SIZE, "date")
        .count()
        .filter(F.col("count") == F.col(GROUP_SIZE))
        .groupBy("watchlist_id", num_shards)
        .agg(F.collect_list(F.unix_date("date")).alias("days"))
        .filter(F.size("days") >= min_days)
        .withColumns({"z": zeros, "step": zeros, "least_error": F.lit(np.inf)})
        .withColumns({"steps_taken": F.lit(0), "is_done": F.lit(False)})
    )
    with short_lived_tables(spark) as checkpoint:
        states = checkpoint(initial_states)
        while not (unconverged := states.filter(~F.col("is_done"))).isEmpty():
            sums = checkpoint(
                apply_per_shard(unconverged, _compute_shard_sums, _SUMS_SCHEMA)
            ).groupBy("watchlist_id")
            cogrouped = sums.cogroup(states.groupBy("watchlist_id"))
            states = checkpoint(cogrouped.applyInArrow(_run_newton_step, _STATE_SCHEMA))
        raw_weights = materialize(
            apply_per_shard(states, _compute_shard_weights, _WEIGHT_SCHEMA)
        )
    totals = raw_weights.groupBy("watchlist_id").agg(F.sum("weight").alias("total"))
    joined = raw_weights.join(totals, "watchlist_id")
    return joined.withColumn("weight", F.col("weight") / F.col("total")).drop("total")


def compute_risk_parity_weights(
    bars: DataFrame,
    watchlists: DataFrame,
    as_of: Column,
    min_returns: int = 200,
    min_days: int = 60,
) -> DataFrame:
    """Compute risk parity weights per watchlist from returns in the year up to ``as_of``.

    Only members with at least ``min_returns`` returns are included, and only days on which all of
    them traded are used. A watchlist is dropped if it has fewer than ``min_days`` such days, or if
    any member's returns are constant over them.
    """
    returns = compute_log_returns(bars).filter(in_year_up_to(F.col("date"), as_of))
    series = materialize(
        build_return_series(returns, min_returns).drop("mean", "deviation")
    )
    members = materialize(
        watchlist_members(watchlists).join(series, "ticker", "left_semi")
    )
    max_tickers = PORTFOLIO_TICKERS.of(bars.sparkSession)
    large_watchlists = find_oversized_groups(members, ["watchlist_id"], max_tickers)
    weights = (
        FanOutJoiner(
            members.join(large_watchlists, "watchlist_id", "left_anti"), "ticker"
        )
        .join(series)
        .groupBy("watchlist_id")
        .applyInArrow(
            lambda table: _solve_weights_local(table, min_days), _WEIGHT_SCHEMA
        )
    )
    if large_watchlists.isEmpty():
        return weights
    large_watchlist_members = FanOutJoiner(
        members.join(large_watchlists, "watchlist_id"), "ticker"
    ).join(series)
    return weights.union(_solve_weights_distributed(large_watchlist_members, min_days))
