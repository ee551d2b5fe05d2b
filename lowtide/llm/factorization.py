"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse features."""

import math
from dataclasses import dataclass

import numpy as np

from lowtide.llm.words import counts_to_offsets, concat_ranges

_MIN_BATCH_ROWS, _STEPS, _PASSES = 32, 800, 8
_WEIGHT_RATE, _FACTOR_RATE = 1.0, 0.1
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.4, 20.0
# Damp the initial learning rate and offset the penalty schedule by a few epochs so rare features do not overfit.
_CAUTION, _HEAD_START = 3.0, 4
# Features that occur in fewer rows than this get much stronger regularization on their factors.
_RARE_FEATURE_ROWS = 20
# Features with a large linear weight are the likeliest to interact, so their factors get noise and a lower penalty.
_FACTOR_SPREAD, _NUDGE, _RELIEF = 0.02, 0.5, 10


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` is stored in the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @classmethod
    def stacked(cls, matrices: list["SparseRows"]) -> "SparseRows":
        """Stack the matrices vertically."""
        arrays = zip(
            *(
                (matrix.columns, matrix.values, np.diff(matrix.bounds))
                for matrix in matrices
            )
        )
        columns, values, counts = map(np.concatenate, arrays)
        return cls(columns, values, counts_to_offsets(counts))

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        counts = self.bounds[indices + 1] - self.bounds[indices]
        positions = concat_ranges(self.bounds[indices], counts)
        return SparseRows(
            self.columns[positions], self.values[positions], counts_to_offsets(counts)
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which holds one scalar or vector per stored entry, within each row."""
        sums = np.zeros((len(self), *entry_values.shape[1:]), entry_values.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums[nonempty_rows] = np.add.reduceat(entry_values, self.bounds[nonempty_rows])
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as ``bias`` plus linear ``weights`` plus pairwise dot products of the features' ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return each row's positive-class probability, in time linear in the number of stored entries."""
        return self._forward(features)[0]

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        num_features: int,
        labels: np.ndarray,
        row_weights: np.ndarray,
        rank: int,
        dropout: float,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Fit a model by minimizing the weighted, regularized log loss.

        Rank 0 is logistic regression. With no training rows, the model always predicts the negative class.
        Each feature has a weight and a factor vector, and a step updates only the features in its mini-batch.
        In each step, every feature of every row is dropped with probability ``dropout``.
        """
        rng = np.random.default_rng(seed)
        num_rows = len(features)
        if not num_rows:
            return cls(
                np.full(1, -np.inf),
                np.zeros(num_features, np.float32),
                np.zeros((num_features, rank), np.float32),
            )
        bias = _FtrlOptimizer(np.zeros((1, 1), np.float32), _WEIGHT_RATE)
        weights = _FtrlOptimizer(np.zeros((num_features, 1), np.float32), _WEIGHT_RATE)
        factors = _FtrlOptimizer(
            _FACTOR_SPREAD * rng.standard_normal((num_features, rank), np.float32),
            _FACTOR_RATE,
        )
        batch_size = min(max(num_rows * _PASSES // _STEPS, _MIN_BATCH_ROWS), num_rows)
        feature_counts = np.zeros(num_features, np.float32)
        np.add.at(feature_counts, features.columns, np.float32(1))
        rarity = np.square(_RARE_FEATURE_ROWS / np.maximum(feature_counts, 1))

        def build_model(active: np.ndarray, step: int) -> "FactorizationMachine":
            epochs = _HEAD_START + step * batch_size / num_rows
            # All-zero factors have no gradient, so ramp up their penalty slowly to let interactions develop first.
            linear = weights.values(
                active,
                _WEIGHT_PENALTY * math.log1p(num_rows / _RARE_FEATURE_ROWS) * epochs,
            )[:, 0]
            reg_scale = (step / _STEPS + rarity[active]) / (
                1 + _RELIEF * np.abs(linear)
            )
            return cls(
                bias.values([0], 0)[:, 0],
                linear,
                factors.values(active, _FACTOR_PENALTY * epochs * reg_scale),
            )

        order = np.concatenate(
            [
                rng.permutation(num_rows)
                for _ in range(-(-_STEPS * batch_size // num_rows))
            ]
        )
        index_map = np.zeros(num_features, np.intp)
        for step, batch in enumerate(
            order[: _STEPS * batch_size].reshape(_STEPS, batch_size)
        ):
            if step == _STEPS // 4:
                noise_scale = np.tanh(
                    build_model(np.arange(num_features), step).weights
                )
                factors.shift(
                    _NUDGE
                    * noise_scale[:, None]
                    * rng.standard_normal((num_features, rank), np.float32)
                )
            active, batch_features = _reindex_columns(
                _apply_dropout(features.take(batch), dropout, rng), index_map
            )
            model = build_model(active, step)
            bias_grad, weight_grad, factor_grad = model._gradients(
                batch_features, labels[batch], row_weights[batch]
            )
            bias.update([0], model.bias[:, None], bias_grad[:, None])
            weights.update(active, model.weights[:, None], weight_grad[:, None])
            factors.update(active, model.factors, factor_grad)
        return build_model(np.arange(num_features), _STEPS)

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's positive-class probability and the value-weighted sum of its factor vectors."""
        scaled = self.factors.take(features.columns, 0) * features.values[:, None]
        sums = features.sums(scaled)
        unary_terms = features.sums(
            self.weights[features.columns] * features.values - _squares(scaled) / 2
        )
        return (
            1
            + np.tanh((self.bias.astype(float) + unary_terms + _squares(sums) / 2) / 2)
        ) / 2, sums

    def _gradients(
        self, features: SparseRows, labels: np.ndarray, row_weights: np.ndarray
    ) -> tuple:
        def sum_by_column(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                features.columns, entry_values, len(self.weights)
            ).astype(np.float32)

        probabilities, sums = self._forward(features)
        errors = (probabilities - labels) * row_weights
        counts = np.diff(features.bounds)
        entry_grads = np.repeat(errors, counts) * features.values
        factor_grad = (
            -sum_by_column(entry_grads * features.values)[:, None] * self.factors
        )
        for dim, row_sums in enumerate(sums.T):
            factor_grad[:, dim] += sum_by_column(
                entry_grads * np.repeat(row_sums, counts)
            )
        return errors.sum(keepdims=True), sum_by_column(entry_grads), factor_grad


class _FtrlOptimizer:
    """Follow-the-regularized-leader (FTRL) optimizer (McMahan et al., 2013) with one parameter vector per feature.

    A vector is exactly 0 unless its accumulated gradients exceed the penalty, which prunes uninformative features.
    """

    def __init__(self, start: np.ndarray, learning_rate: float):
        self._rate = learning_rate
        self._pulls = start * (_CAUTION / learning_rate)
        self._squares = np.zeros(len(start), np.float32)

    def values(self, indices: np.ndarray, penalty: float | np.ndarray) -> np.ndarray:
        accumulators = self._pulls.take(indices, 0)
        shrinkage = np.maximum(1 - penalty / np.sqrt(_squares(accumulators) + 1e-12), 0)
        return (
            accumulators
            * (shrinkage * self._rate / (_CAUTION + np.sqrt(self._squares[indices])))[
                :, None
            ]
        )

    def shift(self, deltas: np.ndarray) -> None:
        self._pulls += (
            deltas * ((_CAUTION + np.sqrt(self._squares)) / self._rate)[:, None]
        )

    def update(
        self, indices: np.ndarray, values: np.ndarray, gradients: np.ndarray
    ) -> None:
        old_squares = self._squares[indices]
        self._squares[indices] = new_squares = old_squares + _squares(gradients)
        proximal_term = ((np.sqrt(new_squares) - np.sqrt(old_squares)) / self._rate)[
            :, None
        ] * values
        self._pulls[indices] = self._pulls.take(indices, 0) + proximal_term - gradients


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _apply_dropout(
    features: SparseRows, dropout: float, rng: np.random.Generator
) -> SparseRows:
    retained = np.flatnonzero(rng.random(len(features.values), np.float32) >= dropout)
    values = features.values[retained].astype(np.float32)
    return SparseRows(
        features.columns[retained], values, np.searchsorted(retained, features.bounds)
    )


def _reindex_columns(
    features: SparseRows, index_map: np.ndarray
) -> tuple[np.ndarray, SparseRows]:
    """Return the active column indices and the matrix with those columns reindexed from 0.

    ``index_map`` is a scratch buffer with one slot per column.
    """
    sorted_columns = np.sort(features.columns)
    active = sorted_columns[np.diff(sorted_columns, prepend=-1) > 0].astype(np.intp)
    index_map[active] = np.arange(len(active))
    return active, SparseRows(
        index_map[features.columns], features.values, features.bounds
    )
