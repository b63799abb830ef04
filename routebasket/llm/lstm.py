"""A NumPy bidirectional LSTM for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np

from routebasket.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass
class Sequences:
    """A batch of concatenated sequences. Each item has a row of ``dense`` features and one or more ``symbols``."""

    lengths: np.ndarray
    dense: np.ndarray
    symbols: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def join(cls, parts: Sequence[Sequences]) -> Sequences:
        return cls(
            *(
                np.concatenate([getattr(part, field.name) for part in parts])
                for field in fields(cls)
            )
        )

    def by_step(self) -> tuple[np.ndarray, list[slice]]:
        """Return the item indices in time-major order for each direction, and the slice for each time step."""
        longest_first = np.argsort(-self.lengths)
        offsets = lengths_to_offsets(self.lengths)
        batch_sizes = len(self.lengths) - np.cumsum(np.bincount(self.lengths))[:-1]
        sequence = longest_first[concat_ranges(0, batch_sizes)]
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        order = np.stack([offsets[sequence] + step, offsets[sequence + 1] - 1 - step])
        return order, [
            slice(start, end)
            for start, end in pairwise(lengths_to_offsets(batch_sizes).tolist())
        ]


class BiLstm:
    """An embedding layer, one LSTM per direction, and a linear output layer over both states and the embedding.

    The given ``symbols`` form the vocabulary. Out-of-vocabulary symbols map to a zero vector.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        dense: int,
        width: int = 32,
        hidden: int = 16,
        seed: int = 0,
    ) -> None:
        normal = np.random.default_rng(seed).normal
        self.hidden = hidden
        self.known = np.unique(symbols)
        weights = {
            "symbols": np.zeros((len(self.known) + 1, width)),
            "dense": normal(0, 0.2, (dense, width)),
            "input": normal(0, width**-0.5, (2, width, 4 * hidden)),
            "recurrent": normal(0, 0.1, (2, hidden, 4 * hidden)),
            # Gate order: input, forget, output, candidate. The forget bias starts at 1 to retain state early on.
            "bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden), (2, 1, 1)),
            "from_states": normal(0, 0.1, (2, hidden, 1)),
            "from_embedding": normal(0, 0.1, width),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _rows(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's embedding row index. Out-of-vocabulary symbols use the last row, which stays zero."""
        rows = np.searchsorted(self.known, symbols)
        return np.where(
            self.known.take(rows, mode="clip") == symbols, rows, len(self.known)
        )

    def _forward(self, batch: Sequences) -> tuple:
        w, hidden = self.weights, self.hidden
        symbol_sums = np.add.reduceat(
            w["symbols"][self._rows(batch.symbols)],
            lengths_to_offsets(batch.symbol_counts)[:-1],
        )
        embedded = np.tanh(symbol_sums + batch.dense @ w["dense"])
        order, steps = batch.by_step()
        gates = embedded[order] @ w["input"] + w["bias"]
        states, cells, prev_states, prev_cells = np.zeros(
            (4, *order.shape, hidden), gates.dtype
        )
        for prev_step, step in pairwise([None, *steps]):
            if prev_step:
                prev_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                prev_states[:, step], prev_cells[:, step] = (
                    states[:, prev_active],
                    cells[:, prev_active],
                )
            gate = gates[:, step]
            gate += prev_states[:, step] @ w["recurrent"]
            gate[..., :-hidden] = 0.5 + 0.5 * np.tanh(gate[..., :-hidden] / 2)
            gate[..., -hidden:] = np.tanh(gate[..., -hidden:])
            cells[:, step] = (
                gate[..., hidden : 2 * hidden] * prev_cells[:, step]
                + gate[..., :hidden] * gate[..., -hidden:]
            )
            states[:, step] = gate[..., 2 * hidden : -hidden] * np.tanh(cells[:, step])
        logits = embedded @ w["from_embedding"]
        for indices, state_logits in zip(order, states @ w["from_states"], strict=True):
            logits[indices] += state_logits[:, 0]
        return (
            logits,
            embedded,
            order,
            steps,
            gates,
            states,
            cells,
            prev_states,
            prev_cells,
        )

    def logits(self, batch: Sequences) -> np.ndarray:
        """Return the log-odds of the positive class for each item."""
        return self._forward(batch)[0]

    def gradients(self, batch: Sequences, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the summed cross-entropy loss, using backpropagation through time.

        Items labelled NaN provide context but are masked out of the loss.
        """
        w = self.weights
        (
            logits,
            embedded,
            order,
            steps,
            gates,
            states,
            cells,
            prev_states,
            prev_cells,
        ) = self._forward(batch)
        d_logits = np.nan_to_num(0.5 + 0.5 * np.tanh(logits / 2) - labels).astype(
            gates.dtype
        )
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=-1)
        tanh_cells = np.tanh(cells)
        # Derivative of the cell (of the hidden state, for the output gate) with respect to each gate's pre-activation.
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, axis=-1)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        d_states = d_logits[order][..., None] * w["from_states"].swapaxes(1, 2)
        d_cells = np.zeros_like(cells)
        for step, prev_step in pairwise([*reversed(steps), None]):
            d_cell = d_cells[:, step] + d_states[:, step] * d_state_d_cell[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_states[:, step], d_cell], axis=-1
            )
            if prev_step:
                prev_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                d_states[:, prev_active] += d_gates[:, step] @ w["recurrent"].swapaxes(
                    1, 2
                )
                d_cells[:, prev_active] = d_cell * forget_gate[:, step]
        d_embedded = np.outer(d_logits, w["from_embedding"])
        for indices, d_inputs in zip(
            order, d_gates @ w["input"].swapaxes(1, 2), strict=True
        ):
            d_embedded[indices] += d_inputs
        d_embedded *= 1 - embedded**2
        d_symbols = np.zeros_like(w["symbols"])
        np.add.at(
            d_symbols,
            self._rows(batch.symbols),
            np.repeat(d_embedded, batch.symbol_counts, axis=0),
        )
        return {
            "symbols": d_symbols,
            "dense": batch.dense.T @ d_embedded,
            "input": embedded[order].swapaxes(1, 2) @ d_gates,
            "recurrent": prev_states.swapaxes(1, 2) @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "from_states": states.swapaxes(1, 2) @ d_logits[order][..., None],
            "from_embedding": d_logits @ embedded,
        }

    def train(
        self,
        batches: Iterable[tuple[Sequences, np.ndarray]],
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Train with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero over ``steps``."""
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, (batch, labels) in zip(range(1, steps + 1), batches, strict=False):
            step_size = (
                learning_rate
                * (1 - step / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch, labels).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-3)
                )
