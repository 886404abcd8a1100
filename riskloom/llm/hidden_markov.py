"""Hidden Markov model over symbol sequences: distributed Baum-Welch training and scaled forward scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.arrays import (
    chunk_slices,
    flatten_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    split_batches,
)
from riskloom.llm.symbol_tail import (
    PARCEL,
    SYMBOL,
    TailSymbols,
    pack_symbol_values,
    sum_by_symbol,
    unpack_symbol_values,
    map_blocks,
)

MAX_SYMBOLS = 1 << 32

# Approximate size in bytes of each vectorized batch of sequences.
GROUP_BYTES = 4 << 20
# Counts are accumulated for this many symbols at a time, so the data stays in the CPU cache.
_STRETCH = 1 << 12
# Self-transition probability before training.
INITIAL_STAY = 0.98


class HiddenMarkovModel(NamedTuple):
    """Probabilities or expected counts: ``initial[state]``, ``transition[from, to]``, ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class FittedHmm(NamedTuple):
    """Fitted ``HiddenMarkovModel`` parameters, plus the packed tail symbol emissions in ``parcels``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray
    parcels: DataFrame | None


class PackedSequences(NamedTuple):
    """Sequences in time-major order, longest first, so each time step is one vectorized operation.

    Time step ``t`` is ``symbols[steps[t]:steps[t + 1]]``, and ``sequence`` holds each symbol's sequence index.
    """

    symbols: np.ndarray
    steps: list[int]
    sequence: np.ndarray


def pack_sequences(sequences: pa.Array) -> PackedSequences:
    """Pack binary-encoded sequences into time-major order."""
    data, offsets = flatten_binary_array(sequences)
    offsets = offsets // SYMBOL.itemsize
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    sequence_ids = np.argsort(-lengths, kind="stable")[ranges(0, batch_sizes)]
    symbols = data.view(SYMBOL).take(
        offsets.take(sequence_ids) + offsets_to_segment_ids(step_offsets)
    )
    return PackedSequences(symbols.astype(np.intp), step_offsets.tolist(), sequence_ids)


def _forward(
    model: HiddenMarkovModel, packed: PackedSequences
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the emission probabilities, filtered state distributions and scaling factors of each time step.

    A scaling factor is the probability of a symbol given the preceding ones. It is repeated for every
    state because dividing arrays of the same shape is much faster than broadcasting.
    """
    ones = np.ones_like(model.transition)
    predicted = model.initial[None]
    for start, end in zip(packed.steps, packed.steps[1:]):
        emission = model.emission.take(packed.symbols[start:end], axis=0)
        alpha = emission * predicted[: end - start]
        scale = alpha.dot(ones)
        alpha /= scale
        yield emission, alpha, scale
        predicted = alpha.dot(model.transition)


def log10_likelihoods(model: HiddenMarkovModel, sequences: pa.Array) -> np.ndarray:
    """Return each sequence's exact log10 likelihood over all state paths. Scaling prevents underflow."""
    packed = pack_sequences(sequences)
    scales = np.empty(len(packed.symbols))
    for start, end, (*_, scale) in zip(
        packed.steps, packed.steps[1:], _forward(model, packed)
    ):
        scales[start:end] = scale[:, 0]
    return np.bincount(packed.sequence, np.log10(scales), len(sequences))


def expected_counts(model: HiddenMarkovModel, sequences: pa.Array) -> HiddenMarkovModel:
    """Run the Baum-Welch E-step over complete sequences and return the expected counts."""
    counts = HiddenMarkovModel(*(np.zeros(param.shape) for param in model))
    for chunk in _groups(sequences):
        _accumulate_expected_counts(counts, model, pack_sequences(chunk))
    return counts


def _accumulate_expected_counts(
    counts: HiddenMarkovModel, model: HiddenMarkovModel, packed: PackedSequences
) -> None:
    """Run the forward-backward algorithm and add the expected counts to ``counts`` in place.

    Only the two recursions loop over time steps. They store everything the counts need at each position:
    ``prev_alpha``, the filtered state distribution at the previous symbol, and ``weighted_beta``, the
    scaled likelihood of the current and all later symbols given each state.
    """
    (initial_counts, transition_counts, emission_counts), steps, n_sequences = (
        counts,
        packed.steps,
        packed.steps[1],
    )
    prev_alpha, weighted_beta = np.empty(
        (2, steps[-1], len(initial_counts)), model.emission.dtype
    )
    bounds = zip(steps, steps[1:], [*steps[2:], steps[-1]])
    for (start, end, next_end), (emission, alpha, scale) in zip(
        bounds, _forward(model, packed)
    ):
        np.divide(emission, scale, weighted_beta[start:end])
        prev_alpha[end:next_end] = alpha[: next_end - end]

    transition_t = model.transition.T.copy()
    for prev_start, start, end in zip(steps[-3::-1], steps[-2::-1], steps[::-1]):
        prev_beta = weighted_beta[prev_start : prev_start + end - start]
        prev_beta *= weighted_beta[start:end].dot(transition_t)

    def add_emission_counts(positions: slice, posterior: np.ndarray) -> None:
        # Viewing pairs of states as complex numbers accumulates two states per pass.
        view_dtype = float if len(initial_counts) % 2 else complex
        for state_counts, state_posterior in zip(
            emission_counts.view(view_dtype).T,
            posterior.astype(float).view(view_dtype).T,
        ):
            np.add.at(state_counts, packed.symbols[positions], state_posterior)

    initial_counts += model.initial * weighted_beta[:n_sequences].sum(
        axis=0, dtype=float
    )
    add_emission_counts(slice(n_sequences), model.initial * weighted_beta[:n_sequences])
    for start in range(n_sequences, steps[-1], _STRETCH):
        positions = slice(start, start + _STRETCH)
        transition_counts += (
            prev_alpha[positions].T.dot(weighted_beta[positions]) * model.transition
        )
        add_emission_counts(
            positions,
            prev_alpha[positions].dot(model.transition) * weighted_beta[positions],
        )


def train(
    sequences: DataFrame,
    background: np.ndarray,
    states: int,
    iterations: int,
    tail: TailSymbols | None = None,
    total_weight: int = 1,
) -> FittedHmm:
    """Fit a model to the binary column ``symbols``, with one full pass over the data per iteration.

    Emissions are smoothed towards a strictly positive background distribution, given by ``background``
    for the head symbols. Every ``tail`` symbol must occur in ``sequences``; its background probability
    is its add-one count there divided by ``total_weight``.
    Random initialization wastes many passes breaking the symmetry between states. Instead, each sequence
    is initially assigned a state by its most frequent symbol, which separates languages and registers
    from the first pass.
    """
    head_size = len(background)
    tail_requests = tail and tail.wanted
    sequences = (
        sequences.select("block", "symbols") if tail else sequences.select("symbols")
    )
    # Every block emits counts for the head symbols, so the number of head shards scales with the input.
    shard_counts = max(1, sequences.rdd.getNumPartitions()), tail.shards if tail else 1

    def run_em_step(
        tail_df: DataFrame | None, width: int, count: Callable[..., HiddenMarkovModel]
    ) -> FittedHmm:
        count_block = partial(_compute_block_counts, count, head_size, *shard_counts)
        totals = _aggregate_counts(
            map_blocks(sequences, tail_df, width, count_block, PARCEL),
            states,
            head_size,
            tail,
        )
        return _maximize(*totals, background, tail, total_weight)

    def find_top_symbols(
        batches: Iterable[pa.RecordBatch], further: np.ndarray, _: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        symbols = np.append(np.arange(head_size), further)
        for batch in split_batches(batches, "symbols", GROUP_BYTES):
            yield pa.record_batch(
                {"symbol": symbols[_most_frequent_symbols(batch["symbols"])]}
            )

    top_symbols_df = (
        map_blocks(sequences, tail_requests, 0, find_top_symbols, "symbol long")
        .groupBy("symbol")
        .count()
    )
    if tail:
        # Materialize the result to release the blocks' shuffle files.
        top_symbols_df = tail.scratch.store(top_symbols_df).frame
    top_symbols_df = top_symbols_df.orderBy(F.desc("count"), "symbol").limit(states - 1)
    count_hard_assignments = partial(
        _hard_assignment_counts,
        [row.symbol for row in top_symbols_df.collect()],
        states,
    )

    sticky_transition = INITIAL_STAY * np.eye(states) + (1 - INITIAL_STAY) / states
    model = run_em_step(tail_requests, 0, count_hard_assignments)._replace(
        transition=sticky_transition
    )
    for _ in range(iterations):
        model_bc = sequences.sparkSession.sparkContext.broadcast(
            [param.astype(np.float32) for param in model[:3]]
        )

        def run_e_step(
            block_sequences: pa.Array, symbols: np.ndarray, emission: np.ndarray
        ) -> HiddenMarkovModel:
            return expected_counts(
                _extend_emissions(HiddenMarkovModel(*model_bc.value), emission),
                block_sequences,
            )

        model = run_em_step(model.parcels, states, run_e_step)
        model_bc.destroy()
    return model


def with_likelihood(model: FittedHmm, sequences: DataFrame) -> DataFrame:
    """Replace the ``symbols`` column with ``likelihood``, computed by ``log10_likelihoods``."""
    model_bc = sequences.sparkSession.sparkContext.broadcast(model[:3])

    def score_batches(
        batches: Iterable[pa.RecordBatch], _: np.ndarray, emission: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        block_model = _extend_emissions(HiddenMarkovModel(*model_bc.value), emission)
        for batch in split_batches(batches, "symbols", GROUP_BYTES):
            likelihoods = pa.array(log10_likelihoods(block_model, batch["symbols"]))
            yield batch.drop_columns("symbols").append_column("likelihood", likelihoods)

    schema = StructType([*sequences.drop("symbols").schema]).add("likelihood", "double")
    return map_blocks(
        sequences, model.parcels, len(model.initial), score_batches, schema
    )


def _groups(sequences: pa.Array) -> Iterator[pa.Array]:
    return (
        sequences[chunk]
        for chunk in chunk_slices(flatten_binary_array(sequences)[1], GROUP_BYTES)
    )


def _extend_emissions(
    model: HiddenMarkovModel, emission: np.ndarray
) -> HiddenMarkovModel:
    """Return the model with the emission rows of a block's tail symbols appended."""
    return (
        model._replace(emission=np.vstack([model.emission, emission]))
        if len(emission)
        else model
    )


def _most_frequent_symbols(sequences: pa.Array) -> np.ndarray:
    """Return each sequence's most frequent symbol, breaking ties by lowest symbol id."""
    data, offsets = flatten_binary_array(sequences)
    sequence_ids = offsets_to_segment_ids(offsets // SYMBOL.itemsize)
    pair_keys, counts = np.unique(
        sequence_ids * MAX_SYMBOLS + data.view(SYMBOL), return_counts=True
    )
    starts = np.searchsorted(pair_keys, np.arange(len(sequences)) * MAX_SYMBOLS)
    return (
        np.minimum.reduceat(pair_keys % MAX_SYMBOLS - counts * MAX_SYMBOLS, starts)
        % MAX_SYMBOLS
    )


def _hard_assignment_counts(
    leading: list[int],
    states: int,
    sequences: pa.Array,
    symbols: np.ndarray,
    emission: np.ndarray,
) -> HiddenMarkovModel:
    initial_counts = np.zeros(states)
    emission_counts = np.zeros((len(symbols), states))
    for chunk in _groups(sequences):
        data, offsets = flatten_binary_array(chunk)
        top_symbols = symbols[_most_frequent_symbols(chunk)]
        assignments = np.full(len(chunk), states - 1)
        for state, symbol in enumerate(leading):
            assignments[top_symbols == symbol] = state
        flat_indices = data.view(SYMBOL) * np.int64(states) + assignments.repeat(
            np.diff(offsets) // SYMBOL.itemsize
        )
        np.add.at(emission_counts.ravel(), flat_indices, 1.0)
        np.add.at(initial_counts, assignments, 1.0)
    return HiddenMarkovModel(
        initial_counts, np.zeros((states, states)), emission_counts
    )


def _compute_block_counts(
    count: Callable[..., HiddenMarkovModel],
    head: int,
    head_shards: int,
    tail_shards: int,
    batches: Iterable[pa.RecordBatch],
    further: np.ndarray,
    emission: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield a block's packed counts: the broadcast model's rows under negative shard ids, then the tail symbols."""
    symbols = np.append(np.arange(head), further)
    for batch in batches:
        counts = np.vstack(count(batch["symbols"], symbols, emission), dtype=np.float32)
        n_model_rows = len(counts) - len(further)
        model_rows, tail_rows = map(
            np.flatnonzero,
            np.split(counts.dot(np.ones_like(counts[0])), [n_model_rows]),
        )
        packed = pack_symbol_values(
            model_rows, counts.take(model_rows, axis=0), head_shards
        )
        yield from packed.set_column(
            0, "shard", [-1 - packed["shard"].to_numpy()]
        ).to_batches()
        yield from pack_symbol_values(
            further[tail_rows],
            counts.take(n_model_rows + tail_rows, axis=0),
            tail_shards,
        ).to_batches()


def _aggregate_counts(
    counts_df: DataFrame, states: int, head: int, tail: TailSymbols | None
) -> tuple[HiddenMarkovModel, DataFrame | None]:
    """Sum the output of ``_compute_block_counts`` across the cluster. Tail counts stay in a DataFrame."""
    sums_df = sum_by_symbol(counts_df, states)
    totals = np.zeros((1 + states + head, states))
    sums_df = tail.scratch.store(sums_df).frame if tail else sums_df
    row_ids, values = unpack_symbol_values(
        sums_df.filter("shard < 0").toArrow(), states
    )
    totals[row_ids] = values
    return HiddenMarkovModel(
        totals[0], totals[1 : 1 + states], totals[1 + states :]
    ), tail and sums_df.filter("shard >= 0")


def _maximize(
    counts: HiddenMarkovModel,
    tail_counts_df: DataFrame | None,
    background: np.ndarray,
    tail: TailSymbols | None,
    total_weight: int,
) -> FittedHmm:
    """Normalize counts into probabilities (the M-step).

    As in Witten-Bell smoothing, a state with more distinct symbols gives more weight to the background.
    """
    states = len(counts.initial)
    tail_emissions_df = None
    token_counts, type_counts = counts.emission.sum(axis=0), 1 + np.minimum(
        counts.emission, 1
    ).sum(axis=0)

    def sum_by_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "figures", GROUP_BYTES):
            symbol_counts = unpack_symbol_values(batch, states)[1].astype(float)
            state_totals = {
                "seen": symbol_counts.sum(axis=0),
                "kinds": np.minimum(symbol_counts, 1).sum(axis=0),
            }
            yield pa.record_batch({"state": np.arange(states)} | state_totals)

    def smooth(symbol_counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (symbol_counts + np.outer(prior, type_counts)) / (
            token_counts + type_counts
        )

    if tail:
        sums_df = (
            tail_counts_df.mapInArrow(
                sum_by_state, "state long, seen double, kinds double"
            )
            .groupBy("state")
            .sum("seen", "kinds")
        )
        token_counts, type_counts = np.array(sorted(sums_df.collect())).T[1:] + [
            token_counts,
            type_counts,
        ]
        # Each occurrence is split across the states, so a symbol's expected counts sum to its frequency.
        tail_emissions_df = tail.sent(
            tail_counts_df,
            states,
            lambda x: smooth(x, (np.rint(x.sum(1, float)) + 1) / total_weight),
        )
    initial = counts.initial + 0.1
    transition = counts.transition + 0.1
    emission = smooth(counts.emission, background)
    return FittedHmm(
        initial / initial.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission,
        tail_emissions_df,
    )
