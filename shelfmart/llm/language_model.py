"""Score documents with a context-mixing language model trained on the corpus.

Context counts are stored in a Spark table of paths that grows with the corpus and is split into
*shards* by context hash. Texts are batched into *parts* of bounded size. Each part sends its
distinct paths once to their shards and gets count-based predictions back in the same order. This
shuffle data is several times larger than the texts, so it is processed in sequential *waves*, each
freeing its disk space before the next starts. No single process holds all counts. A word unigram
model serves as a baseline.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.batches import Batches, map_batches, iter_chunks, select_texts
from shelfmart.llm.context_mixing import (
    MIXER_STATS_LENGTH,
    CONTEXT_BYTES,
    PREDICTION_BYTES,
    PredictorOutputs,
    Layout,
    Mixer,
    predict_paths,
    learn_online,
    encode_symbols,
    build_count_table,
)
from shelfmart.llm.digit_paths import Paths
from shelfmart.llm.staging import settled

# Target bytes of text per part, per shard and per fold.
_PART_BYTES = 1 << 21
_SHARD_BYTES = 1 << 22
_FOLD_BYTES = 1 << 24
_MIN_FOLDS = 16
# Approximate number of paths a shard processes per batch, regardless of how many it receives.
_BATCH_PATHS = 1 << 19
# Target bytes of stored parts per wave.
_WAVE_BYTES = 1 << 22
# Counting shuffles neither the count table nor predictions, so it can run this many waves at once.
_COUNT_BATCH_SIZE = 6
# Rows exchanged between parts and shards. A row with a sentinel shard id holds the part's texts,
# and a row with a sentinel part id holds the shard's counts.
_ROW_SCHEMA = "shard int, part long, data binary"
_SENTINEL_ID = -1
_SUM_SCHEMA = "at int, value double"
_TEXTS = pa.schema({"doc_id": pa.int64(), "text": pa.large_binary()})

_Rows = Iterator[tuple[int, bytes]]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: `paths` has one row per shard; `training` optionally holds training parts."""

    layout: Layout
    shards: int
    paths: DataFrame
    mixer: Mixer
    training: DataFrame | None = None

    @property
    def counts(self) -> DataFrame:
        """The per-cell count table of each shard, derived lazily from `paths`."""
        return map_batches(self.paths, _paths_to_count_tables, _ROW_SCHEMA)


def train_language_model(
    documents: DataFrame, keep_training: bool = False, waves: int = 12
) -> LanguageModel:
    """Train a model on all (`doc_id`, `text`) rows, treating null text as empty.

    Every context of every document is counted separately, in a table in shared storage. The mixer
    is also trained on all texts in full: each part is predicted from the counts of the other parts,
    and the resulting statistics are summed. With no documents, every bit has probability 0.5.

    With `keep_training`, the model can score the training texts without staging them again. More
    `waves` lower peak disk usage but take longer; the model is unchanged.
    """
    texts = select_texts(documents)
    frequencies = _sum_by_index(
        map_batches(texts.select("text"), _count_bytes, _SUM_SCHEMA), 256
    )
    layout = Layout.suiting(frequencies)
    total_bytes = int(frequencies.sum())
    shards = total_bytes // _SHARD_BYTES + 1
    folds = max(total_bytes // _FOLD_BYTES, _MIN_FOLDS)

    # Assign folds by content hash so that the parts do not depend on the input partitioning.
    row_hash = F.xxhash64("doc_id", "text")
    partitioned = texts.withColumn("fold", F.pmod(row_hash, F.lit(folds))).repartition(
        "fold"
    )
    parts = _build_parts(partitioned.sortWithinPartitions("fold", row_hash))
    waves = _choose_wave_count(parts, waves)
    counting_waves = math.ceil(waves / _COUNT_BATCH_SIZE)

    def count_wave(wave: int) -> DataFrame:
        shard_fn = partial(
            _shard_paths, layout, shards, range(wave, shards, counting_waves), True
        )
        return _map_sorted_groups(
            "shard",
            "part",
            map_batches(parts, shard_fn, _ROW_SCHEMA),
            _sum_shard_counts,
            _ROW_SCHEMA,
        )

    def compute_mixer_stats(_: int, rows: _Rows) -> Iterator[list]:
        yield [
            np.arange(MIXER_STATS_LENGTH),
            learn_online(_assemble_predictions(layout, rows)[1]),
        ]

    def train_wave(wave: int) -> DataFrame:
        predictions = _with_predictions(
            _select_wave(parts, wave, waves), layout, shards, paths, without_own=True
        )
        return _map_sorted_groups(
            "part", "shard", predictions, compute_mixer_stats, _SUM_SCHEMA
        )

    paths = _run_in_waves(count_wave, counting_waves)
    mixer = Mixer.taught(
        _sum_by_index(_run_in_waves(train_wave, waves), MIXER_STATS_LENGTH)
    )
    return LanguageModel(layout, shards, paths, mixer, parts if keep_training else None)


def score_language(
    documents: DataFrame,
    model: LanguageModel,
    with_training: bool = False,
    waves: int = 12,
) -> DataFrame:
    """Return `doc_id`, `score`, `bits`, `n_bytes` and `bits_per_byte` per (`doc_id`, `text`) row.

    Each text is normalised by lowercasing A-Z, joining its words with single spaces and appending
    an end-of-text marker; `score` is the log10 probability of the resulting `n_bytes` bytes. Null
    text is treated as empty, so only its marker is scored. Rows are scored independently, so null
    and duplicate ids pass through. Long texts are not truncated, other columns are ignored, and
    empty input returns no rows.

    `with_training` also scores the training documents and requires a model trained with
    `keep_training`. More `waves` lower peak disk usage but take longer; the scores are unchanged.
    """
    if with_training and model.training is None:
        raise ValueError("the model was trained without keep_training")
    layout, mixer = model.layout, model.mixer

    def score_part(_: int, rows: _Rows) -> Iterator[list]:
        ids, outputs = _assemble_predictions(layout, rows)
        yield [ids, mixer.bits(outputs), outputs.sizes]

    parts = _build_parts(select_texts(documents, F.lit(0).alias("fold")))
    if with_training:
        # Part ids start at zero in both tables, so offset the training ids to avoid collisions.
        parts = parts.unionByName(
            model.training.withColumn("part", F.col("part") + (1 << 62))
        )
    waves = _choose_wave_count(parts, waves)

    def score_wave(wave: int) -> DataFrame:
        predictions = _with_predictions(
            _select_wave(parts, wave, waves), layout, model.shards, model.paths
        )
        return _map_sorted_groups(
            "part",
            "shard",
            predictions,
            score_part,
            "doc_id long, bits double, n_bytes long",
        )

    return _run_in_waves(score_wave, waves).select(
        "doc_id",
        (F.col("bits") * -math.log10(2)).alias("score"),
        "bits",
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _choose_wave_count(parts: DataFrame, max_waves: int) -> int:
    """Choose the number of waves from the stored size of `parts`, capped at `max_waves`."""
    if max_waves < 1:
        raise ValueError("waves must be positive")
    total_bytes = parts.agg(F.sum(F.length("data"))).first()[0] or 0
    return min(max_waves, total_bytes // _WAVE_BYTES + 1)


def _run_in_waves(build_wave: Callable[[int], DataFrame], waves: int) -> DataFrame:
    return reduce(DataFrame.union, [settled(build_wave(wave)) for wave in range(waves)])


def _select_wave(parts: DataFrame, wave: int, waves: int) -> DataFrame:
    """Select one wave's parts, assigned round-robin with the partition id as the starting offset."""
    slot = F.shiftright("part", 33) + F.col("part") % (1 << 33)
    return parts.where(slot % waves == wave)


def _with_predictions(
    parts: DataFrame,
    layout: Layout,
    shards: int,
    paths: DataFrame,
    without_own: bool = False,
) -> DataFrame:
    """Union the parts with each shard's predictions for them."""
    shard_fn = partial(_shard_paths, layout, shards, range(shards), without_own)
    shard_inputs = paths.unionByName(map_batches(parts, shard_fn, _ROW_SCHEMA))
    return parts.unionByName(
        _map_sorted_groups(
            "shard", "part", shard_inputs, _look_up_predictions, _ROW_SCHEMA
        )
    )


def _count_bytes(batches: Batches) -> Iterator[list]:
    counts = np.zeros(256)
    for chunk in iter_chunks(batches):
        data = b"".join(
            encode_symbols(text)[CONTEXT_BYTES:] for text in chunk["text"].to_pylist()
        )
        counts += np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    yield [np.arange(256), counts]


def _sum_by_index(rows: DataFrame, size: int) -> np.ndarray:
    """Sum `value` by the index column `at` and collect the result into an array of length `size`."""
    totals = np.zeros(size)
    for index, total in rows.groupBy("at").sum("value").collect():
        totals[index] = total
    return totals


def _map_sorted_groups(
    key: str,
    sort_key: str,
    rows: DataFrame,
    func: Callable[[int, _Rows], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Group rows by `key` and apply `func` to each key and its sorted (`sort_key`, `data`) pairs."""

    def map_partition(batches: Batches) -> Iterator[Sequence]:
        batch_columns = (
            (b[key].to_pylist(), b[sort_key].to_pylist(), b["data"]) for b in batches
        )
        for group_key, group in groupby(
            (row for columns in batch_columns for row in zip(*columns)), itemgetter(0)
        ):
            yield from func(
                group_key, ((sort_value, data.as_py()) for _, sort_value, data in group)
            )

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key, sort_key), map_partition, schema
    )


def _compress(data: bytes | pa.Buffer) -> bytes:
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> pa.Buffer:
    return pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd")


def _pack_counts(count_table: np.ndarray) -> bytes:
    """Serialise a count table, delta-encoding cell ids and byte-shuffling for better compression."""
    encoded = count_table.copy()
    encoded[0, 1:] -= count_table[0, :-1]
    return _compress(encoded.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack_counts(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(_decompress(data), np.uint8).reshape(8, -1)
    count_table = byte_planes.T.copy().view(np.uint64).reshape(2, -1)
    np.cumsum(count_table[0], out=count_table[0])
    return count_table


def _build_parts(texts: DataFrame) -> DataFrame:
    """Pack consecutive texts of the same `fold` into parts of up to `_PART_BYTES`, one row each.

    A text that exceeds the limit gets its own part.
    """

    def pack_texts(batches: Batches) -> Iterator[list]:
        def serialize_part() -> list:
            return [
                [_compress(pa.record_batch([ids, buffer], schema=_TEXTS).serialize())]
            ]

        rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
        for _, fold_rows in groupby(rows, itemgetter("fold")):
            ids, buffer, size = [], [], 0
            for row in fold_rows:
                text = encode_symbols(row["text"])
                if buffer and size + len(text) > _PART_BYTES:
                    yield serialize_part()
                    ids, buffer, size = [], [], 0
                ids.append(row["doc_id"])
                buffer.append(text)
                size += len(text)
            yield serialize_part()

    keys = F.lit(_SENTINEL_ID).alias("shard"), F.monotonically_increasing_id().alias(
        "part"
    )
    return settled(map_batches(texts, pack_texts, "data binary").select(*keys, "data"))


def _unpack_part(part: bytes) -> tuple[pa.Array, list[bytes]]:
    batch = pa.ipc.read_record_batch(_decompress(part), _TEXTS)
    return batch["doc_id"], batch["text"].to_pylist()


def _shard_paths(
    layout: Layout, shards: int, due: range, with_counts: bool, batches: Batches
) -> Iterator[list]:
    """Split each part's paths by shard, emitting one row per non-empty shard in `due`."""
    shard_starts = (np.arange(shards, dtype=np.uint64) << 32) // shards << 32
    for batch in batches:
        for part, data in zip(batch["part"].to_pylist(), batch["data"]):
            paths = layout.reading(_unpack_part(data.as_py())[1]).paths
            if not with_counts:
                paths.counts[:] = 0
            bounds = [*paths.contexts.searchsorted(shard_starts), paths.size]
            paths_by_shard = [paths.at(slice(*span)) for span in pairwise(bounds)]
            shard_ids = [shard for shard in due if paths_by_shard[shard].size]
            yield [
                shard_ids,
                [part] * len(shard_ids),
                [paths_by_shard[shard].packed() for shard in shard_ids],
            ]


def _build_prediction_rows(
    shard: int, part_ids: Iterable[int], predictions: list[np.ndarray]
) -> list:
    return [
        [shard] * len(predictions),
        list(part_ids),
        [_compress(values.tobytes()) for values in predictions],
    ]


def _iter_path_batches(rows: _Rows) -> Iterator[dict[int, Paths]]:
    """Yield a shard's incoming paths in batches of bounded size, keyed by part id."""
    batch, size = {}, 0
    for part, data in rows:
        batch[part] = Paths.unpacked(data)
        size += 0 if part == _SENTINEL_ID else batch[part].size
        if size >= _BATCH_PATHS:
            yield batch
            batch, size = {}, 0
    if batch:
        yield batch


def _sum_shard_counts(shard: int, rows: _Rows) -> Iterator[list]:
    total = Paths.joined([])
    for batch in _iter_path_batches(rows):
        total = Paths.joined([total, *batch.values()]).added()[0]
    yield [[shard], [_SENTINEL_ID], [total.packed()]]


def _look_up_predictions(shard: int, rows: _Rows) -> Iterator[list]:
    counts = Paths.joined([])
    for batch in _iter_path_batches(rows):
        counts = batch.pop(_SENTINEL_ID, counts)
        if batch:
            yield _build_prediction_rows(
                shard, batch, predict_paths(counts, list(batch.values()))
            )


def _paths_to_count_tables(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for shard, data in zip(batch["shard"].to_pylist(), batch["data"]):
            yield [
                [shard],
                [_SENTINEL_ID],
                [_pack_counts(build_count_table(Paths.unpacked(data.as_py())))],
            ]


def _assemble_predictions(
    layout: Layout, rows: _Rows
) -> tuple[pa.Array, PredictorOutputs]:
    """Return a part's document ids and the predictor outputs built from the shards' predictions."""
    ids, texts = _unpack_part(next(rows)[1])
    predictions = np.frombuffer(
        b"".join(_decompress(data) for _, data in rows), np.int8
    )
    return ids, layout.evidence_along(texts, predictions.reshape(-1, PREDICTION_BYTES))
