"""Document scoring with a language model trained on the corpus itself.

Text is ASCII-lowercased, tokenised into subwords from a public vocabulary, and terminated with an EOS token. The model
is class-based: a token's probability is the probability of its class, predicted from the preceding tokens by a causal
self-attention network, times the token's relative frequency within that class in the training data.

Every training document contributes to both the counts and the gradient steps. Training runs in a few phases of
increasing size and decreasing learning rate, each split into rounds with a bounded number of shards. Within a round,
tasks train on their own shards from the same initial weights, and Spark averages the resulting weights.

A word unigram model provides a baseline. A bounded number of its most frequent words are broadcast; the rest are joined.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.functions.draws import random_sort_key
from tardiline.llm import arrays
from tardiline.llm.attention import Adam, Network
from tardiline.llm.byte_bpe import read_ranks
from tardiline.llm.chunks import ChunkCache, WorkerSingleton
from tardiline.llm.corpus import select_and_rebalance, text_or_empty
from tardiline.operators.scratch import materialize, create_scratch_dir, scratch_scope
from tardiline.sources.sinks import write_parquet

_SUBWORD_PIECES = r" ?\p{L}+| ?\p{N}+| ?[^ \n\p{L}\p{N}]+"
_LONGEST_PIECE = 256
_LONGEST_COMMON_WORD = 64
_WINDOWS_PER_STEP = 192
# The first phase starts from random weights and converges faster with many small mini-batches.
_WINDOWS_PER_EARLY_STEP = 32
_PHASE_GROWTH = 8
_MOST_TASKS = 1 << 16
_FIXED_POINT = 2**24
_SCORED = "doc_id bigint, n_tokens bigint, score double, n_common bigint, common_gain double, rare array<binary>"


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Training runs for `passes` epochs regardless of corpus size, in shards of about `shard_words` words. Weights are
    averaged after at most `round_shards` shards, so a larger corpus takes more rounds; set it to at least the number of
    cores in the cluster. `common_words` limits the number of word counts that are broadcast.
    """

    network: Network = Network()
    rate: float = 0.01
    shard_words: int = 500_000
    round_shards: int = 4096
    passes: int = 1
    common_words: int = 1_000_000
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Embedding row, class and log10 within-class probability, indexed by token id. The last id is EOS."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, is_word_start: np.ndarray, network: Network
    ) -> "Vocabulary":
        """Assign embedding rows and classes by token frequency.

        Frequent tokens get their own and rare tokens share. Half the classes are reserved for word-initial tokens.
        """
        smoothed = counts + 0.01
        order = np.argsort(-smoothed, kind="stable")
        rank = np.argsort(order)
        n_shared_rows = network.inputs // 8
        rows = np.where(
            rank < network.inputs - n_shared_rows,
            rank,
            network.inputs - 1 - rank % n_shared_rows,
        )
        classes = np.zeros(len(counts), np.int16)
        for word_start_flag in (0, 1):
            unassigned = order[is_word_start[order] == word_start_flag]
            class_ids = range(word_start_flag, network.classes, 2)
            for n_classes_left, class_id in zip(
                range(len(class_ids), 0, -1), class_ids
            ):
                mass = np.cumsum(smoothed[unassigned])
                members, unassigned = np.split(
                    unassigned, [np.searchsorted(mass, mass[-1] / n_classes_left) + 1]
                )
                classes[members] = class_id
        mass = np.bincount(classes, smoothed)
        return cls(rows.astype(np.int32), classes, np.log10(smoothed / mass[classes]))

    def steps(
        self, windows: np.ndarray, stride: int, size: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (slice, input embedding rows, target tokens) for each mini-batch of at most `size` windows."""
        n_batches = -(-len(windows) // size)
        # Strided slicing mixes windows from different documents within each mini-batch.
        for batch_slice in (
            slice(start, None, n_batches) for start in range(n_batches)
        ):
            yield batch_slice, self.rows.take(windows[batch_slice, :-1]), windows[
                batch_slice, -stride:
            ]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `word_counts` is a materialized table of each space-prefixed training `word` and its count `n`."""

    settings: TrainingSettings
    subwords: WorkerSingleton
    vocabulary: Vocabulary
    weights: np.ndarray
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row and return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

        `score` is the model's log10 probability of the full text. The other metrics treat words and EOS as tokens:
        `base_score` is their unigram log10 probability with add-0.5 smoothing. Text that is null or has no words is
        scored as EOS alone. Duplicate rows get the same scores, and other columns are ignored. Words longer than 256
        characters are tokenised in 256-character chunks rather than truncated.
        """
        scored_df = materialize(
            self._score_texts(documents).withColumn(
                "row", F.monotonically_increasing_id()
            ),
            "scores",
        )
        rare_df = scored_df.select("row", F.explode("rare").alias("word")).join(
            self.word_counts, "word"
        )
        rare_df = rare_df.groupBy("row").agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(2 * F.col("n") + 1)).alias("gain"),
        )
        # With add-0.5 smoothing, a token seen n times is 2n + 1 times as likely as an unseen one.
        unseen_log_prob = -math.log10(2 * self.n_tokens + self.n_distinct + 1)
        gain = (
            F.col("common_gain")
            + F.coalesce("gain", F.lit(0.0))
            + math.log10(2 * self.n_documents + 1)
        )
        return scored_df.join(rare_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (
                F.col("n_common")
                + F.coalesce("n_rare", F.lit(0))
                + min(1, self.n_documents)
            ).alias("n_known"),
            F.lit(self.n_tokens).cast("bigint").alias("train_tokens"),
            (gain + unseen_log_prob * F.col("n_tokens")).alias("base_score"),
            "score",
        )

    def _score_texts(self, documents: DataFrame) -> DataFrame:
        network = self.settings.network
        encoder = self.subwords
        vocabulary = self.vocabulary
        weights = self.weights
        frequent_words = _most_frequent_words(
            self.word_counts, self.settings.common_words
        )
        count_index = WorkerSingleton(
            documents.sparkSession, _build_count_index, frequent_words
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches_by_size(batches, "text"):
                words, offsets = _space_prefixed_words(batch["text"])
                tokens = encoder.get().encode_chunks(words, offsets)
                windows, target_mask, window_offsets = network.windows(
                    *tokens, len(vocabulary.rows) - 1
                )
                log_probs = np.empty(len(windows))
                for batch_slice, inputs, targets in vocabulary.steps(
                    windows, network.stride, _WINDOWS_PER_STEP
                ):
                    class_log_probs = np.log10(
                        network.probabilities(
                            weights, inputs, vocabulary.classes.take(targets)
                        )
                    )
                    log_probs[batch_slice] = np.vecdot(
                        class_log_probs + vocabulary.log_shares.take(targets),
                        target_mask[batch_slice],
                    )

                index, gains = count_index.get()
                word_gains = gains[index.find(words.dictionary)].take(
                    words.indices.to_numpy()
                )
                rare_indices = np.flatnonzero(word_gains == 0)
                rare_offsets = np.searchsorted(rare_indices, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets) + 1,
                        "score": np.add.reduceat(log_probs, window_offsets[:-1]),
                        "n_common": np.diff(offsets - rare_offsets),
                        "common_gain": np.bincount(
                            arrays.parent_indices(offsets), word_gains, batch.num_rows
                        ).astype(float),
                        "rare": arrays.list_array(
                            words.take(rare_indices)
                            .dictionary_decode()
                            .cast(pa.binary()),
                            rare_offsets,
                        ),
                    }
                )

        return select_and_rebalance(
            documents, F.col("doc_id").cast("bigint"), text_or_empty()
        ).mapInArrow(score_batches, _SCORED)


def train_language_model(
    documents: DataFrame,
    ranks_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> LanguageModel:
    """Train a model on the full `text` of every row. Null text is treated as empty, and rows are not deduplicated.

    The result is deterministic for given rows and settings, regardless of partitioning. Empty input produces a roughly
    uniform distribution over tokens.
    """
    ranks = read_ranks(ranks_path)
    encoder = WorkerSingleton(
        documents.sparkSession, _build_cached_subword_encoder, ranks
    )
    is_word_start = _word_start_mask(ranks)
    texts_df = documents.select("doc_id", text_or_empty())
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_words, "word binary, n bigint"
    )
    word_counts = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    n_documents = documents.count()
    n_words, n_distinct = word_counts.agg(F.sum("n"), F.count("*")).first()
    n_tokens = (n_words or 0) + n_documents

    counts = np.append(
        _count_subwords(word_counts, encoder, len(is_word_start) - 1), n_documents
    )
    vocabulary = Vocabulary.from_counts(counts, is_word_start, settings.network)
    weights = settings.network.initial_weights(settings.seed)
    for phase, (phase_df, n_shards) in enumerate(
        _split_into_phases(texts_df, n_tokens, settings)
    ):
        with scratch_scope(documents.sparkSession):
            for shards in _split_into_rounds(phase_df, n_shards, settings.round_shards):
                weights = _train_and_average_shards(
                    shards, encoder, vocabulary, settings, weights, phase
                )
    n_distinct += min(1, n_documents)
    return LanguageModel(
        settings,
        encoder,
        vocabulary,
        weights,
        word_counts,
        n_documents,
        n_tokens,
        n_distinct,
    )


def _split_into_phases(
    texts_df: DataFrame, n_words: int, settings: TrainingSettings
) -> Iterator[tuple[DataFrame, int]]:
    """Assign each (text, epoch) pair to one phase by its hash key `lot`, and yield each phase's rows and shard count."""
    total_words, start = settings.passes * n_words, 0
    epochs_df = texts_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(settings.passes)))
    )
    keyed_df = epochs_df.select(
        "text",
        random_sort_key(settings.seed, "doc_id", "epoch", F.length("text")).alias(
            "lot"
        ),
    )
    while start < total_words:
        end = min(total_words, max(settings.shard_words, _PHASE_GROWTH * start))
        phase_df = keyed_df.filter(
            F.pmod("lot", F.lit(total_words)).between(start, end - 1)
        )
        yield phase_df, math.ceil((end - start) / settings.shard_words)
        start = end


def _split_into_rounds(
    phase_df: DataFrame, n_shards: int, round_shards: int
) -> Iterator[DataFrame]:
    """Hash-partition a phase's texts into shards and yield one DataFrame per round.

    With multiple rounds, the data is first written partitioned by round so that each round scans only its own partition.
    """
    n_rounds = math.ceil(n_shards / round_shards)
    bucket = F.pmod(F.hash("lot"), F.lit(n_shards))
    phase_df = phase_df.withColumns(
        {"round": bucket % n_rounds, "shard": (bucket / n_rounds).cast("int")}
    )
    if n_rounds > 1:
        phase_df = write_parquet(
            phase_df,
            create_scratch_dir(phase_df.sparkSession, "training-rounds"),
            ["round"],
        )
    n_tasks = min(math.ceil(n_shards / n_rounds), _MOST_TASKS)
    for round_id in range(n_rounds):
        round_df = (
            phase_df.filter(F.col("round") == round_id)
            .select("shard", "lot", "text")
            .repartitionById(n_tasks, "shard")
        )
        yield round_df.sortWithinPartitions("shard", "lot", "text").select(
            "shard", "text"
        )


def _train_and_average_shards(
    shards: DataFrame,
    encoder: WorkerSingleton,
    vocabulary: Vocabulary,
    settings: TrainingSettings,
    weights: np.ndarray,
    phase: int,
) -> np.ndarray:
    """Train on each shard and return the mean weights, summed in fixed point so the result is order-independent."""
    network = settings.network
    batch_size = _WINDOWS_PER_STEP if phase else _WINDOWS_PER_EARLY_STEP

    def train_shard(shard: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        optimizer = Adam(weights, settings.rate / (1 + phase))
        for batch in arrays.split_batches_by_size(shard, "text"):
            tokens = encoder.get().encode_chunks(*_space_prefixed_words(batch["text"]))
            windows, target_mask, _ = network.windows(*tokens, len(vocabulary.rows) - 1)
            for batch_slice, inputs, targets in vocabulary.steps(
                windows, network.stride, batch_size
            ):
                optimizer.step(
                    network.gradient(
                        optimizer.weights,
                        inputs,
                        vocabulary.classes.take(targets),
                        target_mask[batch_slice],
                    )
                )
        return pa.record_batch(
            {
                "at": np.arange(len(weights)),
                "value": (optimizer.weights * _FIXED_POINT).astype(np.int64),
            }
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(
            arrays.split_batches_by_key(batches, "shard"),
            lambda batch: batch["shard"][0].as_py(),
        ):
            yield train_shard(shard)

    grouped_weights = shards.mapInArrow(
        train_partition, "at bigint, value bigint"
    ).groupBy("at")
    means = (
        grouped_weights.agg(
            (F.sum("value") / F.count("*") / _FIXED_POINT).alias("mean")
        )
        .toArrow()
        .sort_by("at")
    )
    return means["mean"].to_numpy().astype(np.float32) if means.num_rows else weights


def _space_prefixed_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into lower-case, space-prefixed words. Return the flattened words and each text's offset into them."""
    data, offsets = arrays.flat_bytes(texts)
    data = np.insert(arrays.lower_ascii_bytes(data), offsets[:-1], ord(" "))
    keep_mask = arrays.is_word_byte(data)
    space_positions = np.flatnonzero(keep_mask[1:] & ~keep_mask[:-1])
    data[space_positions], keep_mask[space_positions] = ord(" "), True
    word_bytes = data[keep_mask]
    words = arrays.binary_array(
        word_bytes, np.append(np.flatnonzero(word_bytes == ord(" ")), len(word_bytes))
    )
    return words.dictionary_encode(), np.searchsorted(
        space_positions, offsets + np.arange(len(offsets))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "text", 3 * arrays.BATCH_BYTES):
        words, _ = _space_prefixed_words(batch["text"])
        yield pa.record_batch(
            {
                "word": words.dictionary.cast(pa.binary()),
                "n": np.bincount(words.indices.to_numpy()),
            }
        )


def _count_subwords(
    word_counts: DataFrame, encoder: WorkerSingleton, vocab_size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size)
        for batch in batches:
            ids, offsets = encoder.get().encode(batch["word"])
            counts += np.bincount(
                ids, np.repeat(batch["n"].to_numpy(), np.diff(offsets)), vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        word_counts.mapInArrow(count_partition, "id bigint, n double")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), vocab_size)


def _word_start_mask(ranks: dict[bytes, int]) -> np.ndarray:
    """Return a mask, indexed by token id, of tokens that start with a space. EOS, the last id, is also marked True."""
    mask = np.ones(max(ranks.values()) + 2, bool)
    mask[list(ranks.values())] = [token.startswith(b" ") for token in ranks]
    return mask


def _build_cached_subword_encoder(ranks: dict[bytes, int]) -> ChunkCache:
    encoding = tiktoken.Encoding(
        "subwords", pat_str=_SUBWORD_PIECES, mergeable_ranks=ranks, special_tokens={}
    )
    is_word_start = _word_start_mask(ranks)

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flat_bytes(words)
        text = str(data, "utf-8", "replace")
        if np.diff(offsets).max(initial=0) > _LONGEST_PIECE:
            # BPE merging is slow on very long words. Split them with newlines, which the pre-tokeniser pattern skips.
            text = re.sub(f"([^ ]{{{_LONGEST_PIECE}}})", "\\1\n", text)
        ids = encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        return ids, np.append(np.flatnonzero(is_word_start.take(ids)), len(ids))

    return ChunkCache(encode)


def _most_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return at most `max_words` of the most frequent short words, using a histogram of counts to avoid a global sort."""
    bucket = F.floor(4 * F.log2("n"))
    short_words_df = word_counts.filter(F.length("word") <= _LONGEST_COMMON_WORD)
    histogram = sorted(short_words_df.groupBy(bucket).count().collect(), reverse=True)
    n_top_buckets = np.searchsorted(
        np.cumsum([count for _, count in histogram]), max_words, "right"
    )
    return short_words_df.filter(
        bucket >= (histogram[n_top_buckets - 1][0] if n_top_buckets else math.inf)
    ).toArrow()


def _build_count_index(counts: pa.Table) -> tuple[arrays.StringIndex, np.ndarray]:
    """Return a word index and log10(2n + 1) for each word, with a trailing 0 for words not in the index."""
    index = arrays.StringIndex()
    index.add(counts["word"].combine_chunks().cast(pa.large_binary()))
    return index, np.log10(2 * np.append(counts["n"].to_numpy(), 0) + 1)
