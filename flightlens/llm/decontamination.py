"""Find and remove benchmark passages from training documents without shuffling the corpus.

Benchmark items are indexed in a generalised suffix automaton. Streaming a document's words through it
gives the longest match ending at each word. A match is a leak if it reaches a length threshold or,
for shorter items, covers a large enough fraction of the item.

A benchmark that is too large for one automaton is sharded. A Bloom filter of all its windows (word
n-grams) then rules out most documents, so only the remaining candidates are scanned once per shard.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from flightlens.llm.bloom import (
    MAX_FILTER_BYTES,
    build_bloom_filter,
    probe_bloom_filter,
)
from flightlens.llm.rows import wrap_rows, or_empty, unwrap_rows
from flightlens.llm.spans import remove_spans, total_length
from flightlens.llm.suffix_automaton import SuffixAutomaton
from flightlens.llm.words import hash_ngrams, hash_words, segment_ids, split_words
from flightlens.llm.workers import (
    list_array,
    segment_offsets,
    apply_text_udf,
    cache_per_worker,
    segment_positions,
    to_utf8_buffers,
    sanitize_text,
)
from flightlens.plans.staging import materialize

WINDOW_WORDS = 10

# In each Python worker, an automaton uses about 100 times as much memory as the text it indexes.
SHARD_BYTES = 2 * 1024 * 1024

# Words consist of ASCII letters, digits and any non-ASCII characters. Only A to Z are lowercased.
NORMAL_BYTES = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 32
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
LEAKS = pa.struct(
    [
        ("words", SPANS),
        ("bytes", SPANS),
        ("item_ids", pa.list_(pa.string())),
        ("longest", pa.int64()),
    ]
)
FINDINGS = pa.struct([("n_words", pa.int64()), ("leaks", LEAKS)])
HASHED_WINDOWS = "struct<width: long, hashes: array<long>>"
SCREENING = "struct<n_words: long, is_suspect: boolean>"


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(NORMAL_BYTES[data])]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(stop, merged[-1]["stop"])
        else:
            merged.append({"start": start, "stop": stop})
    return merged


def _to_byte_spans(text: pa.Array, spans: list[dict]) -> list[dict]:
    """Convert word spans to byte spans, from the start of the first word to the end of the last."""
    boundaries = np.flatnonzero(
        np.diff(
            NORMAL_BYTES[to_utf8_buffers(text)[0]] != 32, prepend=False, append=False
        )
    )
    return [
        {
            "start": boundaries[2 * span["start"]],
            "stop": boundaries[2 * span["stop"] - 1],
        }
        for span in spans
    ]


@dataclass(frozen=True)
class LeakWindowConfig:
    """Leak threshold: the lesser of ``n_words`` consecutive words and the ``coverage`` fraction of an item's words."""

    n_words: int
    coverage: float

    def widths(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each item's window width in words, given its word count."""
        return np.minimum(np.ceil(self.coverage * word_counts), self.n_words).astype(
            np.int64
        )

    def hashed(self, items: pa.Array) -> pa.Array:
        """Return the ``width`` and ``hashes`` of each item's windows."""
        words, word_counts = _split_normalized_words(items)
        widths = self.widths(word_counts)
        word_hashes = hash_words(words)
        hashes = np.zeros_like(word_hashes)
        width_per_word = np.repeat(widths, word_counts)
        for width in np.unique(width_per_word).tolist():
            np.copyto(
                hashes,
                hash_ngrams(word_hashes, word_counts, width),
                where=width_per_word == width,
            )
        n_windows = np.minimum(word_counts, word_counts - widths + 1)
        window_hashes = hashes[
            segment_positions(word_counts) < np.repeat(n_windows, word_counts)
        ]
        return pa.StructArray.from_arrays(
            [widths, list_array(n_windows, window_hashes.view(np.int64))],
            ["width", "hashes"],
        )


class LeakFinder:
    """A suffix automaton over benchmark items, with each state annotated with the item windows it matches."""

    def __init__(self, items: list[tuple[str | None, str]], config: LeakWindowConfig):
        words, word_counts = _split_normalized_words(
            pa.array([text for _, text in items], pa.string())
        )
        encoded = words.dictionary_encode()
        tokens = encoded.indices.to_numpy()
        sequences = [
            part.tolist() for part in np.split(tokens, np.cumsum(word_counts))[:-1]
        ]
        widths = config.widths(word_counts).tolist()
        self._vocabulary, self._pairs = encoded.dictionary, pc.unique(
            self._pair_codes(tokens)
        )
        self._narrowest = min(filter(None, widths), default=1)
        self._automaton = automaton = SuffixAutomaton(sequences)

        self._windows = defaultdict(lambda: defaultdict(set))
        for (item_id, _), sequence, width in zip(items, sequences, widths, strict=True):
            state = 0
            for n_read, token in enumerate(sequence, 1):
                state = automaton.moves[state][token]
                while automaton.lengths[automaton.links[state]] >= width:
                    state = automaton.links[state]
                if n_read >= width:
                    self._windows[state][width].add(item_id)

        # For each state, the nearest suffix-link ancestor that matches a window, or the root if there is none.
        self._next_marked = [0] * len(automaton.links)
        for state in sorted(
            range(1, len(automaton.links)), key=automaton.lengths.__getitem__
        ):
            link = automaton.links[state]
            self._next_marked[state] = (
                link if link in self._windows else self._next_marked[link]
            )

    @staticmethod
    def _pair_codes(tokens: np.ndarray) -> pa.Array:
        return pa.array((tokens[:-1].astype(np.int64) << 32) + tokens[1:])

    def _stretches(
        self, tokens: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, tokens) for each segment that could contain a window.

        A match cannot span a bigram that appears in no item, so the automaton can restart there
        and skip segments shorter than the smallest window.
        """
        offsets = segment_offsets(word_counts)
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = ~pc.is_in(self._pair_codes(tokens), self._pairs).to_numpy(
            zero_copy_only=False
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        candidates = np.flatnonzero(
            (np.diff(boundaries) >= self._narrowest) & (tokens[boundaries[:-1]] >= 0)
        )
        text_indices = np.searchsorted(offsets, boundaries[candidates], "right") - 1
        for text_idx, start, stop in zip(
            text_indices.tolist(),
            boundaries[candidates],
            boundaries[candidates + 1],
            strict=True,
        ):
            yield text_idx, int(start - offsets[text_idx]), tokens[start:stop].tolist()

    def _hits(self, tokens: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (end offset, width, state, length of the longest match ending there) for each matched window."""
        for stop, (state, length) in enumerate(
            self._automaton.longest_matches(tokens), 1
        ):
            while state and length >= self._narrowest:
                yield from (
                    (stop, width, state, length)
                    for width in self._windows.get(state, ())
                    if width <= length
                )
                state = self._next_marked[state]

    def scan(self, texts: pa.Array, previous_leaks: pa.Array) -> pa.Array:
        """Return the ``FINDINGS`` for each text, merged with the ``LEAKS`` from previous shards."""
        words, word_counts = _split_normalized_words(texts)
        tokens = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        spans = defaultdict(list)
        windows = defaultdict(set)
        longest = defaultdict(int)
        for text_idx, offset, segment in self._stretches(tokens, word_counts):
            for stop, width, state, length in self._hits(segment):
                spans[text_idx].append((offset + stop - width, offset + stop))
                windows[text_idx].add((state, width))
                longest[text_idx] = max(longest[text_idx], length)

        leaks = previous_leaks.to_pylist()
        for text_idx, new_spans in spans.items():
            previous = leaks[text_idx] or {"words": [], "item_ids": [], "longest": 0}
            merged = _merged(
                new_spans
                + [(span["start"], span["stop"]) for span in previous["words"]]
            )
            item_ids = set(previous["item_ids"]).union(
                *(self._windows[state][width] for state, width in windows[text_idx])
            )
            leaks[text_idx] = {
                "words": merged,
                "bytes": _to_byte_spans(texts[text_idx : text_idx + 1], merged),
                "item_ids": sorted(item_ids - {None}),
                "longest": max(longest[text_idx], previous["longest"]),
            }
        return pa.StructArray.from_arrays(
            [pa.array(word_counts), pa.array(leaks, LEAKS)], fields=list(FINDINGS)
        )


def _flag_leak_candidates(
    rows: DataFrame, benchmark: DataFrame, config: LeakWindowConfig, filter_bytes: int
) -> DataFrame:
    """Return each ``row`` with ``n_words`` and ``is_suspect``, which is always true if the text contains a window."""
    items = materialize(
        benchmark.select(
            apply_text_udf(config.hashed, HASHED_WINDOWS, "text").alias("own")
        ),
        "windows",
    )
    widths = [
        width
        for (width,) in items.select("own.width")
        .where("width > 0")
        .distinct()
        .collect()
    ]
    get_filter = cache_per_worker(
        rows.sparkSession,
        np.asarray,
        build_bloom_filter(items.select(F.explode("own.hashes")), filter_bytes),
    )

    def flag_candidates(texts: pa.Array) -> pa.Array:
        words, word_counts = _split_normalized_words(texts)
        hashes = hash_words(words)
        text_indices = segment_ids(word_counts)
        is_candidate = np.zeros(len(word_counts), bool)
        for width in widths:
            is_candidate[
                text_indices[
                    probe_bloom_filter(
                        get_filter(), hash_ngrams(hashes, word_counts, width)
                    )
                ]
            ] = True
        return pa.StructArray.from_arrays(
            [word_counts, is_candidate], ["n_words", "is_suspect"]
        )

    return rows.select(
        "row", apply_text_udf(flag_candidates, SCREENING, "row.text").alias("seen")
    ).select("row", "seen.*")


def _iter_benchmark_shards(
    benchmark: DataFrame, n_shards: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Hash-partition the distinct items into ``n_shards`` lists of similar size, collecting one at a time."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    for shard in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        yield [tuple(item) for item in shard_items.collect()]


def _scan_for_leaks(
    rows: DataFrame, benchmark: DataFrame, config: LeakWindowConfig, n_shards: int
) -> DataFrame:
    """Scan each ``row`` against every shard's automaton and return it with ``n_words`` and ``leaks``."""
    schema = from_arrow_type(FINDINGS)
    shards = _iter_benchmark_shards(benchmark, n_shards)

    def scan_shard(df: DataFrame, items: list) -> DataFrame:
        get_finder = cache_per_worker(
            rows.sparkSession,
            lambda shard_items: LeakFinder(shard_items, config),
            items,
        )
        findings = apply_text_udf(
            lambda texts, leaks: get_finder().scan(texts, leaks),
            schema,
            "row.text",
            F.col("leaks"),
        )
        return df.select("row", findings.alias("found")).select("row", "found.*")

    scanned = scan_shard(
        rows.select("row", F.lit(None).cast(schema["leaks"].dataType).alias("leaks")),
        next(shards),
    )
    for shard in shards:
        # Materialize each pass so that a worker holds only one automaton at a time.
        scanned = scan_shard(materialize(scanned, "leaks"), shard)
    return scanned


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove passages from ``text`` that match a window of any ``benchmark`` item (``item_id``, ``text``).

    An item's windows are its n-grams of ``window_words`` words, or the ``item_coverage`` fraction of its words
    if that is fewer. Adds ``n_words`` and ``n_hit`` (counted on the original text), ``longest_match`` (in words;
    0 without a leak), ``item_ids`` (distinct, sorted as strings) and ``removed_spans`` (byte offsets).

    Null texts have no words and stay null. Items without words match nothing; matches for an item with a
    null ID are removed but not listed. The benchmark's size is checked before broadcasting. If it exceeds
    ``shard_bytes``, it is sharded and a Bloom filter of at most ``filter_bytes`` is built. The corpus is then
    read twice, and only candidate documents are scanned once per shard. Neither limit affects the result.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "a window needs at least one word, and a coverage above 0 and at most 1"
        )
    rows = wrap_rows(docs)
    config = LeakWindowConfig(window_words, item_coverage)
    n_shards = (
        benchmark.agg(F.sum(F.octet_length(or_empty("text")) + 1)).first()[0] or 0
    ) // shard_bytes + 1
    if n_shards == 1:
        scanned = _scan_for_leaks(rows, benchmark, config, n_shards)
    else:
        flagged = _flag_leak_candidates(rows, benchmark, config, filter_bytes)
        candidates = _scan_for_leaks(
            flagged.where("is_suspect"), benchmark, config, n_shards
        )
        scanned = candidates.unionByName(
            flagged.where("NOT is_suspect"), allowMissingColumns=True
        )

    word_spans, byte_spans, item_ids = (
        F.coalesce(f"leaks.{name}", F.array())
        for name in ("words", "bytes", "item_ids")
    )
    return unwrap_rows(
        scanned,
        text=remove_spans(F.col("row.text"), byte_spans),
        n_words=F.col("n_words"),
        n_hit=total_length(word_spans),
        longest_match=F.coalesce("leaks.longest", F.lit(0)),
        item_ids=item_ids,
        removed_spans=byte_spans,
    )


def drop_rejoined_leaks(
    cleaned: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Drop rows from ``remove_benchmark_passages`` that still contain a leak. Pass the same ``settings`` to both.

    If one passage is nested inside another, removing it rejoins the outer passage. Modified texts are
    materialized and scanned separately so that no task needs two Python workers.
    The trade-off is that ``cleaned`` is computed twice.
    """
    modified = materialize(
        wrap_rows(cleaned.where("n_hit > 0")), "cut-texts"
    ).withColumn("text", F.col("row.text"))
    leak_free = unwrap_rows(
        remove_benchmark_passages(modified, benchmark, **settings).where("n_hit = 0")
    )
    return cleaned.where("n_hit = 0").union(leak_free)
