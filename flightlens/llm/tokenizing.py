"""Wrap public tokenizers as functions that map a batch of texts to lists of token IDs."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from flightlens.llm.words import split_words
from flightlens.llm.workers import segment_offsets, cache_per_worker

Encoder = Callable[[pa.Array], pa.ListArray]

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
IDS = pa.list_(pa.uint32())

# Vocabulary files are a few megabytes. This caps the broadcast size if a path points to the wrong file.
MAX_FILE_BYTES = 64 * 1024 * 1024

# A worker evicts the less frequent half of its word cache when the cache exceeds this size.
MEMO_BYTES = 64 * 1024 * 1024
TEXTS_PER_CALL = 2048

# The same words with different spacing. A tokenizer that discards whitespace encodes both identically.
SPACING_PROBE = (
    "It's 42 well-known words, naïvely . spaced",
    " It's\t42\n\nwell-known  words,\r\nnaïvely . spaced ",
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a vocabulary file and the name of the library that loads it.

    Texts are encoded without BOS, EOS or padding tokens and are never truncated. The file is read
    on the driver and broadcast, so executors do not need a local copy.
    """

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Load a ``.json`` or ``.model`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in LIBRARIES or path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is no .json or .model vocabulary of at most {MAX_FILE_BYTES} bytes"
            )
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a digest that changes whenever the vocabulary or library version changes."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encoder(self, spark: SparkSession, by_word: bool = False) -> Encoder:
        """Return a function that Spark tasks can call to encode texts.

        ``by_word`` encodes each distinct word only once, which is several times faster. It produces the
        same IDs if the tokenizer splits on whitespace and discards it. Raises ``ValueError`` if per-word
        and full-text encoding differ on ``SPACING_PROBE``.
        """
        load = (
            _load_sentencepiece_encoder
            if self.library == "sentencepiece"
            else _load_json_encoder
        )
        if by_word:
            base_encoder = load(self.content)
            probe = pa.array(SPACING_PROBE)
            if (
                CachingWordEncoder(base_encoder)(probe).to_pylist()
                != base_encoder(probe).to_pylist()
            ):
                raise ValueError(
                    "this tokenizer keeps white space, so it cannot encode word by word"
                )
        get_encoder = cache_per_worker(
            spark,
            (lambda content: CachingWordEncoder(load(content))) if by_word else load,
            self.content,
        )
        return lambda texts: get_encoder()(texts)


def _make_batched_encoder(encode: Callable[[list[str]], list[list[int]]]) -> Encoder:
    def encode_in_batches(texts: pa.Array) -> pa.ListArray:
        batches = (
            texts[start : start + TEXTS_PER_CALL]
            for start in range(0, max(len(texts), 1), TEXTS_PER_CALL)
        )
        return pa.concat_arrays(
            [
                pa.array(encode(b.to_numpy(zero_copy_only=False).tolist()), IDS)
                for b in batches
            ]
        )

    return encode_in_batches


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return _make_batched_encoder(lambda texts: [model.encode(text) for text in texts])


def _load_json_encoder(content: bytes) -> Encoder:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return _make_batched_encoder(
        lambda texts: [
            enc.ids for enc in model.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )


class CachingWordEncoder:
    """An encoder that caches each word's token IDs in size-bounded Arrow arrays."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], IDS)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, n_words = split_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(segment_offsets(n_words)), ids.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Keep the first half: words are in first-seen order, so frequent ones tend to come first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        hit_mask = pc.is_in(self._words, distinct_words)
        cached_words = self._words.filter(hit_mask)
        new_words = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cached_words))
        )
        new_ids = self._encode(new_words)
        ids = pa.concat_arrays([self._ids.filter(hit_mask), new_ids])
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        # Each copy of the cache is larger than the last, so the memory pool cannot reuse the freed buffers.
        pa.default_memory_pool().release_unused()
        return ids.take(
            pc.index_in(distinct_words, pa.concat_arrays([cached_words, new_words]))
        )
