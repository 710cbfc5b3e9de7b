"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence matches the standard BPE output if and only if every adjacent pair does, so the
encoder never applies merges. At each position it picks the longest token compatible with the previous
one, and backtracks at a dead end. Failed positions are never revisited, so it runs in linear time.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from unicodedata import normalize, ucd_3_2_0

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwake.llm.rows import column, sanitize_text
from clickwake.llm.workers import MemoCache, prepare_workers, split_batches

IDS = "token_ids ARRAY<INT>"
DECODED = "decoded STRING"
# Tokenizer files map these bytes to themselves, and all other bytes to code points starting at 256.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
CODEPOINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - PRINTABLE_BYTES), 256))
# Offset added to a word's last byte when the vocabulary uses an end-of-word suffix.
END_OF_WORD = 256
WORD_CACHE_SIZE = 500_000
# Size of the direct-mapped pair cache (a prime). A collision evicts the previous entry.
PAIR_CACHE_SLOTS = 1_000_003

# Pre-tokenizer and normalizer configuration used by tokenizers that discard whitespace.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
NO_WHITESPACE_WORD_PATTERN = CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NO_WHITESPACE_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": NO_WHITESPACE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def get_stable_characters() -> str:
    """Return the Unicode 3.2 characters, which all versions of Python and `tokenizers` handle identically."""
    chars = map(chr, range(0x10000))
    return "".join(
        char for char in chars if ucd_3_2_0.category(char) not in ("Cn", "Cs", "Co")
    )


def _compile_word_pattern(characters: str, keep_whitespace: bool) -> re.Pattern:
    """Compile the standard word-splitting regex for these characters, either keeping or discarding whitespace.

    Expanding the Unicode classes into explicit character sets makes matching twice as fast.
    """
    letter, number, space = (
        re.escape("".join(regex.findall(char_class, characters)))
        for char_class in (r"\pL", r"\pN", r"\s")
    )
    other = f"[^{space}{letter}{number}]"
    if keep_whitespace:
        return re.compile(
            f" ?[{letter}]++|{CONTRACTIONS}| ?[{number}]+| ?{other}+|[{space}]+(?![^{space}])|[{space}]+"
        )
    return re.compile(f" ?+([{letter}]++|{CONTRACTIONS}|[{number}]|{other}+)")


class PreTokenizer:
    """Normalizes text and splits it into words according to a tokenizer config.

    Common configs use a fast path of plain string operations. Other configs, and texts with newer
    Unicode characters, fall back to the much slower normalizer and pre-tokenizer from `tokenizers`.
    """

    def __init__(self, config: dict):
        empty_vocab_config = {
            **config,
            "model": {**config["model"], "vocab": {}, "merges": []},
        }
        self._steps = tokenizers.Tokenizer.from_str(json.dumps(empty_vocab_config))
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"]
        self._spaced = not normalizer and pre_tokenizer.get("use_regex")
        self._bare = normalizer.get("normalizers") == LOWERCASE_NORMALIZERS and [
            step
            for step in pre_tokenizer.get("pretokenizers", ())
            if step.get("use_regex", True)
        ] == [NO_WHITESPACE_SPLIT_CONFIG]
        stable_chars = get_stable_characters()
        self._unsettled = re.compile(f"[^{re.escape(stable_chars)}]")
        # Some Unicode 3.2 uppercase letters have lowercase forms that were only added in later versions.
        self._words = _compile_word_pattern(
            "".join(sorted({*stable_chars, *stable_chars.lower()})), self._spaced
        )

    def __call__(self, text: str) -> list[str]:
        if self._spaced and not self._unsettled.search(text):
            return self._words.findall(text)
        if self._bare and not self._unsettled.search(text):
            # Match per-character lowercasing by bypassing Python's final-sigma rule.
            return self._words.findall(normalize("NFC", text).replace("Σ", "σ").lower())
        text = (
            self._steps.normalizer.normalize_str(text)
            if self._steps.normalizer
            else text
        )
        return [
            text[start:end]
            for _, (start, end) in self._steps.pre_tokenizer.pre_tokenize_str(text)
        ]


class BacktrackingEncoder:
    """Encodes a single word as token IDs. Tokens and words are represented as symbol strings, one character per byte."""

    def __init__(self, model: dict):
        self._suffix = model["end_of_word_suffix"]
        self._index_tokens(self._learn_merges(model["vocab"], model["merges"]))
        self._pair_table = array("q", [-1]) * PAIR_CACHE_SLOTS

    def _learn_merges(self, vocab: dict[str, int], merges: list) -> dict[int, str]:
        """Record each token's merge pair and rank, and return the symbol strings of all reachable tokens."""
        base_tokens = [text for text in vocab if len(text) == 1]
        symbols_by_id = {
            vocab[text]: text.translate(CODEPOINT_TO_BYTE) for text in base_tokens
        }
        if self._suffix:
            symbols_by_id |= {
                vocab[text + self._suffix]: self._as_word(
                    text.translate(CODEPOINT_TO_BYTE)
                )
                for text in base_tokens
            }
        self._made_at = dict.fromkeys(symbols_by_id, -1)
        self._halves, self._merged_at = {}, {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocab[left], vocab[right])
            token_id = vocab[left + right]
            if (
                pair[0] in symbols_by_id
                and pair[1] in symbols_by_id
                and self._stay_apart(*pair)
            ):
                symbols_by_id[token_id] = (
                    symbols_by_id[pair[0]] + symbols_by_id[pair[1]]
                )
                (
                    self._made_at[token_id],
                    self._halves[token_id],
                    self._merged_at[pair],
                ) = (rank, pair, rank)
        return symbols_by_id

    def _index_tokens(self, symbols_by_id: dict[int, str]) -> None:
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id, symbols in symbols_by_id.items():
            self._matcher.add_word(symbols, token_id)
        self._matcher.make_automaton()
        self._length = [
            len(symbols_by_id.get(token_id, ""))
            for token_id in range(max(symbols_by_id) + 1)
        ]
        self._shorter = [None] * len(self._length)
        for token_id, symbols in symbols_by_id.items():
            prefixes = (symbols[:end] for end in range(len(symbols) - 1, 0, -1))
            self._shorter[token_id] = next(
                map(self._matcher.get, filter(self._matcher.exists, prefixes)), None
            )

    def _as_word(self, symbols: str) -> str:
        return (
            symbols[:-1] + chr(ord(symbols[-1]) + END_OF_WORD)
            if self._suffix
            else symbols
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse rank order and check that no cross-boundary merge takes priority."""
        rank_limit = float("inf")
        while self._merged_at.get((left, right), rank_limit) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._halves[left][1]
            elif right in self._halves:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie here.
                rank_limit = self._made_at[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _compatible(self, left: int, right: int) -> int:
        """Return whether two tokens can be adjacent, using the lazily populated pair cache."""
        pair_key = left * len(self._length) + right
        entry = self._pair_table[pair_key % PAIR_CACHE_SLOTS]
        if entry >> 1 != pair_key:
            entry = self._pair_table[pair_key % PAIR_CACHE_SLOTS] = (
                pair_key << 1 | self._stay_apart(left, right)
            )
        return entry & 1

    def encode(self, word: str) -> bytes:
        """Return the word's token IDs as packed 32-bit integers."""
        token_lengths = self._length
        longest_prefix = self._shorter
        is_compatible = self._compatible
        symbols = self._as_word(word.encode().decode("latin-1"))
        longest_match = {
            end + 1 - token_lengths[token_id]: token_id
            for end, token_id in self._matcher.iter(symbols)
        }
        token_ids = array("i")
        dead_ends = set()
        position = 0
        candidate = longest_match[0]
        while position < len(symbols):
            if candidate is None:
                dead_ends.add(position)
                position -= token_lengths[token_ids[-1]]
                candidate = longest_prefix[token_ids.pop()]
            elif position + token_lengths[candidate] in dead_ends or (
                token_ids and not is_compatible(token_ids[-1], candidate)
            ):
                candidate = longest_prefix[candidate]
            else:
                token_ids.append(candidate)
                position += token_lengths[candidate]
                candidate = longest_match.get(position)
        return token_ids.tobytes()


class Encoder:
    """Encodes texts as token IDs, caching the results for frequent words."""

    def __init__(self, config: dict):
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        sorted_special_tokens = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted_special_tokens)) or '(?!)'})"
        )
        self._cut = PreTokenizer(config)
        self._words = MemoCache(
            BacktrackingEncoder(config["model"]).encode, WORD_CACHE_SIZE
        )

    def _encode_text(self, text: str) -> bytes:
        return b"".join(
            (
                array("i", [self._special[segment]])
                if segment in self._special
                else b"".join(map(self._words.__getitem__, self._cut(segment)))
            )
            for segment in self._special_pattern.split(text)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = [
            np.frombuffer(self._encode_text(text), np.int32)
            for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.int32()))


class Decoder:
    """Decodes token IDs to text using one contiguous token buffer and an offset table indexed by ID."""

    def __init__(self, config: dict):
        self._joins_bytes = config["decoder"] is not None
        bytes_by_id = {
            token_id: (
                text.translate(CODEPOINT_TO_BYTE).encode("latin-1")
                if self._joins_bytes
                else text.encode()
            )
            for text, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(token_bytes))]
        self._table = pa.Array.from_buffers(pa.binary(), len(token_bytes), buffers)

    def __call__(self, sequences: pa.Array) -> pa.Array:
        token_ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = sequences.offsets.to_numpy()
        valid_mask = (token_ids >= 0) & (token_ids < len(self._table))
        offsets = offsets - offsets[0]
        offsets -= np.searchsorted(np.flatnonzero(~valid_mask), offsets)
        token_lists = pa.ListArray.from_arrays(
            offsets, self._table.take(token_ids[valid_mask])
        )
        texts = pc.binary_join(token_lists, b"" if self._joins_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a `tokenizers` file, with or without an end-of-word suffix.

    The file is read on the driver. Each worker lazily builds the lookup tables it needs, once.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
        unsupported_token_options = ("normalized", "single_word", "lstrip", "rstrip")
        if (
            (model["type"], last_step.get("type"), last_step.get("add_prefix_space"))
            != ("BPE", "ByteLevel", False)
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in unsupported_token_options
            )
            or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    @functools.cached_property
    def encoder(self) -> Encoder:
        return Encoder(json.loads(self._definition))

    @functools.cached_property
    def decoder(self) -> Decoder:
        return Decoder(json.loads(self._definition))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}


def _map_column_batches(
    df: DataFrame,
    keep: Sequence[str],
    input_col: Column,
    result_ddl: str,
    transform: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Return the `keep` columns and those computed from `input_col`, in small batches since the output exceeds the input size."""
    prepare_workers(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    input_df = df.select(
        *(column(name) for name in keep if name.lower() not in result_schema.names),
        input_col,
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *result_schema])

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *transform(batch.columns[-1])],
                output_schema.names,
            )

    # Use positional column names because mapInArrow cannot handle names that contain a dot.
    return input_df.toDF(*map(str, range(len(input_df.columns)))).mapInArrow(
        transform_batches, output_schema
    )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, returning the `keep` columns and `token_ids` for every input row.

    No special tokens are added, but any that appear literally in the text map to their IDs. Null and
    empty texts produce no tokens. Rows are encoded independently, so document IDs may be null or
    duplicated, and empty input produces empty output. `round_trip` also adds the output of `decode`
    in the same pass. Any `keep` column with the same name as an output column is overwritten.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = broadcast_vocab.value.encoder(texts)
        return (
            [token_ids, broadcast_vocab.value.decoder(token_ids)]
            if round_trip
            else [token_ids]
        )

    return _map_column_batches(
        docs_df,
        keep,
        sanitize_text(text_column),
        f"{IDS}, {DECODED}" if round_trip else IDS,
        encode_batch,
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode token IDs, returning the `keep` columns and the `decoded` text for every input row.

    If the tokenizer file has no decoder, the raw vocabulary tokens are joined with spaces. Null and
    unknown IDs are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    A `keep` column named `decoded` is overwritten.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    token_ids = F.coalesce(column(ids_column), F.array())
    return _map_column_batches(
        df,
        keep,
        token_ids,
        DECODED,
        lambda sequences: [broadcast_vocab.value.decoder(sequences)],
    )
