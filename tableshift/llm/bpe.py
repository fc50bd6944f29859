"""Byte-level BPE encoding and decoding between text and token ids.

Each task deduplicates the words in its texts, encodes the distinct words using a trie, and maps the
ids back to every occurrence. There is no shuffle, and even a word that makes up a third of the
corpus costs a task no more than any other. The ids match those of the ``tokenizers`` library.
"""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import batched, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tableshift.llm.batches import (
    SLICE_SIZE,
    list_array,
    sizes_to_offsets,
    map_slices,
    map_text_slices,
    split_by_size,
    split_words,
)
from tableshift.llm.merges import WORD_END, Merges, TrieEncoder

# More text per trie deduplicates more words; this limit keeps task memory within about 300 MB.
TRIE_TEXT_BYTES = 2**25

_RUNS_PER_BATCH = 256
# Lowercase letters of the Latin, Greek and Cyrillic scripts.
_LOWERCASE_LETTERS = "".join(regex.findall(r"\p{Ll}", "".join(map(chr, range(0x530)))))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class BpeTokenizer:
    """Column functions for a tokenizer file, which only needs to exist on the driver.

    Null and empty texts encode to empty arrays, and null or empty arrays decode to empty strings.
    Texts may have any length. Special tokens in the text are encoded as their ids; none are added.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _require_supported(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        escaped_specials = map(
            regex.escape, sorted(self._specials, key=len, reverse=True)
        )
        self._special_pattern = regex.compile(
            f"({'|'.join(escaped_specials) or '(?!)'})"
        )
        self._word_pattern = _word_pattern(config["pre_tokenizer"], tokenizer)
        self._keeps_small_letters = self._split_runs([_LOWERCASE_LETTERS]) == [
            _LOWERCASE_LETTERS,
            "",
        ]
        self._merges = _read_merges(config["model"], self._specials)
        tokens = [
            tokenizer.id_to_token(token_id)
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self._glue = b"" if config["decoder"] else b" "
        self._decoded = pa.array(
            map(_token_to_bytes if config["decoder"] else str.encode, tokens)
        )

    def encode(self, text_col: str) -> Column:
        """Encode a text column to arrays of token ids."""
        return map_text_slices(self._encode, text_col, "array<int>", TRIE_TEXT_BYTES)

    def decode(self, ids_col: str) -> Column:
        """Decode a column of token ids to text, skipping null and unknown ids.

        If the tokenizer file has no decoder, the raw token strings are joined with spaces.
        """
        return map_slices(self._decode, col(ids_col), "string")

    def round_trip(self, text_col: str) -> Column:
        """Encode and decode in a single UDF, returning a struct of ``ids`` and ``decoded`` text."""

        def encode_and_decode(texts: pa.Array) -> Iterator[pa.Array]:
            for ids in self._encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], ["ids", "decoded"]
                )

        return map_text_slices(
            encode_and_decode,
            text_col,
            "ids array<int>, decoded string",
            TRIE_TEXT_BYTES,
        )

    def encode_packed(self, text_col: str) -> Column:
        """Encode text to a binary value of little-endian 32-bit ids, as read by training jobs."""

        def encode_to_binary(texts: pa.Array) -> Iterator[pa.Array]:
            for ids in self._encode(texts):
                buffers = 4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype(
                    "<u4"
                )
                yield pa.Array.from_buffers(
                    pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
                )

        return map_text_slices(encode_to_binary, text_col, "binary", TRIE_TEXT_BYTES)

    def _encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode texts by splitting them into runs, then words, deduplicating at both levels."""
        slices = (
            texts[span]
            for span in split_by_size(pc.binary_length(texts).to_numpy(), SLICE_SIZE)
        )
        runs, offsets = zip(*map(self._runs, slices), strict=True)
        runs = pa.chunked_array(runs).dictionary_encode().combine_chunks()
        # Release the memory Arrow has freed; trie traversal needs as much again for Python objects.
        pa.default_memory_pool().release_unused()
        run_ids = self._run_ids(runs.dictionary)
        indices = runs.indices
        for slice_offsets in offsets:
            yield _concat_lists(run_ids, indices[: slice_offsets[-1]], slice_offsets)
            indices = indices[slice_offsets[-1] :]

    def _runs(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into runs on whitespace if the tokenizer drops it, else keep them whole."""
        return (
            split_words(texts)
            if self._word_pattern
            else (texts, np.arange(len(texts) + 1))
        )

    def _run_ids(self, runs: pa.Array) -> pa.ListArray:
        """Encode runs. Most are a single word of lowercase letters and skip pre-tokenization."""
        is_word = pc.match_substring_regex(runs, f"^[{_LOWERCASE_LETTERS}]+$")
        is_word = is_word.to_numpy(zero_copy_only=False) & self._keeps_small_letters
        pretokenized, offsets = self._words(runs.filter(~is_word))
        words = pa.concat_arrays(
            [pretokenized, runs.filter(is_word).cast(pretokenized.type)]
        ).dictionary_encode()
        offsets = np.append(offsets, np.arange(len(pretokenized), len(words)) + 1)
        ids = _concat_lists(self._word_ids(words.dictionary), words.indices, offsets)
        return ids.take(np.argsort(np.argsort(is_word, kind="stable"), kind="stable"))

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        special_indices = pc.index_in(words, pa.array(self._specials, words.type))
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], pa.list_(pa.int32())
        )
        indices = pc.coalesce(special_indices, np.arange(len(words)) + len(special_ids))
        return pa.concat_arrays(
            [special_ids, TrieEncoder(self._merges).encode(words)]
        ).take(indices)

    def _words(self, runs: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize runs, returning the flattened words and per-run offsets."""
        batches = batched(runs.to_numpy(zero_copy_only=False), _RUNS_PER_BATCH)
        chunks = [pa.array(self._split_runs(batch), pa.string()) for batch in batches]
        delimited = pa.chunked_array(chunks, pa.string()).combine_chunks()
        run_ends = (
            pc.indices_nonzero(pc.equal(delimited, "")).to_numpy().astype(np.int64)
        )
        return delimited.filter(pc.not_equal(delimited, "")), sizes_to_offsets(
            np.diff(run_ends, prepend=-1) - 1
        )

    def _split_runs(self, runs: Sequence[str]) -> list[str]:
        """Return the words of each run, followed by an empty string as a delimiter.

        Runs are split in one batch unless they contain characters that regex engines may classify
        differently: whitespace, control characters, and those newer than Python's Unicode tables.
        """
        joined = " ".join(runs) + " "
        if (
            self._word_pattern
            and joined.isprintable()
            and not self._special_pattern.search(joined)
        ):
            normalized = self._normalize(joined)
            if normalized.count(" ") == len(runs):
                return regex.findall(self._word_pattern, normalized)
        return [word for run in runs for word in (*self._split_run(run), "")]

    def _split_run(self, run: str) -> Iterator[str]:
        for index, part in enumerate(self._special_pattern.split(run)):
            if index % 2:
                yield part
            else:
                words = self._pre_tokenizer.pre_tokenize_str(self._normalize(part))
                yield from (_token_to_bytes(word).decode() for word, _ in words)

    def _normalize(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._decoded))
        )
        tokens = self._decoded.take(valid_ids)
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        joined = pc.binary_join(list_array(offsets, tokens.drop_null()), self._glue)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate each group delimited by ``offsets``."""
    selected = lists.take(indices)
    return list_array(selected.offsets.to_numpy()[offsets], selected.values)


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 up to the space and non-printable bytes they stand for."""
    non_printable = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(zip(count(256), non_printable, strict=False))


_ALPHABET = _byte_alphabet()


def _token_to_bytes(name: str) -> bytes:
    return name.translate(_ALPHABET).encode("latin-1")


def _read_merges(model: dict, special_tokens: dict[str, int]) -> Merges:
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    ids = {}
    for token, token_id in vocabulary.items():
        stem = token.removesuffix(suffix)
        if token not in special_tokens and WORD_END not in (
            token_bytes := _token_to_bytes(stem)
        ):
            ids[token_bytes + WORD_END * (stem != token)] = token_id
    merge_pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    parts = {
        vocabulary[left + right]: (vocabulary[left], vocabulary[right])
        for left, right in merge_pairs
    }
    ranks = {pair: rank for rank, pair in enumerate(parts.values())}
    is_ordered = all(
        ranks.get(parts.get(part), -1) < ranks[pair] for pair in ranks for part in pair
    )
    if len(parts) < len(merge_pairs) or not is_ordered:
        raise ValueError(
            "every token must come from one merge, after the merges of its parts"
        )
    return Merges(ids, ranks, parts, bool(suffix))


def _word_pattern(config: dict, tokenizer: Tokenizer) -> str | None:
    """Return a regex matching a word or a space if the tokenizer drops whitespace, else None."""
    split_step, *other_steps = config.get("pretokenizers", [config])
    split_settings = (
        split_step["type"],
        split_step.get("behavior"),
        split_step.get("invert"),
    )
    if (
        split_settings != ("Split", "Removed", True)
        or "Regex" not in split_step["pattern"]
    ):
        return None
    if any(
        step.get("use_regex", True) or step["add_prefix_space"] for step in other_steps
    ):
        return None
    sample_words = tokenizer.pre_tokenizer.pre_tokenize_str(" a \t\n\v\f\r. ")
    if [word for word, _ in sample_words] != ["a", "."]:
        return None
    return f"({split_step['pattern']['Regex']})| "


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (model["type"], decoder["type"]) != ("BPE", "ByteLevel")
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE with literal special tokens is supported"
        )
