"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each direction is a single map over the rows, with no shuffle. The vocabulary is broadcast; its size
depends only on the tokenizer file, not on the corpus.
"""

import json
import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from spikeyard.llm.batches import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    chunk_text_batches,
)
from spikeyard.llm.frames import ROW, unwrap, wrap

# Byte-level pre-tokenizer regex. Merges never cross pre-token boundaries.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
# Bytes that map to their own code point in vocabulary files. The rest map to 256 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WORD_ENDS = " \n.,;:!?"
_IS_WORD_END = np.isin(np.arange(256), list(_WORD_ENDS.encode()))
# Unicode planes from this code point on contain no letters, numbers or whitespace.
_END_OF_LETTERS = 0x40000
_WORD_CACHE_SIZE = 400_000

Merges = dict[tuple[int, int], tuple[int, int]]


@cache
def _build_pretokenizer_pattern() -> str:
    """Build the pre-tokenizer regex, expanding its character classes to explicit ranges.

    The set of letters varies by Unicode version, so the ranges come from `tokenizers`, the library
    that defines the file format. It is imported locally because nothing else needs it.
    """
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, _END_OF_LETTERS)]))

    def expand_class(char_class: str) -> str:
        runs = Split(Regex(f"[^{char_class}]+"), "removed").pre_tokenize_str(all_chars)
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)

    return _PRETOKENIZER_TEMPLATE.format(
        **{name: expand_class(char_class) for name, char_class in _CLASSES.items()}
    )


def load_vocabulary(path: str) -> dict:
    """Load a byte-level BPE model in the JSON format of the `tokenizers` library.

    Returns a dict with the pre-tokenizer `pattern`, `byte_ids`, `merges` (mapping an id pair to its
    rank and merged id), the `special` token ids, and `strings` (the bytes of each token id).
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    if (
        (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pretokenizer["add_prefix_space"]
        or set(_WORD_ENDS) & set("".join(special))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    unprintable = sorted(set(range(256)) - set(_PRINTABLE))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(unprintable)}
    ids = model["vocab"]
    id_to_bytes = {
        i: bytes(map(char_to_byte.get, token))
        for token, i in ids.items()
        if token not in special
    }
    id_to_bytes |= {i: content.encode() for content, i in special.items()}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return {
        "pattern": _build_pretokenizer_pattern(),
        "byte_ids": [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        "merges": {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        },
        "special": special,
        "strings": pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        ),
    }


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges in rank order, leftmost first, in O(n log n) time.

    The symbols form a doubly linked list between two sentinels, and a heap holds the candidate
    merges. A merge leaves stale heap entries for its neighbours; these are skipped when popped.
    """
    symbols = [None, *symbols, None]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    get_merge = merges.get
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    while heap:
        merge, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_merge((symbols[pos], symbols[second_pos])) is not merge:
            continue
        symbols[pos], symbols[second_pos] = merge[1], None
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if candidate := get_merge((symbols[left], symbols[pos])):
            heappush(heap, (candidate, left))
        if candidate := get_merge((symbols[pos], symbols[right])):
            heappush(heap, (candidate, pos))
    return [symbol for symbol in symbols if symbol is not None]


def _make_word_encoder(vocabulary: dict) -> Callable[[bytes], bytes]:
    """Build a cached function that encodes a text segment as packed int32 token ids."""
    byte_ids, merges, special = (
        vocabulary[key] for key in ("byte_ids", "merges", "special")
    )
    pretokenize = re.compile(vocabulary["pattern"]).findall
    special_patterns = map(re.escape, sorted(special, key=len, reverse=True))
    split_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})").split

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: bytes) -> bytes:
        ids = []
        for segment in split_special(word.decode(errors="replace")):
            if segment in special:
                ids.append(special[segment])
                continue
            for pretoken in pretokenize(segment):
                ids += merge_symbols(
                    [byte_ids[byte] for byte in pretoken.encode()], merges
                )
        return pack(f"{len(ids)}i", *ids)

    return encode_word


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return guaranteed pre-token boundaries: the space before a word and the end of a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    delimiter_pos = np.flatnonzero(_IS_WORD_END[data[1:-1]]) + 1
    is_word_start = (data[delimiter_pos] == ord(" ")) & ~_MAY_BE_SPACE[
        data[delimiter_pos + 1]
    ]
    is_boundary[offsets] = is_boundary[
        delimiter_pos[is_word_start | _IS_LETTER[data[delimiter_pos - 1]]]
    ] = True
    return np.flatnonzero(is_boundary)


def _encode_texts(texts: pa.Array, vocabulary: dict) -> pa.ListArray:
    """Convert texts to token ids, encoding each distinct word only once."""
    # Workers reuse broadcast values across tasks, so a word cache stored here is reused too.
    if "encode_word" not in vocabulary:
        vocabulary["encode_word"] = _make_word_encoder(vocabulary)
    data, offsets = flatten_to_bytes(texts)
    boundaries = _word_bounds(data, offsets)
    words = binary_array(data, boundaries).dictionary_encode()
    encoded = list(map(vocabulary["encode_word"], words.dictionary.to_numpy(False)))
    packed_ids, word_offsets = flatten_to_bytes(
        pa.array(encoded, pa.binary()).take(words.indices)
    )
    row_offsets = word_offsets[np.searchsorted(boundaries, offsets)] // 4
    return pa.ListArray.from_arrays(
        row_offsets.astype(np.int32), packed_ids.view(np.int32)
    )


def _decode_ids(id_lists: pa.ListArray, vocabulary: dict) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    id_to_bytes = vocabulary["strings"]
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_bytes)))
    data, token_offsets = flatten_to_bytes(id_to_bytes.take(valid_ids))
    row_offsets = token_offsets[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = [
        str(data[start:end], "utf-8", "replace") for start, end in pairwise(row_offsets)
    ]
    return pa.array(texts, pa.string())


def _convert_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, results: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches) if "ids" in results else batches:
        ids = (
            _encode_texts(batch["text"], shared.value)
            if "ids" in results
            else batch["ids"]
        )
        columns = [
            ids if name == "ids" else _decode_ids(ids, shared.value) for name in results
        ]
        yield pa.record_batch([batch[ROW], *columns], [ROW, *results])


def _convert(
    df: DataFrame, vocabulary: dict, input_col: str, *results: str
) -> DataFrame:
    """Replace `input_col` with the `results` columns; other columns pass through unchanged."""
    wrapped_df = wrap(df, input_col)
    wrapped_df = wrapped_df.withColumn(
        ROW, wrapped_df[ROW].withField(input_col, lit(False))
    )
    schema = StructType([wrapped_df.schema[ROW]])
    for name in results:
        schema.add(name, ArrayType(IntegerType()) if name == "ids" else StringType())
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)
    convert = partial(_convert_batches, shared=broadcast_vocabulary, results=results)
    return unwrap(wrapped_df.mapInArrow(convert, schema), *results).drop(input_col)


def encode(docs: DataFrame, vocabulary: dict) -> DataFrame:
    """Replace each row's `text` with its token `ids`.

    Null or empty text yields no ids. Texts are never truncated, and special tokens that appear in
    the text are encoded as their own ids. An existing `ids` column is overwritten. Duplicate rows
    are preserved, and empty input produces empty output.
    """
    return _convert(docs, vocabulary, "text", "ids")


def decode(df: DataFrame, vocabulary: dict) -> DataFrame:
    """Replace each row's token `ids` with the decoded `text`.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. An existing `text`
    column is overwritten.
    """
    return _convert(df, vocabulary, "ids", "text")


def round_trip(docs: DataFrame, vocabulary: dict) -> DataFrame:
    """Encode as in `encode` and add a `decoded` text column, without a second Python worker."""
    return _convert(docs, vocabulary, "text", "ids", "decoded")
