"""Byte-level BPE that encodes each distinct word in the corpus once.

1. Each task splits its texts into words, one block of documents at a time, and records the word
   at each position. The block's distinct words are bucketed by hash.
2. A shuffle sends identical words from all blocks to the same task, which encodes each word once
   and reuses its token ids for every request.
3. A second shuffle returns the token ids to their block, where they are reassembled by position.

A frequent word is sent once per block rather than once per occurrence, which avoids hot keys.
Words, positions and ids are shuffled as compressed payloads, a fraction of the size of one row
per item. Decoding looks up the ids in a broadcast table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import pickle
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from postpulse.llm.arrays import as_lists, bounded_ranges, list_sizes, sizes_to_offsets
from postpulse.llm.corpus import sanitise_text
from postpulse.llm.workers import broadcast_model
from postpulse.operators.joins import get_shuffle_partitions

# Standard byte-level BPE pre-tokenisation: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16.0, the version tiktoken uses for splitting.
_POST_UNICODE_16_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"

BLOCK_WORDS = 2_000_000
MAX_TOKENS = 2**22

_MAX_BUCKETS = 4096
_WORD_CACHE_SIZE = 2**21
_WORD_BATCH_SIZE = 2**16
_ID_BATCH_SIZE = 2**18
_POSITIONS_BUCKET = -1
_SHUFFLE_SCHEMA = "block BINARY, bucket INT, payload BINARY"
_SHUFFLE_ARROW_SCHEMA = pa.schema(
    {"block": pa.binary(), "bucket": pa.int32(), "payload": pa.binary()}
)

Ranks = Mapping[bytes, int]
Key = tuple[int | None, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a local file with one Base64 token and its rank per line."""
    with open(path, "rb") as lines:
        entries = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs_df: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_words: int = BLOCK_WORDS,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's BIGINT `keys` and token `ids`, encoding each `pattern` match separately.

    There are no special tokens. Null or empty text produces no ids. Encoding an n-byte word takes
    O(n log n) time, so very long texts and words are supported. Duplicate rows and null keys are
    encoded normally. Other columns are ignored, and empty input produces empty output.

    A block is flushed after the document that brings it to `block_words`, which bounds task memory.
    Words are distributed across the session's shuffle partitions. A task that sees more than two
    million distinct words evicts the least recently used and re-encodes them if they reappear.
    """

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reassemble(batches, keys)

    blocks = _group_encoded_blocks(docs_df, ranks, pattern, block_words, keys)
    return blocks.applyInArrow(reassemble, _encoded_schema(keys))


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode the `ids` column to bytes, adding or replacing the `decoded` column.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, gives null.
    """
    broadcast_tokens = broadcast_model(encoded_df.sparkSession, _token_table(ranks))

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _join_token_bytes(id_lists, broadcast_tokens.value)

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def round_trip(
    docs_df: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_words: int = BLOCK_WORDS,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute `decode(encode(docs_df))` with one Python worker per task instead of two.

    Also adds `packed`: the ids as little-endian 32-bit integers, the format training jobs read.
    """
    broadcast_tokens = broadcast_model(docs_df.sparkSession, _token_table(ranks))

    def reassemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in _reassemble(batches, keys):
            packed = [
                ids.values.to_numpy().astype("<u4").tobytes() for ids in encoded["ids"]
            ]
            decoded = _join_token_bytes(encoded["ids"], broadcast_tokens.value)
            yield encoded.append_column("decoded", decoded).append_column(
                "packed", packed
            )

    blocks = _group_encoded_blocks(docs_df, ranks, pattern, block_words, keys)
    schema = f"{_encoded_schema(keys)}, decoded BINARY, packed BINARY"
    return blocks.applyInArrow(reassemble_and_decode, schema)


def split_words(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Iterator[list[str]]:
    """Yield the matches of `pattern` in each text, using Unicode 16.0 letter and digit classes.

    The `regex` module also recognises newer letters and digits. These are masked while matching,
    so the text is split as if they were unassigned.
    """
    splitter = regex.compile(pattern)
    masking_flags = pc.match_substring_regex(
        texts, _POST_UNICODE_16_CHARACTERS
    ).to_pylist()
    for value, needs_masking in zip(texts, masking_flags):
        text = value.as_py()
        if needs_masking:
            masked = regex.sub(_POST_UNICODE_16_CHARACTERS, _NONCHARACTER, text)
            yield [
                text[match.start() : match.end()] for match in splitter.finditer(masked)
            ]
        else:
            yield splitter.findall(text)


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Pieces form a linked list indexed by start offset. An end of 0 marks a piece already merged.
    ends = list(range(1, size + 2))
    prev = list(range(-1, size))
    pairs = [(get_rank(word[i : i + 2]), i, i + 2) for i in range(size - 1)]
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != stop:
            continue
        ends[start], ends[middle], prev[stop] = stop, 0, start
        if start and (rank := get_rank(word[prev[start] : stop])) is not None:
            heapq.heappush(heap, (rank, prev[start], stop))
        if stop < size and (rank := get_rank(word[start : ends[stop]])) is not None:
            heapq.heappush(heap, (rank, start, ends[stop]))
    return [ranks[word[i : ends[i]]] for i in range(size) if ends[i]]


def _validate_vocabulary(ranks: Ranks) -> None:
    if len(ranks) > MAX_TOKENS or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"a vocabulary needs all 256 bytes, and at most {MAX_TOKENS} tokens"
        )


def _token_table(ranks: Ranks) -> pa.RecordBatch:
    _validate_vocabulary(ranks)
    return pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "token": list(ranks)}
    )


def _join_token_bytes(id_lists: pa.Array, token_table: pa.RecordBatch) -> pa.Array:
    sizes, texts = list_sizes(id_lists), []
    for row_slice in bounded_ranges(sizes, _ID_BATCH_SIZE):
        tokens = token_table["token"].take(
            pc.index_in(id_lists[row_slice].flatten(), token_table["id"])
        )
        texts.append(pc.binary_join(as_lists(tokens, sizes[row_slice]), b""))
    return pc.if_else(id_lists.is_valid(), pa.concat_arrays(texts), None)


def _encoded_schema(keys: Sequence[str]) -> str:
    return ", ".join([*(f"`{key}` BIGINT" for key in keys), "ids ARRAY<INT>"])


def _group_encoded_blocks(
    docs_df: DataFrame,
    ranks: Ranks,
    pattern: str,
    block_words: int,
    keys: Sequence[str],
) -> GroupedData:
    """Apply both shuffles, grouping each block's word positions with its words' token ids."""
    _validate_vocabulary(ranks)
    broadcast_ranks = broadcast_model(docs_df.sparkSession, dict(ranks))
    buckets = min(get_shuffle_partitions(docs_df), _MAX_BUCKETS)
    split = partial(
        _split_blocks, pattern=pattern, block_words=block_words, buckets=buckets
    )
    block_partition = F.pmod(F.hash("block"), F.lit(buckets))
    partition_id = F.when(
        F.col("bucket") == _POSITIONS_BUCKET, block_partition
    ).otherwise(F.col("bucket"))
    return (
        docs_df.select(
            *(F.col(key).cast("long") for key in keys), sanitise_text().alias("text")
        )
        # Sort so that a retried task produces the same blocks regardless of input row order.
        .sortWithinPartitions(*keys, "text")
        .mapInArrow(split, _SHUFFLE_SCHEMA)
        .repartitionById(buckets, partition_id)
        .mapInArrow(partial(_encode_words, ranks=broadcast_ranks), _SHUFFLE_SCHEMA)
        .groupBy("block")
    )


class _Block:
    """A block of documents, dictionary-encoded as one word id per position."""

    def __init__(self) -> None:
        self.keys: list[Key] = []
        self.lengths = array("I")
        self.positions = array("I")
        self.numbers: dict[str, int] = defaultdict(count().__next__)

    def add(self, key: Key, words: list[str]) -> None:
        self.keys.append(key)
        self.lengths.append(len(words))
        self.positions.extend(map(self.numbers.__getitem__, words))

    def parcels(self, buckets: int) -> dict[int, bytes]:
        """Serialise the distinct words by bucket, and the layout under `_POSITIONS_BUCKET`."""
        # Small integers compress well, so assign ids from 1 by descending frequency. Words that
        # occur once come last, in order of appearance, so 0 can mean "the next singleton word".
        positions = np.asarray(self.positions)
        words = list(self.numbers)
        counts = np.bincount(positions)
        order = np.argsort(-counts, kind="stable")
        requests = defaultdict(list)
        word_buckets = array("I")
        for word_id in order.tolist():
            word = words[word_id].encode()
            word_buckets.append(zlib.crc32(word) % buckets)
            requests[word_buckets[-1]].append(word)
        remapped_ids = np.where(counts > 1, np.argsort(order) + 1, 0).astype(np.uint32)[
            positions
        ]
        layout = self.keys, *map(
            _pack_numbers, (self.lengths, word_buckets, remapped_ids)
        )
        # 0xFF is a safe delimiter because it never occurs in valid UTF-8.
        packed = {
            bucket: zstandard.compress(b"\xff".join(group))
            for bucket, group in requests.items()
        }
        return {_POSITIONS_BUCKET: pickle.dumps(layout), **packed}


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, block_words: int
) -> Iterator[_Block]:
    block = _Block()
    for batch in batches:
        *keys, texts = batch.columns
        for *key, words in zip(
            *(key.to_pylist() for key in keys), split_words(texts, pattern)
        ):
            block.add(tuple(key), words)
            if len(block.positions) + len(block.keys) >= block_words:
                yield block
                block = _Block()
    if block.keys:
        yield block


def _split_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, block_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Step 1: emit each block's payloads, keyed by content hash so different blocks never mix."""
    for block_index, block in enumerate(_iter_blocks(batches, pattern, block_words)):
        payloads = block.parcels(buckets)
        prefix = f"{TaskContext.get().partitionId()}/{block_index}/".encode()
        block_id = hashlib.blake2b(
            b"".join([prefix, *payloads.values()]), digest_size=16
        ).digest()
        columns = [[block_id] * len(payloads), list(payloads), list(payloads.values())]
        yield pa.record_batch(columns, schema=_SHUFFLE_ARROW_SCHEMA)


def _encode_words(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Step 2: replace each payload of words with per-word token counts and the token ids."""

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: bytes) -> bytes:
        return array("I", merge_word(word, ranks.value)).tobytes()

    def encode_request(request: bytes) -> bytes:
        ids = list(map(encode_word, zstandard.decompress(request).split(b"\xff")))
        sizes = np.fromiter(map(len, ids), np.uint32) // 4
        values = array("I", b"".join(ids))
        return pickle.dumps((_pack_numbers(sizes), _pack_numbers(values)))

    for batch in batches:
        payloads = [
            (
                payload.as_py()
                if bucket == _POSITIONS_BUCKET
                else encode_request(payload.as_py())
            )
            for bucket, payload in zip(batch["bucket"].to_pylist(), batch["payload"])
        ]
        yield pa.record_batch(
            [batch["block"], batch["bucket"], payloads], schema=_SHUFFLE_ARROW_SCHEMA
        )


def _reassemble(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Step 3: look up the token ids for each word position in a block, in batches of documents."""
    payloads = pa.Table.from_batches(batches).sort_by("bucket")["payload"]
    (key_values, *layout), *responses = map(pickle.loads, payloads.to_pylist())
    lengths, word_buckets, word_ids = map(_unpack_numbers, layout)
    empty = np.empty(0, np.int32)
    sizes = np.concatenate([empty, *(_unpack_numbers(sizes) for sizes, _ in responses)])
    values = np.concatenate(
        [empty, *(_unpack_numbers(values) for _, values in responses)]
    )
    if len(sizes) != len(word_buckets):
        raise RuntimeError(
            "a block lacks some of its words; did the input change during the job?"
        )
    ids_by_word = as_lists(values, sizes).take(
        np.argsort(np.argsort(word_buckets, kind="stable"))
    )

    singletons = np.flatnonzero(word_ids == 0)
    word_offsets = sizes_to_offsets(lengths)
    word_ids -= 1
    word_ids[singletons] = np.arange(
        len(word_buckets) - len(singletons), len(word_buckets)
    )
    for row_slice in bounded_ranges(lengths + 1, _WORD_BATCH_SIZE):
        ids_by_position = ids_by_word.take(
            word_ids[word_offsets[row_slice.start] : word_offsets[row_slice.stop]]
        )
        token_offsets = ids_by_position.offsets.take(
            sizes_to_offsets(lengths[row_slice])
        )
        ids = pa.ListArray.from_arrays(token_offsets, ids_by_position.values)
        columns = (
            pa.array(column, pa.int64()) for column in zip(*key_values[row_slice])
        )
        yield pa.record_batch([*columns, ids], names=[*keys, "ids"])


def _pack_numbers(numbers: Iterable[int]) -> bytes:
    """Compress 32-bit integers, grouping bytes by significance because the high bytes repeat."""
    byte_planes = np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_numbers(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return byte_planes.T.copy().view("<i4").ravel()
