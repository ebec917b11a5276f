"""Word lookups for text columns, using a map literal, a broadcast variable or a join."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from postpulse.functions.text import extract_words
from postpulse.operators.joins import LookupTable

INLINE_WORDS = 20_000
BROADCAST_BYTES = 256 * 2**20

_INLINE_ENTRY_BYTES = 512


class WordLookup:
    """A lookup table that maps each unique `word` to an `entry` of any type.

    Small tables are inlined as literals, and others are broadcast up to `BROADCAST_BYTES` (about
    five million words). Both strategies avoid a shuffle and support batch and streaming input.
    Larger tables fall back to a join against the exploded words. That join does not support
    streaming DataFrames, so streaming jobs must run it inside `foreachBatch`.
    """

    def __init__(self, table: DataFrame) -> None:
        table = table.select("word", "entry")
        self._find_all = _build_literal_lookup(table)
        if not self._find_all:
            self._lookup = LookupTable.of(table)
            if self._lookup.measured["bytes"] <= BROADCAST_BYTES:
                self._find_all = _build_broadcast_lookup(self._lookup.rows)

    def with_entries(self, rows: DataFrame, text: str, output_col: str) -> DataFrame:
        """Add `output_col` with one entry per word from `extract_words`, null for unknown words."""
        if self._find_all:
            return rows.withColumn(output_col, self._find_all(extract_words(text)))
        sorted_words = F.sort_array(F.collect_list(F.struct("pos", "entry")))
        entries = F.filter(sorted_words, lambda word: word["pos"].isNotNull())["entry"]
        return self._by_join(rows, text, entries.alias(output_col))

    def with_total(self, rows: DataFrame, text: str, output_col: str) -> DataFrame:
        """Add `output_col` with the sum of the numeric entries for the text's known words."""
        zero = F.lit(0.0)

        def add(acc: Column, entry: Column) -> Column:
            return acc + F.coalesce(entry, zero)

        if self._find_all:
            return rows.withColumn(
                output_col, F.aggregate(self._find_all(extract_words(text)), zero, add)
            )
        return self._by_join(
            rows, text, F.coalesce(F.sum("entry"), zero).alias(output_col)
        )

    def _by_join(self, rows: DataFrame, text: str, agg_expr: Column) -> DataFrame:
        text_key = F.unhex(F.sha2(text, 256)).alias("_text_key")
        texts = rows.select(text).dropna().distinct()
        words = texts.select(text_key, text).select(
            "_text_key", F.posexplode_outer(extract_words(text)).alias("pos", "word")
        )
        results = (
            self._lookup.join_to(words, ["word"], "left")
            .groupBy("_text_key")
            .agg(agg_expr)
        )
        keyed = rows.select("*", text_key)
        return (
            LookupTable.of(results)
            .join_to(keyed, ["_text_key"], "left")
            .drop("_text_key")
        )


def _build_literal_lookup(table: DataFrame) -> Callable[[Column], Column] | None:
    """Return a function mapping words to entries, or None if the table is too large to inline.

    Spark map lookups are linear scans, so words are hashed into many small buckets and each
    lookup scans only one of them.
    """
    pair_json = F.to_json(F.create_map("word", "entry"))
    inlinable_pairs = table.select(
        F.when(F.octet_length(pair_json) <= _INLINE_ENTRY_BYTES, pair_json)
    )
    pairs = [row[0] for row in inlinable_pairs.take(INLINE_WORDS + 1)]
    if len(pairs) > INLINE_WORDS or None in pairs:
        return None

    buckets: list[dict] = [{} for _ in range(len(pairs) // 2 + 1)]
    for word, entry in (json.loads(pair).popitem() for pair in pairs):
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = entry
    entry_type = table.schema["entry"].dataType
    maps = F.from_json(
        F.lit(json.dumps(buckets)), ArrayType(MapType(StringType(), entry_type))
    )

    def find_entry(word: Column) -> Column:
        return F.try_element_at(
            F.get(maps, (F.crc32(word) % len(buckets)).cast("int")), word
        )

    return lambda words: F.transform(words, find_entry)


def _build_broadcast_lookup(table: DataFrame) -> Callable[[Column], Column]:
    """Return a vectorized Arrow UDF that maps words to entries using a broadcast hash table."""
    words, entries = table.toArrow().columns
    index = pd.Index(words.to_pandas())
    broadcast_table = table.sparkSession.sparkContext.broadcast(
        (index, entries.combine_chunks())
    )

    @F.arrow_udf(ArrayType(table.schema["entry"].dataType))
    def find_all(word_lists: pa.Array) -> pa.Array:
        word_index, entry_array = broadcast_table.value
        indices = word_index.get_indexer(
            word_lists.flatten().to_numpy(zero_copy_only=False)
        )
        offsets = pc.subtract(word_lists.offsets, word_lists.offsets[0])
        values = entry_array.take(pa.array(indices, mask=indices < 0))
        return pa.ListArray.from_arrays(offsets, values, mask=word_lists.is_null())

    return find_all
