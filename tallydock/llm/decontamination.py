"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for each. A binary
search for every suffix of every benchmark item then finds all occurrences of the item's windows,
from which the longest verbatim matches are derived. Documents are not shuffled.

The benchmark is broadcast in blocks sized by byte count, and the corpus is scanned once per block.
Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    expand_ranges,
    find_group_indices,
    is_run_start,
    build_struct_lists,
)
from tallydock.llm.clusters import skew_join
from tallydock.llm.suffix_array import MaximalMatches, SuffixArray, SymbolSequence
from tallydock.llm.tasks import Columns, temp_column_name, with_text_fields
from tallydock.llm.words import ALPHANUMERIC, split_words
from tallydock.sources.folders import Workspace

_SEARCH_RESULT_SCHEMA = (
    "n_words long, hit_spans array<struct<start long, end long>>, "
    "matches array<struct<item_id string, length long, start long, item_start long>>"
)
_SHARD_BYTES = 2 << 20
_ITEM_SEPARATOR_BASE = 1 << 62
_ITEM_OVERHEAD_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Match the ``text`` of ``docs`` against the items (``item_id, text``) of ``benchmark``.

    Words are runs of letters and digits, with A-Z lowercased. A window is an n-gram of ``window``
    words from an item, or the whole item if shorter. Adds these columns, with offsets in words:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by a matching window;
    - ``hit_spans``: the matched ranges, as ``start`` and exclusive ``end``;
    - ``matches``: the ``length``, ``start`` and ``item_start`` of the longest verbatim match for
      each matching item, sorted by ``item_id``, with ties broken by earliest position;
    - ``contaminated``: true if ``n_hit`` is positive and at least ``min_percent`` of ``n_words``.

    All rows are returned, including duplicates and null ids. Existing columns are preserved unless
    they have one of these names. A null text has no words. Items with the same id, including null,
    are treated as one item. An empty benchmark produces no matches.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items_df = (
        items_df.toDF("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    )
    total_bytes = F.sum(
        F.octet_length(F.concat_ws("", *items_df.columns)) + _ITEM_OVERHEAD_BYTES
    )
    num_blocks = math.ceil((items_df.agg(total_bytes).first()[0] or 1) / block_bytes)
    if num_blocks == 1:
        result_df = _search_documents(docs, _broadcast_benchmark(items_df, window))
    else:
        result_df = _search_in_blocks(docs, items_df, window, num_blocks)
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        "hit_spans", zero, lambda acc, span: acc + span.end - span.start
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return result_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, returning only the input columns."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    annotated_df = find_contamination(nested_df, benchmark, **options)
    return annotated_df.filter(~F.col("contaminated")).select("row.*")


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, with the start offset and length of each window."""

    item_ids: pa.DictionaryArray
    symbols: SymbolSequence
    starts: np.ndarray
    lengths: np.ndarray


def _broadcast_benchmark(
    items_df: DataFrame, window: int
) -> Broadcast[_BenchmarkBlock]:
    item_ids, texts = (col.combine_chunks() for col in items_df.toArrow().columns)
    words = split_words(texts, ALPHANUMERIC, lower=True)
    symbols = SymbolSequence.of(words, _ITEM_SEPARATOR_BASE)
    lengths = np.minimum(words.counts, window)
    window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = expand_ranges(symbols.bounds[:-1], window_counts)
    # Sort windows by first word so consecutive searches access the same part of the suffix array.
    order = np.argsort(symbols.values[starts])
    encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
    block = _BenchmarkBlock(
        encoded_ids, symbols, starts[order], np.repeat(lengths, window_counts)[order]
    )
    return items_df.sparkSession.sparkContext.broadcast(block)


def _search_documents(
    docs: DataFrame, broadcast_block: Broadcast[_BenchmarkBlock]
) -> DataFrame:
    def search_shard(texts: pa.Array) -> Columns:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        block = broadcast_block.value
        shard = SymbolSequence.of(words)
        suffix_array = SuffixArray(shard.values)
        matches = suffix_array.maximal_matches(
            block.symbols.values, block.starts, block.lengths
        )
        return (
            words.counts,
            _compute_hit_spans(matches, shard),
            _longest_match_per_item(matches, shard, block),
        )

    return with_text_fields(
        docs, search_shard, _SEARCH_RESULT_SCHEMA, slice_bytes=_SHARD_BYTES
    )


def _compute_hit_spans(matches: MaximalMatches, shard: SymbolSequence) -> pa.Array:
    order = np.argsort(matches.starts)
    starts = matches.starts[order]
    max_ends = np.maximum.accumulate(starts + matches.lengths[order])
    is_span_start = starts > np.append(-1, max_ends)[:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    doc_indices = find_group_indices(shard.bounds, starts)
    doc_starts = shard.bounds[doc_indices]
    return build_struct_lists(
        doc_indices,
        len(shard.bounds) - 1,
        start=starts - doc_starts,
        end=ends - doc_starts,
    )


def _longest_match_per_item(
    matches: MaximalMatches, shard: SymbolSequence, block: _BenchmarkBlock
) -> pa.Array:
    doc_indices = find_group_indices(shard.bounds, matches.starts)
    item_indices = find_group_indices(block.symbols.bounds, matches.query_starts)
    item_starts = matches.query_starts - block.symbols.bounds[item_indices]
    id_codes = block.item_ids.indices.to_numpy()[item_indices]
    order = np.lexsort(
        (item_starts, matches.starts, -matches.lengths, id_codes, doc_indices)
    )
    best = order[is_run_start(doc_indices[order], id_codes[order])]
    longest_matches = pa.record_batch(
        {
            "owner": doc_indices[best],
            "item_id": block.item_ids.dictionary.take(id_codes[best]),
            "length": matches.lengths[best],
            "start": matches.starts[best] - shard.bounds[doc_indices[best]],
            "item_start": item_starts[best],
        }
    ).sort_by(
        [("owner", "ascending"), ("item_id", "ascending")], null_placement="at_start"
    )
    fields = {name: longest_matches[name] for name in longest_matches.column_names[1:]}
    return build_struct_lists(doc_indices[best], len(shard.bounds) - 1, **fields)


def _search_in_blocks(
    docs: DataFrame, items_df: DataFrame, window: int, num_blocks: int
) -> DataFrame:
    """Search for each benchmark block in turn and merge the results per distinct text."""
    join_key = temp_column_name()
    text_hash = F.unhex(F.sha2(F.concat_ws("", "text"), 256))
    texts_df = docs.select("text", text_hash.alias(join_key))
    block_results = []
    with Workspace(docs.sparkSession, "contamination") as workspace:
        items_df = workspace.hold(items_df)
        for block_index in range(num_blocks):
            in_block = (
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
            )
            broadcast_block = _broadcast_benchmark(items_df.filter(in_block), window)
            # Keep unmatched texts for the first block so that every text gets a word count.
            result_df = _search_documents(texts_df, broadcast_block).filter(
                F.lit(block_index == 0) | (F.size("matches") > 0)
            )
            block_results.append(workspace.hold(result_df.drop("text").distinct()))
            broadcast_block.destroy()
        merged_df = (
            reduce(DataFrame.union, block_results)
            .groupBy(join_key)
            .agg(
                F.max("n_words").alias("n_words"),
                _merge_spans(F.flatten(F.collect_list("hit_spans"))).alias("hit_spans"),
                _keep_longest_matches(F.flatten(F.collect_list("matches"))).alias(
                    "matches"
                ),
            )
        )
        merged_df = workspace.keep(merged_df)
    keyed_df = docs.withColumn(join_key, text_hash).drop(*merged_df.columns[1:])
    return skew_join(keyed_df, merged_df, [join_key]).drop(join_key)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Starts and ends can safely be sorted independently."""
    starts = F.array_sort(spans["start"])
    ends = F.array_sort(spans["end"])
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))


def _keep_longest_matches(matches: Column) -> Column:
    """Keep the longest match per item id, since an id can appear in several blocks."""

    def negate_length(match: Column) -> Column:
        return match.withField("length", -match["length"])

    sorted_matches = F.transform(
        F.sort_array(F.transform(matches, negate_length)), negate_length
    )
    return F.aggregate(
        sorted_matches,
        F.slice(sorted_matches, 1, 1),
        lambda acc, match: F.when(
            F.element_at(acc, -1)["item_id"].eqNullSafe(match["item_id"]), acc
        ).otherwise(F.array_append(acc, match)),
    )
