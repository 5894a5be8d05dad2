"""Test word- and byte-level substring deduplication and their indexes against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import substring_dedup
from spokehouse.llm.disk_queue import DiskQueue, build_spillable_table
from spokehouse.llm.documents import with_doc_key
from spokehouse.llm.fm_index import FMIndex
from spokehouse.llm.induced_sort import ARRAY_BLOCKS, sort_suffixes
from spokehouse.llm.substring_dedup import remove_repeated_words
from spokehouse.llm.suffix_dedup import remove_repeated_bytes, repeated_strings
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    make_edge_case_rows,
    generate_words,
    make_docs_with_duplicates,
)

# The smaller limit forces most shards to be split repeatedly, until the longest anchors are used.
SHARD_BOUNDS = [1 << 20, 200]


def brute_force(
    rows: list[tuple], tokenize, window: int, keep_first: bool
) -> list[tuple]:
    """Return ``(id, kept tokens, token count, removed count, removed spans)`` for each row."""
    documents = sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0))
    tokens_by_row = {row: tokenize((row[1] or "").encode()) for row in documents}
    ngrams_by_row = {
        row: [tokens[i : i + window] for i in range(len(tokens) - window + 1)]
        for row, tokens in tokens_by_row.items()
    }
    ngram_counts = Counter(
        ngram for ngrams in ngrams_by_row.values() for ngram in ngrams
    )
    seen = set()
    results = {}
    for row in documents:
        removed_mask = [False] * len(tokens_by_row[row])
        for i, ngram in enumerate(ngrams_by_row[row]):
            if ngram in seen if keep_first else ngram_counts[ngram] > 1:
                removed_mask[i : i + window] = [True] * window
            seen.add(ngram)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        kept_tokens = [
            token
            for token, is_removed in zip(tokens_by_row[row], removed_mask)
            if not is_removed
        ]
        spans = [(run[0], run[-1] + 1) for run in removed_runs]
        results[row] = (
            row[0],
            kept_tokens,
            len(removed_mask),
            sum(removed_mask),
            spans,
        )
    return [results[row] for row in rows]


def make_corpus(length: int) -> list[tuple]:
    rng = Random(3)
    repetitive_rows = [
        (9100, "a\tb\n\nc  d " * 30),
        (9101, "x" * 3000),
        (9102, "A b c d " * 30),
    ]
    return (
        make_docs_with_duplicates(rng, 150, length)
        + make_edge_case_rows(rng)
        + repetitive_rows
    )


def collect_results(result_df) -> list[tuple]:
    return to_sorted_tuples(
        (*row[:-1], [tuple(span) for span in row.spans]) for row in result_df.collect()
    )


@pytest.mark.parametrize("max_shard_bytes", SHARD_BOUNDS)
def test_remove_repeated_words_keeps_only_first_occurrence(spark, max_shard_bytes):
    rows = make_corpus(120)
    expected = brute_force(rows, lambda text: tuple(text.split()), 20, keep_first=True)
    assert 0 < sum(row[3] > 0 for row in expected) < len(rows)
    result_df = remove_repeated_words(
        make_docs_df(spark, rows), max_shard_bytes=max_shard_bytes
    )
    assert collect_results(result_df) == to_sorted_tuples(
        (doc_id, b" ".join(tokens).decode(), *rest)
        for doc_id, tokens, *rest in expected
    )


@pytest.mark.parametrize("max_shard_bytes", SHARD_BOUNDS)
def test_remove_repeated_bytes_removes_all_occurrences(spark, max_shard_bytes):
    rows = make_corpus(60)
    expected = brute_force(rows, bytes, 60, keep_first=False)
    assert 0 < sum(row[3] > 0 for row in expected) < len(rows)
    result_df = remove_repeated_bytes(
        make_docs_df(spark, rows), 60, max_shard_bytes, 512, report_from=35
    )
    removal_df = result_df.drop("n_repeated")
    assert collect_results(removal_df) == to_sorted_tuples(
        (doc_id, bytes(tokens), *rest) for doc_id, tokens, *rest in expected
    )
    expected_reported = brute_force(rows, bytes, 35, keep_first=False)
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_repeated")
    ) == to_sorted_tuples((row[0], row[3]) for row in expected_reported)


def test_line_shared_by_many_documents_is_indexed_in_bounded_shards(spark, monkeypatch):
    def bounded_search(passages, window: int):
        assert passages.nbytes < 1 << 21
        return original_search(passages, window)

    original_search = substring_dedup.later_occurrences
    rng = Random(4)
    monkeypatch.setattr(substring_dedup, "later_occurrences", bounded_search)
    shared_line = generate_words(rng, 20)
    rows = [
        (i, " ".join(generate_words(rng, 5) + shared_line + generate_words(rng, 5)))
        for i in range(30_000)
    ]
    expected = brute_force(rows, lambda text: tuple(text.split()), 20, keep_first=True)
    result_df = remove_repeated_words(
        make_docs_df(spark, rows), max_shard_bytes=1 << 20
    )
    assert collect_results(result_df) == to_sorted_tuples(
        (doc_id, b" ".join(tokens).decode(), *rest)
        for doc_id, tokens, *rest in expected
    )


def test_shard_exceeding_memory_limits_is_sorted_on_disk():
    rng, block_rows = Random(6), 256
    texts = [bytes(rng.choices(b"abc", k=500)) for _ in range(80)]
    texts[70] = texts[70][:100] + texts[3][100:]
    chunks = (texts[i : i + 4] for i in range(0, 80, 4))
    batches = (pa.record_batch({"text": chunk, "count": [101] * 4}) for chunk in chunks)
    allocated_before = pa.total_allocated_bytes()
    shard = build_spillable_table(batches, max_bytes=4000)
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and shard.nbytes > 4 * ARRAY_BLOCKS * block_rows
    )

    repeated, offsets = repeated_strings(shard, [400], block_rows)
    substring_counts = Counter(text[i : i + 400] for text in texts for i in range(101))
    assert (
        np.flatnonzero(repeated).tolist()
        == [
            offset + i
            for offset, text in zip(offsets, texts)
            for i in range(101)
            if substring_counts[text[i : i + 400]] > 1
        ]
        != []
    )


def test_documents_with_same_id_are_ordered_by_hash(spark):
    docs_df = make_docs_df(spark, [(1, "one two three"), (1, "one two four")])
    earlier, later = (
        row.text for row in with_doc_key(docs_df).orderBy("doc_hash").collect()
    )
    result_df = remove_repeated_words(docs_df, window=2).select("text")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [(earlier,), (later.split()[-1],)]
    )


def test_ignores_matches_below_min_length_or_spanning_documents(spark):
    text = Random(1).randbytes(600).hex()
    rows = [(1, text[:399]), (2, text[399:800]), (3, text[:799]), (4, "é" * 200 + "!")]
    removed_counts = dict(
        remove_repeated_bytes(make_docs_df(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert removed_counts == {1: 0, 2: 400, 3: 400, 4: 0}


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("block_rows", [1, 5, 1000])
def test_induced_sort_returns_suffix_order_and_lcp_lengths(block_rows):
    rng = Random(block_rows)
    texts = [[], [1], [2] * 70, [1, 2] * 40, [3, 1, 2, 1, 2] * 17]
    texts += [rng.choices(range(1, 4), k=rng.randrange(150)) for _ in range(12)]
    for text in texts:
        actual = np.concatenate(
            list(sort_suffixes(np.array(text, np.uint16), block_rows))
        )
        suffix_order = sorted(
            range(len(text) + 1), key=lambda i: text[i:], reverse=True
        )
        lcp_lengths = [
            len(commonprefix([text[a:], text[b:]]))
            for a, b in zip(suffix_order, suffix_order[1:])
        ]
        assert actual.tolist() == list(
            map(list, zip(suffix_order, [-1, *suffix_order], [0, *lcp_lengths]))
        )


def test_disk_queue_preserves_order_after_spilling():
    with DiskQueue(max_in_memory=2) as queue:
        for priority, values in [(5, [1, 2]), (3, [3, 4, 5]), (5, [6]), (3, [7])]:
            queue.push(priority, np.array(values))
        assert [queue.pop(1).tolist(), queue.pop().tolist()] == [[3, 4, 5], [7]]
        assert queue.pop().tolist() == [1, 2, 6] and queue.lowest() is None


def test_matching_statistics_of_unindexed_stream_match_brute_force():
    rng = Random(5)
    indexed = [*rng.choices(range(5), [1, 9, 9, 9, 9], k=400), 0]
    stream = rng.choices(range(7), [1, 9, 9, 9, 9, 1, 1], k=300)
    lengths, _ = FMIndex(np.array(indexed), 6).matching_statistics(np.array(stream))
    for end, length in enumerate(lengths, start=1):
        suffixes = [bytes(stream[end - size : end]) for size in range(min(end, 6) + 1)]
        assert length == max(
            len(suffix)
            for suffix in suffixes
            if suffix in bytes(indexed) and 0 not in suffix
        )
