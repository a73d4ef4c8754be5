import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwave.llm.batches import (
    find_word_spans,
    slice_batches,
    hash_spans,
    get_utf8_buffer,
    rebatch_by_key,
)
from cellwave.llm.groups import union_components
from tests.llm.support import reference_components, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x00\xa0"), min_size=1))
def test_word_spans_and_hashes_are_independent_of_adjacent_text(texts):
    buffer, offsets = get_utf8_buffer(pa.array(["before", *texts]).slice(1))
    spans = find_word_spans(buffer, offsets)
    words = [
        buffer[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ]
    assert [word.decode() for word in words] == [
        w for text in texts for w in split_words(text)
    ]
    assert np.diff(spans.first).tolist() == [len(split_words(text)) for text in texts]
    for word, word_hash in zip(words, hash_spans(buffer, spans.starts, spans.ends)):
        expected = hash_spans(
            np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
        )
        assert expected.tolist() == [word_hash]


def test_slice_batches_preserves_rows():
    texts = ["x" * 5000, None, "", *["y" * 100] * 50]
    batch = pa.record_batch({"text": texts})
    chunks = list(slice_batches([batch.slice(0, 0), batch], "text", 1000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) < 10


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batch_keys = ([1, 1], [], [1, 2], [2], [2, 3, 4])
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2, 2, 3], [4]]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find_matches_reference_connected_components(edges):
    roots = np.arange(30)
    for edge_batch in (edges[::2], edges[1::2]):
        union_components(roots, *np.array(edge_batch, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_components(range(30), edges)
