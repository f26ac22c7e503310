import gc
import weakref

import numpy as np
import pyarrow as pa

from talentgrid.llm.buffers import SLICE_BYTES, SpanHasher
from talentgrid.llm.tokens import encoded_slices, tokenizer_path


def test_a_worker_gives_up_its_encoder_when_it_goes_on_to_other_work():
    path = tokenizer_path("byte_bpe_50k.json")
    list(encoded_slices(iter([pa.record_batch({"text": ["some words"]})]), path, 2))
    encoders = [weakref.ref(x) for x in gc.get_objects() if type(x).__name__ == "Encoder" and hasattr(x, "known")]
    assert any(x() for x in encoders)
    SpanHasher(np.zeros(10, np.uint8))
    gc.collect()
    assert not any(x() for x in encoders)


def test_equal_spans_of_a_very_long_text_have_equal_hashes():
    data = np.tile(np.arange(100, dtype=np.uint8), SLICE_BYTES // 100 + 2)
    hashes = SpanHasher(data)(np.array([0, SLICE_BYTES, 1]), np.array([50, SLICE_BYTES + 50, 51]))
    short = SpanHasher(data[:50])(np.array([0]), np.array([50]))
    assert hashes[0] == hashes[1] == short[0] != hashes[2]
