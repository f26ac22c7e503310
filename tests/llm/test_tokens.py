import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talentgrid.llm import token_files
from talentgrid.llm.packing import first_fit_decreasing, pack_documents
from talentgrid.llm.token_files import (pack, read_token_files, token_file_digests, unpack,
                                        write_token_files)
from talentgrid.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import ODD_ROWS, documents, prose

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = st.text(st.sampled_from("ab1é́Σ.,'s \n\t\x1c\x85 　​"), max_size=30)


@pytest.mark.parametrize("name", FILES)
def test_ids_are_those_of_the_whole_text(name):
    encoder, plain = Encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(st.none(), TEXTS, st.text(max_size=20)), min_size=1, max_size=8))
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, a, b in zip(texts, offsets, offsets[1:]):
            assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids
    check()


@pytest.mark.parametrize("name", FILES)
def test_new_words_are_encoded_together(name):
    encoder, plain = Encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    handed = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return plain.encode_batch_fast(texts, **options)
    encoder.tokenizer = Counting()
    # The last text is made up: it spells out the tokenizer's own mark.
    for text in " ".join(f"w{i}" for i in range(2000)), "x a<|endoftext|>b y":
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(handed) < 100


def test_new_words_of_a_byte_level_tokenizer_are_encoded_as_plain_text():
    encoder, plain = Encoder(tokenizer_path(FILES[0])), Tokenizer.from_file(tokenizer_path(FILES[0]))
    handed = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return plain.encode_batch_fast(texts, **options)
    encoder.tokenizer = Counting()
    text = " ".join(f"é{i},\nw" for i in range(500))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(encoder.mark in x for x in handed) == 1  # only for the first word of the text


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_streams_give_back_their_numbers(numbers):
    assert unpack(*pack(np.array(numbers, np.uint32)), len(numbers)).tolist() == numbers


def test_token_files_hold_every_document_in_order(spark):
    rng = random.Random(1)
    rows = ODD_ROWS + [(rng.randrange(10**6), prose(rng, rng.randrange(200))) for _ in range(50)]
    path = tempfile.mkdtemp() + "/files"
    write_token_files(documents(spark, rows), path, tokenizer_path(FILES[0]), 2)
    plain = Tokenizer.from_file(tokenizer_path(FILES[0]))
    want = {(i, tuple(plain.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in rows}
    files = read_token_files(spark, path).orderBy("place").collect()
    assert {(r.doc_id, tuple(r.ids)) for r in files} == want and len(files) == len(rows)
    assert [r.doc_id for r in files] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for got, row in zip(sorted(token_file_digests(spark, path).collect(), key=lambda r: r.start), files):
        crc = zlib.crc32(np.array(row.ids, "<u4").tobytes())
        assert tuple(got) == (row.doc_id, start, len(row.ids), crc)
        start += len(row.ids)


def test_each_document_is_ranked_once(spark, monkeypatch, tmp_path):
    ranked, rank = spark.sparkContext.accumulator(0), token_files._rank

    def watched(batches, rank_of):
        for batch in rank(batches, rank_of):
            ranked.add(batch.num_rows)
            yield batch
    monkeypatch.setattr(token_files, "_rank", watched)
    write_token_files(documents(spark, [(i, "a b") for i in range(40)]), str(tmp_path), tokenizer_path(FILES[0]), 2)
    assert ranked.value == 40


def test_first_fit_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(3).integers(1, 101, 500)
    bins, offsets = first_fit_decreasing(sizes, 100)
    used = []
    for piece in np.argsort(-sizes, kind="stable"):
        first = next((b for b, n in enumerate(used) if n + sizes[piece] <= 100), len(used))
        used += [0] * (first == len(used))
        assert (bins[piece], offsets[piece]) == (first, used[first])
        used[first] += sizes[piece]


def test_packed_pieces_hold_each_token_once(spark):
    rng = random.Random(2)
    rows = ODD_ROWS + [(i, prose(rng, rng.randrange(1, 900))) for i in range(40)]
    capacity = 256
    pieces = pack_documents(documents(spark, rows), tokenizer_path(FILES[1]), 1, capacity).toPandas()
    plain = Tokenizer.from_file(tokenizer_path(FILES[1]))
    tokens = sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert pieces["length"].sum() == tokens
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= capacity
    for i, text in rows[-40:]:
        ids = plain.encode(text, add_special_tokens=False).ids + [1]
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["ids_crc32"].tolist() == [
            zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()) for a, n in zip(own["start"], own["length"])]
    assert pieces["sequence_id"].nunique() < tokens / capacity * 1.05 + 1


def test_empty_table(spark):
    none = documents(spark, ODD_ROWS[:1]).limit(0)
    assert pack_documents(none, tokenizer_path(FILES[1]), 1).count() == 0
    path = tempfile.mkdtemp() + "/files"
    write_token_files(none, path, tokenizer_path(FILES[0]), 2)
    assert token_file_digests(spark, path).count() == 0
