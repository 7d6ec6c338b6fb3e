"""Encoding and decoding against the sentencepiece library, and the character map against its normaliser."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from riskframe.llm.sentencepiece_codec import Codec, decode_ids, encode_texts

# Made-up texts with unusual characters.
TEXTS = ["", None, " ", "Hello  wörld\n a\tb", "  edge  ", "ＡＢ　ﬁ①½ é x", "日本語 😀👩‍👩‍👧 ok", "\u0000​<s> </s> ▁", "a" * 5000 + " b" * 5000]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip_and_offsets_equal_the_library(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids string")
    rows = {r.doc_id: r for r in decode_ids(encode_texts(docs, model_path), model_path).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        text = text or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].decoded == library.decode(ids)
        ends = np.frombuffer(rows[i].ends, "<u4")[1:-1].tolist()
        expected = [len(text[:b].encode()) for _, b in library.encode_as_offset_mapping(text)["offsets"]]
        pieces = library.encode(text, out_type=str)
        whole = [not p.startswith("<0x") for p in pieces]  # the library gives characters, not bytes, for single-byte pieces
        assert [e for e, w in zip(ends, whole, strict=True) if w] == [e for e, w in zip(expected, whole, strict=True) if w]
        assert not ends or ends[-1] == len(text.encode())


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_character_map_equals_the_library_normaliser(model_path, rule, squeeze):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(open(model_path, "rb").read())
    made = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.NormalizerSpec()
    spec.ParseFromString(made.serialized_normalizer_spec())
    proto.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    codec = Codec(proto.SerializeToString())
    for text in filter(None, TEXTS):
        text = text.replace("\u0000", "")
        expected, origin = codec.processor.normalize(text, with_offsets=True)
        found, places = codec.align(text.encode())
        assert found.decode() == expected
        starts = np.cumsum([0, *(len(c.encode()) for c in expected)])
        if expected:  # else there is no piece to place
            assert [len(text[:i].encode()) for i in origin] == places[starts].tolist()


def test_empty_table(spark, model_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert decode_ids(encode_texts(docs, model_path), model_path).collect() == []
