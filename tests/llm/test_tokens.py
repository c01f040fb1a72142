import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm import pieces, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def noisy(spark):
    """Random strings of characters that tokenizers treat specially, made up for the test."""
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(" \n\té▁aB1,.'!?|s<> 　漢") for _ in range(rng.randrange(50)))) for i in range(1500)]
    return spark.createDataFrame([*rows, (-1, "<|endoftext|> don't  <s>")], "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("values", [[0], [5, 5, 5], [], list(range(0, 9000, 3)), [0, 0, 10**9]])
def test_elias_fano(values):
    coded = token_files.EliasFano.encode(np.array(values, np.int64))
    assert coded.values().tolist() == values == [coded[i] for i in range(len(values))]


def test_elias_fano_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 3000, 10_000))
    coded = token_files.EliasFano.encode(ends)
    assert 8 * (coded.low.nbytes + coded.high.nbytes + coded.index.nbytes) / len(ends) < np.log2(ends[-1] / len(ends)) + 2.5


def test_shard_gives_each_document():
    ids, ends = np.arange(70_000, dtype=np.uint32), np.array([0, 3, 3, 50_000, 70_000])
    shard = token_files.Shard(token_files.pack(ids, ends))
    assert [len(shard[i]) for i in range(len(shard))] == [0, 3, 0, 49_997, 20_000] and shard[4][-1] == 69_999


def test_written_tokens_are_those_of_whole_texts(spark, noisy, documents, odd_documents, tmp_path):
    tokenizer = Tokenizer.from_file(BYTES)
    marked = ["<|endoftext|>", "a<|endoftext|>b, c", "x  <|endoftext|>  y", "<|endoftext|><|endoftext|>|", "<|endoftext", "end,<|endoftext|>,text<|endoftext|>"]
    special = spark.createDataFrame(list(enumerate(marked)), "doc_id long, text string")
    for i, df in enumerate([noisy, special, *documents, odd_documents, noisy.limit(0)]):
        token_files.write_tokens(df, str(tmp_path / str(i)), BYTES, end_id=2, shard_tokens=20_000)
        got = token_files.read_tokens(spark, str(tmp_path / str(i))).orderBy("start").collect()
        rows = df.select("doc_id", "text").collect()
        wanted = sorted((str(r.doc_id), [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in rows)
        assert sorted((str(r.doc_id), np.frombuffer(r.token_ids, "<u4").tolist()) for r in got) == wanted
        names = [r.doc_id for r in got]
        assert names == sorted(names, key=lambda x: (x is not None, x))
        assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_pieces_are_those_of_the_model(noisy, documents, odd_documents):
    model = SentencePieceProcessor(model_file=MODEL)
    for df in [noisy, *documents, odd_documents]:
        got = pieces.encode_pieces(df, MODEL, "doc_id", "text").collect()
        assert len(got) == df.count()
        for r in got:
            assert r.piece_ids == model.encode(r.text or "")
            assert r.round_trip == ("▁" not in (r.text or ""))


def test_rebuilt_tokenizer_agrees_with_the_model():
    codec = pieces.Codec(MODEL)
    words = [f" word{i % 97}ing{i}" for i in range(3000)]
    codec._checked(words)
    assert codec.differing == 0
    assert codec.tokenizer.decode(codec.tokenizer.encode(" Grüße 🎉", add_special_tokens=False).ids) == "Grüße 🎉"


def small_model(path, rule):
    """A unigram model written by hand: letters, a few words and byte fallback."""
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    rows = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256))]
    rows += [(c, -6 - i / 50, 1) for i, c in enumerate("▁abcdefghijklmnopqrstuvwxyz1é")]
    rows += [(w, -3.03 - i / 7, 1) for i, w in enumerate(["▁the", "the", "▁th", "he", "▁a", "ing", "in", "ab", "▁ab", "ba"])]
    for piece, score, kind in rows:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = True
    if rule:
        made = proto.ModelProto()
        made.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        model.normalizer_spec.precompiled_charsmap = made.normalizer_spec.precompiled_charsmap
    with open(path, "wb") as file:
        file.write(model.SerializeToString())


@pytest.mark.parametrize("rule", [None, "nfkc"])
def test_other_models(noisy, tmp_path, rule):
    path = str(tmp_path / "small.model")
    small_model(path, rule)
    model = SentencePieceProcessor(model_file=path)
    texts = ["the thing", "a \u3000b", "  abba  the ", "ﬁne ①", "ＡＢＣ ab", "\u3000", "", "in the 漢字 ing", "a\u00a0b"]
    codec = pieces.Codec(path)
    ids, begin = codec.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(begin, begin[1:])] == model.encode(texts)
    got = pieces.encode_pieces(noisy, path, "text").collect()
    assert all(r.piece_ids == model.encode(r.text) and r.verified for r in got)


def test_a_wrong_rebuild_is_reported(monkeypatch):
    right = pieces.merges
    monkeypatch.setattr(pieces, "merges", lambda model: right(model)[::-1])
    codec, texts = pieces.Codec(MODEL), pa.array(["internationalization unbelievable Grüße", ""])
    assert codec.agrees(texts, *codec.encode(texts)) == [False, True]
