"""SentencePiece models run by the tokenizers library.

The model file is parsed and rebuilt: its normaliser, the mark that stands for a
space, its pieces with their scores or merge order, and the fallback to bytes.
The ids are checked against the SentencePiece library on every distinct unit of
text; texts on which the two disagree are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import Tokenizer, decoders, models, normalizers

from marquee.llm import words as W
from marquee.llm.units import MARKS, UnitEncoder

MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6


def read_model(path: str) -> proto.ModelProto:
    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def merges(model: proto.ModelProto) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    rank = {p.piece: (-p.score, i) for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER)}
    pairs = [(order, cut, (piece[:cut], piece[cut:])) for piece, order in rank.items() for cut in range(1, len(piece)) if piece[:cut] in rank and piece[cut:] in rank]
    return [pair for _, _, pair in sorted(pairs)]


def rebuild(model: proto.ModelProto) -> Tokenizer:
    """A tokenizer for normalised texts that already begin with the space that the model adds in front."""
    unknown = model.trainer_spec.unk_id
    if model.trainer_spec.model_type == _BPE:
        vocabulary = {p.piece: i for i, p in enumerate(model.pieces)}
        core = models.BPE(vocabulary, merges(model), unk_token=model.pieces[unknown].piece, fuse_unk=True, byte_fallback=model.trainer_spec.byte_fallback)
    elif model.trainer_spec.model_type == _UNIGRAM:
        # Texts never match control pieces; a character that Unicode reserves for internal use keeps them apart.
        names = [p.piece if p.type in (_NORMAL, _USER, _BYTE) else f"\uffff{p.piece}" for p in model.pieces]
        core = models.Unigram([(name, p.score) for name, p in zip(names, model.pieces)], unknown, model.trainer_spec.byte_fallback)
    else:
        raise ValueError("only unigram and byte-pair models can be rebuilt")
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Replace(" ", MARK)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), decoders.Strip(" ", 1, 0)])
    return tokenizer


def can_cut(model: proto.ModelProto) -> bool:
    """Whether no piece joins a character with a space after it, or a letter with a mark, so that texts can be cut there."""
    joined = re.compile(f"[^{MARK}]{MARK}|[A-Za-zÀ-ÿ][{re.escape(MARKS)}]")
    return not any(joined.search(p.piece) for p in model.pieces)


class Codec:
    """Encodes and decodes batches with one model. ``differing`` counts distinct units on which the libraries disagree."""

    def __init__(self, path: str):
        self.model = read_model(path)
        spec = self.model.normalizer_spec
        self.prefix, self.trim = " " * spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.tokenizer, self.whole = rebuild(self.model), SentencePieceProcessor(model_proto=self.model.SerializeToString())
        self.normalizer = normalizers.Precompiled(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False  # done here, for the whole text
        spec.precompiled_charsmap = b""
        self.reference = SentencePieceProcessor(model_proto=self.model.SerializeToString())
        self.encoder = UnitEncoder(self._checked, can_cut(self.model))
        self.differing = 0
        raw = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b"" if p.type == _CONTROL else b" \xe2\x81\x87 " if p.type == _UNKNOWN else p.piece.replace(MARK, " ").encode() for p in self.model.pieces]
        self.limits = np.append(0, np.cumsum([len(r) for r in raw]))
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)

    def _checked(self, units: list[str]) -> list[list[int]]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        self.differing += sum(own != other for own, other in zip(ids, self.reference.encode(units, num_threads=1)))
        return ids

    def agrees(self, texts: pa.Array, ids: np.ndarray, begin: np.ndarray) -> list[bool]:
        """Whether the SentencePiece library gives the same ids for each text; whole texts are only compared once a unit differed."""
        if not self.differing:
            return [True] * len(texts)
        limits = begin.tolist()
        return [self.whole.encode(t or "") == ids[a:b].tolist() for t, a, b in zip(texts.to_pylist(), limits, limits[1:])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text begins in them (and the last ends)."""
        texts = [t or "" for t in texts.to_pylist()]
        if self.normalizer:
            texts = [self.normalizer.normalize_str(t) for t in texts]
        if self.trim:
            texts = [re.sub(" {2,}", " ", t).lstrip(" ").rstrip(" " + MARK) for t in texts]
        return self.encoder(pa.array([self.prefix + t if t else "" for t in texts], pa.large_string()))

    def decode(self, ids: np.ndarray, begin: np.ndarray) -> list[str]:
        """The texts of the ids, without the space in front."""
        first, size = self.limits[ids], self.limits[ids.astype(np.int64) + 1] - self.limits[ids]
        end = np.append(0, np.cumsum(size))
        data = self.bytes[np.repeat(first - end[:-1], size) + np.arange(end[-1])].tobytes()
        cuts = end[begin].tolist()
        return [data[a + len(self.prefix) : b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@cache
def _codec(path: str) -> Codec:
    """One codec for all tasks of a Python worker, so that they share the units seen."""
    return Codec(path)


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in batches:
            for low, high in W.pieces(batch.column("text")):
                part = batch.slice(low, high - low)
                ids, begin = codec.encode(part.column("text"))
                same = [a == b for a, b in zip(codec.decode(ids, begin), part.column("text").to_pylist())]
                lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.record_batch([part.column("row"), lists, pa.array(same), pa.array(codec.agrees(part.column("text"), ids, begin))], ["row", "piece_ids", "round_trip", "verified"])

    return run


def encode_pieces(docs: DataFrame, model_file: str, *columns: str) -> DataFrame:
    """The given columns of each document, ``piece_ids``, ``round_trip`` (decoding gives the text back) and ``verified``.

    ``verified`` is false where the SentencePiece library gives other ids.

    ``model_file`` is a SentencePiece model that all executors can read.  Null and
    empty texts have no ids, and repeated rows are encoded each.  A text that the model
    normalises doesn't come back as it was.
    """
    rows = docs.select(F.struct(*columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType([rows.schema["row"], StructField("piece_ids", ArrayType(IntegerType())), StructField("round_trip", BooleanType()), StructField("verified", BooleanType())])
    return rows.mapInArrow(_encode(model_file), schema).select("row.*", "piece_ids", "round_trip", "verified")
