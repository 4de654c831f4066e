"""SentencePiece encoding and decoding of whole texts with an existing vocabulary.

The encoder is a shared-prefix Viterbi search. The distinct marked words of a
batch are sorted, which lays them out as a trie in depth-first order; the
forward state of each prefix is kept until a word leaves it, so a prefix that
many words share is searched once.

In a byte-pair vocabulary two pieces may follow each other only if merging their
characters would leave exactly these two. One path through a word satisfies
that, so the forward state of a prefix is its one possible last piece, and the
result equals the merge procedure's.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import slices

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
MARKED_WORD = re.compile(" +[^ ]*")
MAX_KNOWN = 60_000
MAX_PAIRS = 200_000
MAX_KNOWN_LETTERS = 40
TEXT_BYTES = 1_000_000


@dataclass
class Vocabulary:
    """Pieces with the space mark written as a space.

    ``surface[i]`` is the text (or single byte) of id ``i``; ``scores`` ranks the pieces that merges may form.
    """

    surface: list[bytes]
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]


def read_vocabulary(model_file: bytes) -> Vocabulary:
    """Read a byte-pair SentencePiece model that adds a leading space, keeps white space and falls back to bytes.

    Such a model ranks its pieces with whole numbers. One with probabilities encodes by another rule and is refused.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    surface, ids, scores, byte_ids = [], {}, {}, [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace(MARK, " ")
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            surface.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            surface.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            surface.append(piece.encode())
    if any(not score.is_integer() for score in scores.values()):
        raise ValueError("the pieces have probabilities: this is not a byte-pair model")
    return Vocabulary(surface, ids, scores, byte_ids)


def stay_apart(left: str, right: str, scores: dict[str, float]) -> bool:
    """Whether merging the characters of both leaves exactly ``left`` and ``right``.

    Merging joins the best-scored neighbours, the leftmost of equals, until none can be joined.
    """
    if left and left + right in scores:
        return False
    parts, border = [*left, *right], len(left)
    while True:
        best, at = None, 0
        for i in range(len(parts) - 1):
            score = scores.get(parts[i] + parts[i + 1])
            if score is not None and (best is None or score > best):
                best, at = score, i
        if best is None:
            return len(parts) == 1 + bool(left)
        if at == border - 1:
            return False
        border -= at < border
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


class WordEncoder:
    """Encodes marked words and remembers which pieces may follow each other."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.endings = {piece[i:]: False for piece in vocabulary.ids for i in range(len(piece))}
        self.endings |= dict.fromkeys(vocabulary.ids, True)
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def may_follow(self, left: str, right: str) -> bool:
        if len(self.follows) >= MAX_PAIRS:
            self.follows.clear()
        fits = stay_apart(left, right, self.vocabulary.scores)
        self.follows[left, right] = fits
        return fits

    def search(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each of the sorted ``words``, last piece first."""
        endings, follows = self.endings, self.follows
        last, before = [""], ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    whole = endings.get(piece)
                    if whole is None and start < end - 1:
                        break
                    if whole is not False:
                        left = last[start]
                        fits = follows.get((left, piece))
                        if fits or fits is None and self.may_follow(left, piece):
                            last.append(piece)
                            break
            before, at, pieces = word, len(word), []
            while at:
                pieces.append(last[at])
                at -= len(last[at])
            yield pieces

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit numbers in a row."""
        ids, byte_ids = self.vocabulary.ids, self.vocabulary.byte_ids
        if len(self.known) >= MAX_KNOWN:
            self.known.clear()
        new = sorted(w for w in words if w not in self.known)
        found = {word: array("i", [i for p in reversed(pieces)
                                   for i in ((ids[p],) if p in ids else [byte_ids[b] for b in p.encode()])]).tobytes()
                 for word, pieces in zip(new, self.search(new))}
        ids_of = [found[w] if w in found else self.known[w] for w in words]
        # Long words hardly recur, and texts without spaces would fill the memory.
        self.known.update((w, i) for w, i in found.items() if len(w) <= MAX_KNOWN_LETTERS)
        return ids_of


@functools.lru_cache(2)
def encoder_for(model_file: bytes) -> WordEncoder:
    """The encoder of a model; a Python worker keeps it from task to task."""
    return WordEncoder(read_vocabulary(model_file))


def encode_batch(texts: pa.Array, encoder: WordEncoder) -> pa.Array:
    """The ids of each text; null for null, none for an empty text."""
    chunks, ends = [], [0]
    for text in texts.to_pylist():
        if text:
            chunks += MARKED_WORD.findall(" " + text.replace(MARK, " "))
        ends.append(len(chunks))
    coded = pa.array(chunks, pa.string()).dictionary_encode()
    by_word = encoder.encode(coded.dictionary.to_pylist())
    lengths = np.fromiter(map(len, by_word), np.int64, len(by_word)) // 4
    flat = np.frombuffer(b"".join(by_word), np.int32)
    codes = coded.indices.to_numpy()
    starts = (np.cumsum(lengths) - lengths)[codes]
    sizes = lengths[codes]
    place = np.concatenate([[0], np.cumsum(sizes)])
    ids = flat[np.arange(place[-1]) + np.repeat(starts - place[:-1], sizes)]
    return pa.ListArray.from_arrays(pa.array(place[ends], pa.int32()), pa.array(ids), mask=pc.is_null(texts))


def decode_batch(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The text of each id list, without the leading space that encoding adds; null for null."""
    ids = pa.concat_arrays([ids])
    pieces = pa.array(vocabulary.surface, pa.binary()).take(ids.flatten())
    offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)
    texts = [t[1:].decode("utf-8", "replace") for t in pc.binary_join(lists, b"").to_pylist()]
    return pc.if_else(pc.is_null(ids), pa.scalar(None, pa.string()), pa.array(texts, pa.string()))


def encode_texts(docs: DataFrame, model_file: bytes) -> DataFrame:
    """``doc_id, token_ids, n_tokens, restored`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``restored`` tells whether decoding gives the text back exactly; only a text that holds the
    vocabulary's own space mark does not. A null text has null ids and no tokens, an empty one has none.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model_file)
        for batch in slices(batches, max_chars=TEXT_BYTES):
            texts = batch.column("text").cast(pa.string())
            ids = encode_batch(texts, encoder)
            same = pc.fill_null(pc.equal(decode_batch(ids, encoder.vocabulary), texts), True)
            size = pc.fill_null(pc.list_value_length(ids), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, size, same],
                                             ["doc_id", "token_ids", "n_tokens", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, restored boolean")


def decode_texts(encoded: DataFrame, model_file: bytes) -> DataFrame:
    """``doc_id, text`` from ``doc_id`` and ``token_ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder_for(model_file).vocabulary
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), decode_batch(batch.column("token_ids"), vocabulary)], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "token_ids").mapInArrow(decode, "doc_id long, text string")


def default_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, or in the folder that TOKENIZER_DIR names, as bytes to send to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the whole ``documents`` table, each text decoded again as a check."""
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_model())
