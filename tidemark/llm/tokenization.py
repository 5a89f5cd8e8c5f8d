"""Byte-level BPE: encoding and decoding of whole texts.

Text is mostly repeated words, so a task keeps a table of distinct words with
their token ids, encodes a word when it first meets it, and puts the ids of a
text together by looking up the word at each position.  Decoding looks up the
bytes of every id.  The table stays within a fixed number of words beside those
of the texts at hand, and no text is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import bound_batches, read_table, text_slices

#: How byte-level vocabularies of this family split text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Encodings are large until their ids are taken from them.
ENCODED_AT_ONCE = 2048
#: Words that a task remembers; when there are more, it forgets all that the
#: texts at hand don't use.
WORDS_KEPT = 1 << 17


def read_vocabulary(path: str) -> str:
    """The definition of a tokenizer, read on the driver and sent with tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable(dict):
    """Token ids of distinct words, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        # Spark runs a task on each core already; threads of the encoder would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = _tokenizer(vocabulary)
        # Added tokens are found in a text before it is split into words.
        self.added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def _words(self, text: str) -> list[str]:
        if self.split_added and any(a in text for a in self.added):
            return [w for part in self.split_added.split(text) for w in ([part] if part in self.added else WORDS.findall(part))]
        return WORDS.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [self._words(t) for t in texts]
        used = set().union(*words)
        new = [w for w in used if w not in self]
        if len(self) + len(new) > WORDS_KEPT:
            for word in [w for w in self if w not in used]:
                del self[word]
        for start in range(0, len(new), ENCODED_AT_ONCE):
            some = new[start:start + ENCODED_AT_ONCE]
            for word, code in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self[word] = pack(f"<{len(code)}I", *code.ids)
        return [b"".join(map(self.__getitem__, ws)) for ws in words]


def _encode(vocabulary: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(vocabulary)
        for rows, texts in text_slices(batches, max_bytes=1 << 20):
            ids = table.encode([t.decode() for t in texts])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])
    return run


def token_pieces(vocabulary: str) -> list[bytes]:
    """The bytes of every id.  A vocabulary spells the 188 printable bytes of
    Latin-1 as themselves and the others, in order, from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    values = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    spelled = {i: p for p, i in _tokenizer(vocabulary).get_vocab(with_added_tokens=True).items()}
    return [bytes(values[c] for c in p) if all(c in values for c in p) else p.encode() for p in (spelled.get(i, "") for i in range(max(spelled) + 1))]


def _decode(pieces: list[bytes]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes in text_slices(batches, "ids", 1 << 20):
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(c, "<u4").tolist())).decode("utf-8", "replace") for c in codes]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("n_tokens"), rows.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "ids", "text"])
    return run


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every row; ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers.  A null text is encoded as an
    empty one, which has no tokens.  The text of a special token becomes that
    token."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encode(vocabulary), "doc_id long, n_tokens long, ids binary")


def decode_documents(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Adds the ``text`` of the ``ids`` of :func:`encode_documents`.  The pieces
    are read on the driver, so tasks hold no tokenizer."""
    bound_batches(tokens.sparkSession)
    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(_decode(token_pieces(vocabulary)), "doc_id long, n_tokens long, ids binary, text string")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of all ``documents``: number of tokens, and digests of the
    ids and of the decoded text."""
    vocabulary = default_vocabulary()
    tokens = encode_documents(read_table(spark, folder, "documents"), vocabulary)
    return decode_documents(tokens, vocabulary).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
