"""Text tokenization with a published byte-level BPE vocabulary."""

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.llm.rows import text_bytes
from gatetally.llm.words import iter_text_chunks

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that this family of byte-level BPE vocabularies applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# BPE merging is quadratic in word length, so text is encoded in chunks. Chunks end at word
# boundaries, which are also token boundaries; only runs over the size limit are split mid-word.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,8192}(?:\Z|(?<=\S)(?=[ \n]))|.{8192}", re.DOTALL)


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer that serialises its rank file with tasks, so executors need no local copy."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_bytes())

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, one above the highest id in the vocabulary."""
        return max(map(int, self.ranks.split()[1::2])) + 1

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.end_of_text)

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding. Special token strings are treated as ordinary text."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encoder(self) -> Callable[[str], array]:
        """Return a function that encodes text as token ids followed by ``end_of_text``."""
        encode = self.encoding().encode_ordinary
        eot_id = self.end_of_text
        dtype = self.id_type

        def encode_text(text: str) -> array:
            tokens = array(dtype.char)
            for chunk in _TEXT_CHUNK_PATTERN.findall(text):
                tokens.fromlist(encode(chunk))
            tokens.append(eot_id)
            return tokens

        return encode_text


def tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Tokenize each document into sequences of at most ``max_length`` tokens.

    ``piece_no`` numbers a document's sequences from 0. ``tokens`` is packed as binary, which Spark
    stores and shuffles much faster than arrays.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = tokenizer.encoder()
        for batch in batches:
            for first_row, texts in iter_text_chunks(batch["text"]):
                tokens = [encode_text(text.decode(errors="replace")) for text in texts]
                pieces = [
                    (row, start // max_length, doc_tokens[start : start + max_length])
                    for row, doc_tokens in enumerate(tokens, first_row)
                    for start in range(0, len(doc_tokens), max_length)
                ]
                row_indices, piece_numbers, sequences = zip(*pieces)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(list(row_indices)),
                        "piece_no": pa.array(piece_numbers, pa.int32()),
                        "n_tokens": pa.array(map(len, sequences), pa.int32()),
                        "tokens": pa.array(map(bytes, sequences), pa.binary()),
                    }
                )

    schema = "doc_id bigint, piece_no int, n_tokens int, tokens binary"
    return docs.select(F.col("doc_id").cast("bigint"), text_bytes()).mapInArrow(
        tokenize_batches, schema
    )


def unpack_token_ids(tokens: Column, tokenizer: Tokenizer) -> Column:
    """Unpack the binary ``tokens`` column of :func:`tokenize_documents` into an array of ids."""
    dtype = tokenizer.id_type

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        sequences = packed.to_pylist()
        offsets = np.cumsum([0, *map(len, sequences)]) // dtype.itemsize
        ids = np.frombuffer(b"".join(sequences), dtype)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return unpack(tokens)
