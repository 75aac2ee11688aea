"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized in Arrow tasks; only one small row per piece (its length and a
checksum) is shuffled. Pieces are dealt by hash into groups of about ``GROUP_ROWS`` and each
group is packed on its own by best-two-fit, which leaves at most a few part-filled
sequences per group.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.session import read_table

SEQUENCE_LENGTH = 2048
END_ID = 0
GROUP_ROWS = 50_000

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(tokenizer_file: str):
    """A fast encoder for a byte-level BPE ``.json`` file whose ids are its merge ranks.

    Such files write each byte as one printable character: printable Latin-1 bytes stand
    for themselves, the others for the characters from code point 256 on.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class PieceEncoder:
    """Ids of whole texts as the ``.json`` file's own library gives them, but faster."""

    #: White space of this length is more than the fast encoder's split pattern can look back over.
    LONG_SPACE = re.compile(r"\s{100000}")

    def __init__(self, tokenizer_file: str):
        self._file, self._fast, self._slow = tokenizer_file, byte_encoder(tokenizer_file), None

    def encode(self, text: str) -> np.ndarray:
        if not self.LONG_SPACE.search(text):
            return self._fast.encode_to_numpy(text, allowed_special="all")
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_file(self._file)
        return np.array(self._slow.encode(text, add_special_tokens=False).ids, "<u4")


def cut(length: int, limit: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, after a first one with the rest."""
    first = length % limit or limit
    if length <= limit:
        return [(0, length)]
    return [(0, first), *((start, limit) for start in range(first, length, limit))]


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins; returns the item positions of each bin, in placing order.

    A bin is filled greedily with the largest item that fits. If a gap remains, its
    smallest item gives way to the two unpacked items that fill the widened gap best,
    provided that they fill it better than the item did.
    """
    waiting: dict[int, list[int]] = {}
    for i in range(len(lengths) - 1, -1, -1):
        waiting.setdefault(lengths[i], []).append(i)
    sizes = sum(1 << size for size in waiting)  # bit n: an item of length n is waiting

    def largest(limit: int) -> int:
        return (sizes & ((2 << limit) - 1)).bit_length() - 1

    def take(size: int) -> int:
        nonlocal sizes
        item = waiting[size].pop()
        if not waiting[size]:
            sizes ^= 1 << size
        return item

    bins = []
    while sizes:
        members: list[int] = []
        gap = capacity
        while gap and (size := largest(gap)) > 0:
            members.append(take(size))
            gap -= size
        if gap and len(members) > 1:
            smallest = lengths[members[-1]]
            room, best, pair = gap + smallest, smallest, None
            a = largest(room - 1)
            while a > 0 and 2 * a > best:
                b = largest(min(a, room - a))
                if b == a and len(waiting[a]) < 2:
                    b = largest(a - 1)
                if b > 0 and a + b > best:
                    best, pair = a + b, (a, b)
                    if best == room:
                        break
                a = largest(a - 1)
            if pair:
                back = members.pop()
                members += [take(pair[0]), take(pair[1])]
                waiting[smallest].append(back)
                sizes |= 1 << smallest
        bins.append(members)
    return bins


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or PieceEncoder(tokenizer_file)
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found = encoder.encode(text.as_py() or "")
                ids = np.append(found, END_ID).astype("<u4")
                for k, (start, length) in enumerate(cut(len(ids), limit)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[start : start + length])))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``limit`` tokens.

    A document is its text's ids followed by the end id 0; a NULL or empty text is the end
    id alone. Only documents longer than ``limit`` are cut, into pieces of ``limit`` after a
    first piece with the rest. Returns ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``; repeated rows are packed each on their own. ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit numbers.
    """
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), "int64"), np.zeros(len(rows), "int64")
        for number, members in enumerate(best_two_fit(lengths, limit)):
            at = 0
            for i in members:
                sequence[i], offset[i] = number * groups + key[0], at
                at += lengths[i]
        return rows.drop(columns="packing_group").assign(sequence_id=sequence, offset=offset)

    pieces = tokenize_pieces(docs, tokenizer_file, limit).withColumn("packing_group", group)
    return pieces.groupBy("packing_group").applyInPandas(pack, schema)


def run_sequence_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
