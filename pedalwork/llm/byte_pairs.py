"""Byte-level BPE encoding and decoding of whole texts by DuckDB queries inside Spark tasks.

A vocabulary of ranked byte strings gives a merge table: which two neighbouring tokens join to
which token. Encoding starts with one row per byte of each distinct word; a recursive query joins
neighbouring rows with the merge table and contracts each word's leftmost pair of minimum rank
until no word has a pair left. Decoding joins token positions with the vocabulary and puts the
pieces together by an ordered aggregate.

Texts repeat their words, so each Python worker remembers the tokens of what it has seen. Words
longer than ``WINDOW`` bytes are encoded in overlapping windows. A sequence of tokens is the
encoding of its bytes exactly if every two neighbours are the encoding of theirs, so two windows
are joined where both have a token boundary and the tokens beside it stay apart.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwork.llm.token_counts import by_bytes
from pedalwork.session import new_work_dir, read_table, stored

# Half a window is a multiple of most token lengths, so that windows over repeated characters fit.
WINDOW = 288
SLICE_CHARS = 1 << 20
REMEMBERED_PIECES = 800_000
DECODED_AT_ONCE = 1 << 20

SPACE = r"\t-\r \x85\xa0  -     　"
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# No word crosses the pieces that these patterns make.
PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
PIECE_END = re.compile(rf"[^{SPACE}](?= [^{SPACE}])")

MERGE_SQL = """
WITH RECURSIVE part AS (
    SELECT word, place, token, false AS done FROM start
    UNION ALL
    (
        WITH neighbours AS (
            SELECT word, token, place, lead(place) OVER w AS next,
                CASE WHEN lead(word) OVER w = word THEN lead(token) OVER w END AS following
            FROM part WHERE NOT done
            WINDOW w AS (ORDER BY word, place)
        ),
        best AS (
            SELECT word, min(merged * 4294967296 + place) AS pair, arg_min(next, merged * 4294967296 + place) AS gone
            FROM neighbours JOIN merges ON first = token AND second = following
            GROUP BY word
        )
        SELECT word, place,
            CASE WHEN place = pair % 4294967296 THEN pair // 4294967296 ELSE token END::INT,
            pair IS NULL
        FROM part LEFT JOIN best USING (word)
        WHERE NOT done AND place IS DISTINCT FROM gone
    )
)
SELECT word, token FROM part WHERE done ORDER BY word, place
"""

DECODE_SQL = """
SELECT text, string_agg(piece, '' ORDER BY place) AS decoded
FROM tokens JOIN vocabulary USING (token)
GROUP BY text
"""


class _Pieces(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class BytePairs:
    """A vocabulary of ranked byte strings: one ``<base64> <rank>`` per line of ``ranks_file``."""

    def __init__(self, ranks_file: str):
        import regex

        with open(ranks_file, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._words = regex.compile(WORD_PATTERN)
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        first, second, merged = zip(*merges, strict=True)
        self._duck = duckdb.connect(config={"threads": 1})
        self._load("merges", first=pa.array(first, pa.int32()), second=pa.array(second, pa.int32()), merged=pa.array(merged, pa.int64()))
        # Bytes as the characters of the same numbers, because only text can be aggregated.
        self._load("vocabulary", token=pa.array(self.tokens, pa.int32()), piece=[t.decode("latin-1") for t in self.ranks])
        self._forget()

    def _load(self, table: str, **columns) -> None:
        self._duck.register("given", pa.table(columns))
        self._duck.execute(f"CREATE TABLE {table} AS SELECT * FROM given")
        self._duck.unregister("given")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self._duck.register(name, pa.table(columns))
        found = self._duck.sql(sql).to_arrow_table()
        self._duck.unregister(name)
        return found

    def _forget(self) -> None:
        self._pieces = _Pieces()
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The tokens of each word after all merges, from single bytes on; no word is empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        firsts = np.cumsum(lengths) - lengths
        found = self._query(
            MERGE_SQL,
            "start",
            word=np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            place=np.arange(lengths.sum()) - np.repeat(firsts, lengths),
            token=self._byte_ids[np.frombuffer(b"".join(words), np.uint8)],
        )
        cuts = np.searchsorted(found["word"].to_numpy(), np.arange(len(words) + 1)).tolist()
        tokens = found["token"].to_pylist()
        return [tokens[a:b] for a, b in itertools.pairwise(cuts)]

    def _merge_long(self, word: bytes) -> list[int]:
        for width in (WINDOW, 5 * WINDOW, 35 * WINDOW):
            joined = self._join_windows(word, width) if width < len(word) else None
            if joined is not None:
                return joined
        return self.merge([word])[0]

    def _join_windows(self, word: bytes, width: int) -> list[int] | None:
        """The tokens of ``word`` from windows of ``width`` bytes; None if two of them don't fit."""
        starts = range(0, len(word) - width // 2, width // 2)
        windows = [word[s : s + width] for s in starts]
        distinct = list(set(windows))
        tokens = dict(zip(distinct, self.merge(distinct), strict=True))
        # Per window: the number of the token that begins at each place.
        begins = []
        for s, window in zip(starts, windows, strict=True):
            ends = itertools.accumulate((len(self.tokens[t]) for t in tokens[window]), initial=s)
            begins.append({place: i for i, place in enumerate(ends)})
        meetings = []
        for k in range(len(starts) - 1):
            left, right = tokens[windows[k]], tokens[windows[k + 1]]
            shared = [p for p in begins[k + 1] if p in begins[k] and p < starts[k] + width]
            meetings.append([(p, left[begins[k][p] - 1], right[begins[k + 1][p]]) for p in shared])
        pairs = list({m[1:] for found in meetings for m in found})
        merged = self.merge([self.tokens[a] + self.tokens[b] for a, b in pairs]) if pairs else []
        apart = {pair for pair, ids in zip(pairs, merged, strict=True) if tuple(ids) == pair}
        cuts = [next((p for p, *pair in found if tuple(pair) in apart), None) for found in meetings]
        if None in cuts:
            return None
        joined: list[int] = []
        for window, places, a, b in zip(windows, begins, [0, *cuts], [*cuts, len(word)], strict=True):
            joined += tokens[window][places[a] : places[b]]
        return joined

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their tokens."""
        if not pieces:
            return
        split = [[word.encode() for word in self._words.findall(piece)] for piece in pieces]
        known = {word: [self.ranks[word]] if word in self.ranks else None for word in set(itertools.chain(*split))}
        short = [word for word, ids in known.items() if ids is None and len(word) <= WINDOW]
        if short:
            known.update(zip(short, self.merge(short), strict=True))
        for word, ids in known.items():
            if ids is None:
                known[word] = self._merge_long(word)
        ids = [list(itertools.chain.from_iterable(map(known.__getitem__, words))) for words in split]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) + self._ends[-1]
        self._ids = np.concatenate([self._ids, np.fromiter(itertools.chain.from_iterable(ids), np.int32)])
        self._ends = np.concatenate([self._ends, ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and where each text's ids end.

        Special strings count as ordinary text.
        """
        slices: list[np.ndarray] = []
        last_slices = []
        for text in texts:
            start = 0
            while start < len(text):
                cut = PIECE_END.search(text, start + SLICE_CHARS)
                end = cut.end() if cut else len(text)
                pieces = PIECE.findall(text, start, end)
                slices.append(np.fromiter(map(self._pieces.__getitem__, pieces), np.int32, len(pieces)))
                start = end
            last_slices.append(len(slices))
        self._learn(list(itertools.islice(self._pieces, len(self._ends) - 1, None)))
        found = [np.zeros(0, np.int32), *map(self._ids_of, slices)]
        ends = np.cumsum([len(ids) for ids in found])[last_slices]
        if len(self._pieces) > REMEMBERED_PIECES:
            self._forget()
        return np.concatenate(found), ends

    def _ids_of(self, pieces: np.ndarray) -> np.ndarray:
        lengths = self._ends[pieces + 1] - self._ends[pieces]
        ends = np.cumsum(lengths)
        return self._ids[np.repeat(self._ends[pieces + 1] - ends, lengths) + np.arange(ends[-1])]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The bytes of texts whose token ids follow one another in ``ids``, ``lengths`` of each."""
        found = self._query(
            DECODE_SQL,
            "tokens",
            text=np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
            place=np.arange(len(ids)),
            token=ids,
        )
        texts = [b""] * len(lengths)
        for text, decoded in zip(found["text"].to_pylist(), found["decoded"].to_pylist(), strict=True):
            texts[text] = decoded.encode("latin-1")
        return texts


@lru_cache(maxsize=1)
def byte_pairs(ranks_file: str) -> BytePairs:
    """The vocabulary of ``ranks_file``, kept from task to task in a Python worker."""
    return BytePairs(ranks_file)


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and the token ids of its whole text, ``ids array<int>``.

    ``ranks_file`` must lie at the same path on every machine. A NULL or empty text has no ids.
    Repeated rows give repeated results; other columns of ``docs`` are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(ranks_file)
        for batch in batches:
            done = 0
            for texts in by_bytes(text.as_py() or "" for text in batch.column("text")):
                ids, ends = vocabulary.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(texts)), lists], ["doc_id", "ids"])
                done += len(texts)

    doc_id = docs.schema["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(encoded, T.StructType([doc_id, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Replace the column ``ids`` of ``encoded`` by ``decoded binary``, the bytes that the ids stand for.

    All other columns stay as they are. NULL or empty ids give no bytes. Ids that the vocabulary
    doesn't have are an error.
    """
    others = [field for field in encoded.schema if field.name != "ids"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(ranks_file)
        for batch in batches:
            lists = batch.column("ids")
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)
            ends = np.cumsum(lengths)
            ids = lists.flatten().to_numpy()
            start = 0
            while start < len(lengths):
                before = ends[start] - lengths[start]
                stop = max(start + 1, int(np.searchsorted(ends, before + DECODED_AT_ONCE, "right")))
                texts = vocabulary.decode(ids[before : ends[stop - 1]], lengths[start:stop])
                columns = [batch.column(field.name).slice(start, stop - start) for field in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], [*(f.name for f in others), "decoded"])
                start = stop

    ordered = encoded.select(*(field.name for field in others), "ids")
    return ordered.mapInArrow(decoded, T.StructType([*others, T.StructField("decoded", T.BinaryType())]))


def run_byte_pair_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of its ids and decoded bytes.

    The ids are stored in between, so that only one Python worker per task is at work.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = stored(encode_texts(read_table(spark, data_dir, "documents"), ranks_file), new_work_dir(spark, "byte-pairs"))
    digests = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = F.sha2("decoded", 256).alias("decoded_sha256")
    return decode_ids(digests, ranks_file).select("doc_id", "n_tokens", "ids_sha256", decoded)
