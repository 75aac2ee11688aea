"""Count the tokens of whole texts without keeping any token.

The tokenizer drops white space and never joins across it, so a blank or a line break is a
safe place to split a text of any length. Each Arrow task gathers texts into batches of
about equal bytes, encodes every distinct piece of a batch once in one call, keeps only the
piece's length and adds the lengths up per text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pedalwork.session import read_table

BATCH_BYTES = 4 << 20
REMEMBERED_PIECES = 300_000
REMEMBERED_LENGTH = 40
TOKEN_LIMIT = 2048


def by_bytes(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Cut a sequence of texts into runs of about ``limit`` characters each."""
    batch: list[str] = []
    held = 0
    for text in texts:
        batch.append(text)
        held += len(text)
        if held >= limit:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class PieceCounter:
    """Token counts of texts for a tokenizer that drops white space."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._lengths: dict[str, int] = {"": 0}

    def count(self, texts: list[str]) -> list[int]:
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        known = self._lengths
        new = [piece for piece in set().union(*pieces) if piece not in known]
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update(zip(new, map(len, encoded), strict=True))
        counts = [sum(map(known.__getitem__, own)) for own in pieces]
        if len(known) > REMEMBERED_PIECES:
            self._lengths = {"": 0}
        else:
            for piece in new:
                if len(piece) > REMEMBERED_LENGTH:
                    del known[piece]
        return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library whose pre-tokenizer
    drops white space; it must lie at the same path on every machine. Special strings inside
    a text count as the library reads them by default; no begin, end or padding tokens are
    added and nothing is cut off. A NULL or empty text has 0 bytes and 0 tokens. Repeated
    rows give repeated results; other columns of ``docs`` are ignored.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or PieceCounter(tokenizer_file)
            texts = batch.column("text")
            counts: list[int] = []
            for part in by_bytes(t.as_py() or "" for t in texts):
                counts += counter.count(part)
            n_tokens = pa.array(counts, pa.int64())
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, n_tokens, pc.greater(n_tokens, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        lengths, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document for the lower-casing word vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
