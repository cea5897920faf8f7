"""Token counts of whole texts for a tokenizer file."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from feedlens.llm.texts import map_texts

#: A space between two other characters. Byte-level tokenizers put such a space at the
#: start of the next token, so the parts on both sides are encoded independently.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
BATCH_BYTES = 1 << 20


class TokenCounter:
    """Counts tokens by encoding each distinct part between safe cuts once.

    Parts not seen before are encoded in batches of about BATCH_BYTES; only
    their lengths are remembered, for ``max_parts`` parts at most.
    """

    def __init__(self, tokenizer_file: str, max_parts: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_parts = max_parts
        self.lengths: dict[str, int] = {}

    def learn(self, parts: list[str]) -> None:
        batch, size = [], 0
        for i, part in enumerate(parts):
            batch.append(part)
            size += len(part)
            if size >= BATCH_BYTES or i == len(parts) - 1:
                coded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                self.lengths.update(zip(batch, map(len, coded), strict=True))
                batch, size = [], 0

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        first, *rest = SAFE_CUT.split(text)
        parts = [first, *[" " + part for part in rest]]
        if len(self.lengths) > self.max_parts:
            self.lengths.clear()
        new = [part for part in set(parts) if part not in self.lengths]
        if new:
            self.learn(new)
        return sum(map(self.lengths.__getitem__, parts))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens of each text, and whether it has over ``limit`` tokens.

    ``tokenizer_file`` is the JSON file of a byte-level tokenizer without a
    prefix space; every worker must be able to read it. No begin or end tokens
    are added and nothing is cut off; special strings in a text count as the
    tokenizer's default has it. Null and empty texts have no tokens. One row per
    row of ``docs``.
    """
    def start():
        counter = TokenCounter(tokenizer_file)
        return lambda texts: [[counter.count(text) for text in texts]]

    keep = {id_col: F.col(id_col),
            "n_bytes": F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long")}
    counted = map_texts(docs, keep, text_col, start, [StructField("n_tokens", LongType())])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
