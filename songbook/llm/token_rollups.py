"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are additive, so a batch of changes is reduced to signed sums and appended;
neither the corpus nor earlier batches are read again.  A batch is written under
its own name, each time into a new attempt folder, and counts once an attempt is
complete: sending a batch again, also after a stop half way, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm.packing import load_encoding
from songbook.sources.catalog import _jvm_path

#: What each kind of change adds to the totals; a revised count takes the old row away and adds the new one.
SIGNS = {"insert": 1, "delete": -1, "update_preimage": -1, "update_postimage": 1}
KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_folder: str, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each ``text``; null and empty texts have none."""

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(tokenizer_folder)
        for texts in batches:
            yield texts.map(lambda text: len(encoding.encode_to_numpy(text, allowed_special="all"))).astype("int64")

    return docs.withColumn(name, tokens(F.coalesce(F.col("text").cast("string"), F.lit(""))))


class TokenRollup:
    """Totals stored in ``folder``, which all executors reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _names(self, folder: str) -> list[str]:
        fs, path = _jvm_path(self.spark, folder)
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []

    def _complete(self, batch: str) -> str | None:
        """The first complete attempt of a batch; others hold the same sums."""
        for attempt in self._names(f"{self.folder}/{batch}"):
            if "_SUCCESS" in self._names(f"{self.folder}/{batch}/{attempt}"):
                return f"{self.folder}/{batch}/{attempt}"
        return None

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Adds a batch of ``changes(change, source, lang, tokenizer, n_tokens)``.

        Returns False, without reading ``changes``, if the batch is in already.
        Null keys are keys like others and a null count is 0; any other kind of
        change than those in ``SIGNS`` raises an error.
        """
        batch = "batch-" + quote(batch_id, safe="")
        if self._complete(batch):
            return False
        sign = F.coalesce(*[F.when(F.col("change") == kind, F.lit(n)) for kind, n in SIGNS.items()],
                          F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))).cast("int"))
        (changes.groupBy(*KEYS)
         .agg(F.sum(sign).alias("n_docs"), F.sum(sign * F.coalesce("n_tokens", F.lit(0))).cast("bigint").alias("n_tokens"))
         .write.parquet(f"{self.folder}/{batch}/{uuid.uuid4().hex}"))
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, n_docs, n_tokens`` over all batches; keys without documents are left out."""
        parts = [path for batch in self._names(self.folder) if (path := self._complete(batch))]
        if not parts:
            return self.spark.createDataFrame([], _TOTALS)
        return (self.spark.read.parquet(*parts).groupBy(*KEYS)
                .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0 or n_tokens <> 0"))
