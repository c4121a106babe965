"""The operators applied to a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm import licenses, neighbours, packing, pieces, simhash, substring_dedup, topk, toxicity, warc
from songbook.llm.frames import table
from songbook.session import new_run_folder


#: Documents kept from learning, to measure the toxicity scores on.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, folder, "labels"), f"not ({HELD_OUT})")
    return toxicity.score(docs, model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate component."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), width=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of earlier documents, and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = substring_dedup.remove_repeated_windows(docs)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences with their lexical neighbours."""
    return packing.pack_documents(table(spark, folder, "documents"))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best integer inner products of every fiftieth vector, found exactly."""
    return topk.exact_top_k(table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine found for every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = licenses.scan(table(spark, folder, "documents"), licenses.PHRASES | licenses.TEMPLATES)
    base = F.filter("matches", lambda m: m["label"].isin(*licenses.PHRASES))
    starts = F.transform(base, lambda m: m["first"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col("matches")).alias("labels"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    archive = new_run_folder(spark, "web-archive")
    warc.write_pages(table(spark, folder, "pages"), archive)
    return (warc.read_pages(spark, archive, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to subword pieces and decoded again."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pieces.decode(pieces.encode(docs)).select("doc_id", "ids", "decoded", F.col("decoded").eqNullSafe(F.col("text")).alias("same"))
